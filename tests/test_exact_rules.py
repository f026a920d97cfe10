"""Hand-worked cases: exact weighted amounts, repeated self-edges, empty labels, odd population text and overwriting."""

from decimal import Decimal

from pyspark.sql import functions as F

from gemfin.functions.columns import parse_decimal_comma_integer
from gemfin.operators.labels import label_prefix_map
from gemfin.operators.measures import unpivot_measures, with_balance
from gemfin.plans.grouped import GROUPED_COLUMNS, read_grouped_table, write_grouped_dataset
from gemfin.sources.rules import sequential_edges


def test_balance_of_weighted_amounts_keeps_seven_decimals(spark):
    df = spark.createDataFrame([("x", Decimal("0.0003471"), Decimal("0"))], "name string, Baten decimal(38,7), Lasten decimal(38,7)")
    rows = {r.Categorie: r.Waarde for r in unpivot_measures(with_balance(df), ["name"]).collect()}
    assert rows["Baten"] == rows["Saldo"] == Decimal("0.0003471")


def test_target_with_two_self_edges_keeps_one_row_per_edge(spark):
    edges = spark.createDataFrame(
        [(1, "T", 2018, 1, "T"), (1, "T", 2018, 2, "A"), (2, "T", 2020, 1, "T"), (2, "T", 2020, 2, "B")],
        "rule_no long, target string, last_year int, edge_no long, source string",
    )
    rows = {(r.rule_no, r.edge_no): r.killed for r in sequential_edges(edges).collect()}
    assert len(rows) == sequential_edges(edges).count() == 4
    assert rows == {(1, 1): True, (1, 2): True, (2, 1): True, (2, 2): False}


def test_empty_label_matches_each_label_once(spark):
    labels = spark.createDataFrame([(2020, "B", ""), (2020, "B", "1 x")], "Jaar int, Document string, TaakveldBalanspost string")
    found = sorted((r.TaakveldBalanspost, r.Taakveld) for r in label_prefix_map(labels).collect())
    assert found == [("", ""), ("1 x", ""), ("1 x", "1 x")]


def test_population_text_with_line_end_or_too_many_digits_is_null(spark):
    df = spark.createDataFrame([("12",), ("12,0",), ("12\n",), ("9" * 20,)], "t string")
    assert [r[0] for r in df.select(parse_decimal_comma_integer("t")).collect()] == [12, 12, None, None]


def test_overwriting_a_stored_dataset_leaves_no_old_years(spark, tmp_path):
    def rows(year):
        return spark.createDataFrame([(year,)], "Jaar string").select(
            *(F.col(c) if c == "Jaar" else F.lit(1.0 if c == "Waarde" else "x").alias(c) for c in GROUPED_COLUMNS)
        )

    path = str(tmp_path / "grouped")
    write_grouped_dataset(rows("2018"), path)
    write_grouped_dataset(rows("2020"), path)
    assert [r.Jaar for r in read_grouped_table(spark, path).collect()] == ["2020"]
