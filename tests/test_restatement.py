"""Both restatement modes on a crosswalk with a self-edge first, a self-edge last, a split and an absent source."""

import pytest
from pyspark.sql import functions as F

from gemfin.operators.restatement import APPORTION, SEQUENTIAL, restate
from gemfin.sources.rules import CrosswalkError, check_crosswalk, ordered_edges
from tests import builders as b

# T1 lists itself first, T2 lists itself last, S is split 0.3 / 0.7, ZZ never reports.
RULES = [
    (1, "T1", 2018, 1, "T1", 1.0),
    (1, "T1", 2018, 2, "A", 1.0),
    (1, "T1", 2018, 3, "S", 0.3),
    (2, "T2", 2018, 1, "B", 1.0),
    (2, "T2", 2018, 2, "S", 0.7),
    (2, "T2", 2018, 3, "T2", 1.0),
    (3, "T3", 2020, 1, "ZZ", 1.0),
]
INPUT = {"T1": 100, "A": 10, "S": 50, "B": 20, "T2": 40, "K": 70}


def facts(spark, year):
    from decimal import Decimal

    rows = [(year, "Begroting", "0.1 Bestuur", name, Decimal(v), Decimal(0)) for name, v in INPUT.items()]
    return spark.createDataFrame(
        rows, "Jaar int, Document string, TaakveldBalanspost string, Gemeenten string, Baten decimal(28,3), Lasten decimal(28,3)"
    )


def run(spark, year, mode):
    out = restate(facts(spark, year), b.crosswalk(spark, RULES), ["Jaar", "Document", "TaakveldBalanspost"], ["Baten", "Lasten"], mode)
    return {r["Gemeenten"]: float(r["Baten"]) for r in out.collect()}


def test_apportion_moves_weighted_amounts_and_keeps_self_targets(spark):
    got = run(spark, 2017, APPORTION)
    assert got == pytest.approx({"T1": 125.0, "T2": 95.0, "K": 70.0})
    assert sum(got.values()) == pytest.approx(sum(INPUT.values()))


def test_sequential_reproduces_the_losses_of_one_by_one_rules(spark):
    got = run(spark, 2017, SEQUENTIAL)
    assert got == pytest.approx({"T1": 25.0, "K": 70.0})


@pytest.mark.parametrize("mode", [APPORTION, SEQUENTIAL])
def test_after_the_last_rule_year_nothing_moves(spark, mode):
    assert run(spark, 2021, mode) == pytest.approx({k: float(v) for k, v in INPUT.items()})


def test_rule_years_are_inclusive(spark):
    assert "A" not in run(spark, 2018, APPORTION)
    assert "A" in run(spark, 2019, APPORTION)


def test_ordered_edges_positions_and_target_counts(spark):
    rows = {(r["rule_no"], r["edge_no"]): r for r in ordered_edges(b.crosswalk(spark, RULES)).collect()}
    assert [rows[k]["ord"] for k in sorted(rows)] == list(range(1, 8))
    assert rows[(1, 3)]["n_targets"] == 2 and rows[(1, 1)]["is_self"]


@pytest.mark.parametrize(
    "bad",
    [
        RULES + [(4, "T4", 2018, 1, "T1", 1.0)],  # a target moved into another target
        RULES + [(1, "T9", 2018, 4, "C", 1.0)],  # one rule, two targets
        RULES + [(3, "T3", 2021, 2, "D", 1.0)],  # one rule, two last years
        RULES + [(5, "T5", 2018, 1, "E", 0.0)],  # weight not above 0
        RULES + [(6, "T6", 2018, 1, "F", 1.5)],  # weight above 1
    ],
)
def test_rejects_crosswalks_restatement_cannot_apply(spark, bad):
    with pytest.raises(CrosswalkError):
        check_crosswalk(b.crosswalk(spark, bad))
    with pytest.raises(CrosswalkError):
        restate(facts(spark, 2017), b.crosswalk(spark, bad), ["Jaar", "Document", "TaakveldBalanspost"], ["Baten"])


def test_split_weights_are_not_renormalised(spark):
    rules = [(1, "X", 2018, 1, "S", 0.884), (2, "Y", 2018, 1, "S", 0.1157)]
    out = restate(facts(spark, 2017).where(F.col("Gemeenten") == "S"), b.crosswalk(spark, rules), ["Jaar", "Document", "TaakveldBalanspost"], ["Baten"])
    assert sum(float(r["Baten"]) for r in out.collect()) == pytest.approx(50 * 0.9997)


def test_row_positions_are_dense_across_partitions(spark):
    from gemfin.functions.frames import with_row_position

    df = spark.range(0, 1000).selectExpr("id % 37 AS a", "id AS b")
    got = with_row_position(df, ["a", "b"], "pos", partitions=7).orderBy("pos").collect()
    expected = sorted((r["a"], r["b"]) for r in df.collect())
    assert [(r["a"], r["b"]) for r in got] == expected
    assert [r["pos"] for r in got] == list(range(1, 1001))
