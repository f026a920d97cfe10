"""Edge cases of the inputs: duplicate class keys, empty ranges, per-year amount columns, zero populations."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from gemfin.operators.measures import amount_for_years, task_measures_exact
from gemfin.plans import grouped
from gemfin.sources.classes import static_classes
from gemfin.sources.ledger import current_extract_rows
from tests import builders as b


def test_two_different_class_rows_for_one_name_fail(spark):
    raw = b.static_classes(spark, [("Aa", "P1", "klein", 1), ("Aa", "P2", "klein", 1), ("Bb", "P1", "groot", 2)])
    with pytest.raises((PySparkException, Py4JJavaError)):
        static_classes(raw).collect()


def test_identical_repeated_class_rows_count_once(spark):
    raw = b.static_classes(spark, [("Aa", "P1", "klein", 1), ("Aa", "P1", "klein", 1)])
    assert static_classes(raw).count() == 1


def test_empty_year_range_gives_an_empty_typed_dataset(spark):
    lines = b.lines(spark, [("2030000.csv", "Aa", "0.1 Bestuur", "B1.1", 1)])
    df = grouped.grouped_dataset(
        lines,
        b.document_types(spark),
        b.task_groups(spark, [("G", "0.1 ")]),
        b.no_crosswalk(spark),
        b.static_classes(spark, [("Aa", "P1", "klein", 1)]),
    )
    assert df.count() == 0
    assert df.columns == grouped.GROUPED_COLUMNS


def test_amount_column_can_change_per_year(spark):
    lines = b.lines(
        spark,
        [
            ("2017000.csv", "Aa", "0.1 Bestuur", "B1.1", 10, 1, b.T0, 7),
            ("2018000.csv", "Aa", "0.1 Bestuur", "B1.1", 10, 2, b.T0, 7),
        ],
    )
    amount, names = amount_for_years("k_2ePlaatsing_2", {2017: "k_1ePlaatsing_1"})
    ledger = current_extract_rows(lines, b.document_types(spark), names)
    got = {r["Jaar"]: float(r["Baten"]) for r in task_measures_exact(ledger, amount).collect()}
    assert got == {2017: 7.0, 2018: 10.0}


def test_zero_population_gives_a_null_per_inhabitant_value(spark):
    lines = b.lines(spark, [("2023000.csv", "Aa", "0.1 Bestuur", "B1.1", 10)])
    df = grouped.grouped_dataset(
        lines,
        b.document_types(spark),
        b.task_groups(spark, [("G", "0.1 ")]),
        b.no_crosswalk(spark),
        b.static_classes(spark, [("Aa", "P1", "klein", 0)]),
    )
    per = [r["Waarde"] for r in df.where("Stand = 'Per inwoner'").collect()]
    assert per and all(v is None for v in per)
