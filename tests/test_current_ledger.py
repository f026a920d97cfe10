"""The current extract: latest delivery per municipality-file, repeats once, malformed files set aside."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from gemfin.sources import ledger
from gemfin.sources.ledger import current_ledger, quarantined_lines
from tests import builders as b

D1 = dt.datetime(2023, 1, 1)
D2 = dt.datetime(2024, 6, 1)


def test_latest_delivery_replaces_earlier_one_in_full(spark):
    lines = b.lines(
        spark,
        [
            ("2023000.csv", "Aa", "0.1 Bestuur", "B1.1", 10, 1, D1),
            ("2023000.csv", "Aa", "0.2 Burgerzaken", "B1.1", 5, 1, D1),
            ("2023000.csv", "Aa", "0.1 Bestuur", "B1.1", 12, 2, D2),
            ("2023000.csv", "Aa", "0.1 Bestuur", "B1.1", 12, 2, D2),
            ("2023000.csv", "Bb", "0.1 Bestuur", "B1.1", 3, 3, D1),
            ("2023000.csv", "Bb", "0.1 Bestuur", "B1.1", 4, 4, D1),
        ],
    )
    rows = current_ledger(lines, b.document_types(spark)).collect()
    got = sorted((r["Gemeenten"], r["TaakveldBalanspost"], float(r["k_2ePlaatsing_2"]), r["delivery_id"]) for r in rows)
    # The redelivery dropped a line and revised an amount; the tie on loaded_at goes to the larger id.
    assert got == [("Aa", "0.1 Bestuur", 12.0, 2), ("Bb", "0.1 Bestuur", 4.0, 4)]
    assert {(r["Jaar"], r["Document"]) for r in rows} == {(2023, "Begroting")}


def test_conflicting_rows_in_a_kept_delivery_fail(spark):
    lines = b.lines(
        spark,
        [
            ("2023000.csv", "Aa", "0.1 Bestuur", "B1.1", 10, 1, D2),
            ("2023000.csv", "Aa", "0.1 Bestuur", "B1.1", 11, 1, D2),
        ],
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        current_ledger(lines, b.document_types(spark)).collect()


def test_conflicts_in_superseded_deliveries_are_ignored(spark):
    lines = b.lines(
        spark,
        [
            ("2023000.csv", "Aa", "0.1 Bestuur", "B1.1", 10, 1, D1),
            ("2023000.csv", "Aa", "0.1 Bestuur", "B1.1", 11, 1, D1),
            ("2023000.csv", "Aa", "0.1 Bestuur", "B1.1", 12, 2, D2),
        ],
    )
    assert [float(r["k_2ePlaatsing_2"]) for r in current_ledger(lines, b.document_types(spark)).collect()] == [12.0]


def test_malformed_file_names_go_to_quarantine(spark):
    lines = b.lines(
        spark,
        [
            ("2023000.csv", "Aa", "0.1 Bestuur", "B1.1", 1, 1),
            ("2023009.csv", "Aa", "0.1 Bestuur", "B1.1", 1, 2),
            ("23000.csv", "Aa", "0.1 Bestuur", "B1.1", 1, 3),
            ("2023000.txt", "Aa", "0.1 Bestuur", "B1.1", 1, 4),
        ],
    )
    docs = b.document_types(spark)
    assert current_ledger(lines, docs).count() == 1
    assert sorted(r["source_file"] for r in quarantined_lines(lines, docs).collect()) == [
        "2023000.txt",
        "2023009.csv",
        "23000.csv",
    ]


def test_names_and_labels_are_compared_exactly(spark):
    composed = "Zandëm"
    decomposed = "Zandëm"
    lines = b.lines(
        spark,
        [
            ("2017000.csv", composed, "0.1 Bestuur", "B1.1", 1, 1),
            ("2017000.csv", decomposed, "0.1 Bestuur", "B1.1", 1, 2),
            ("2017000.csv", composed, "0.1 Bestuur ", "B1.1", 1, 1),
        ],
    )
    rows = current_ledger(lines, b.document_types(spark)).collect()
    assert len({r["Gemeenten"] for r in rows}) == 2
    assert len({r["TaakveldBalanspost"] for r in rows}) == 2


@pytest.mark.parametrize("by_file", [False, True])
def test_many_lines_are_spread_over_more_tasks(spark, monkeypatch, by_file):
    """A task holds a bounded number of lines, also where the session asks for fewer partitions."""
    monkeypatch.setattr(ledger, "LINES_PER_TASK", 2)
    lines = b.lines(spark, [("2023000.csv", f"M{i}", "0.1 Bestuur", "B1.1", i, i) for i in range(80)])
    rows = current_ledger(lines, b.document_types(spark), by_file=by_file)
    assert ", 40), REPARTITION_BY_NUM" in rows._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["delivery_id"] for r in rows.collect()) == list(range(80))
