"""Stored tables change in one step: a stopped run leaves them as they were, and nothing old stays behind."""

import datetime as dt
import os
import tempfile

import pytest

from gemfin.plans import release
from gemfin.plans.grouped import GROUPED_COLUMNS, read_grouped_table, write_grouped_dataset
from gemfin.plans.refresh import lines_of_years
from gemfin.plans.store import CurrentLedgerStore
from gemfin.sources.ledger import ingest_ledger
from gemfin.sources.stored import StoredTables, partition_key
from gemfin.streaming.ledger_stream import group_totals_of
from tests import builders as b

OLD, NEW = dt.datetime(2022, 3, 1), dt.datetime(2024, 5, 1)
GROUPS = [("Bestuur", "0.1 "), ("Zaken", "0.2")]


@pytest.fixture()
def root():
    return os.path.join(tempfile.mkdtemp(prefix="gemfin-stored-"), "tables")


def values(df):
    return sorted(tuple(row) for row in df.collect())


def rows_of(spark, *rows):
    return spark.createDataFrame(rows, "year int, name string")


def test_readers_see_a_change_only_after_its_commit(spark, root):
    tables = StoredTables(spark, root)
    tables.commit({"a": tables.stage(rows_of(spark, (1, "x"), (2, "y")), ["year"])}, details={"seen": 1})
    staged = tables.stage(rows_of(spark, (2, "z"), (3, None)), ["year"])
    assert values(tables.read("a")) == [(1, "x"), (2, "y")]
    tables.commit({"a": staged}, {"a": [partition_key(year=2)]}, {"more": 2})
    assert sorted(tables.read("a").collect(), key=lambda r: r.year) == [(1, "x"), (2, "z"), (3, None)]
    assert tables.state()["details"] == {"seen": 1, "more": 2}
    assert values(tables.read("a", state=tables.state(1))) == [(1, "x"), (2, "y")]
    assert values(tables.read("a", only=[partition_key(year=1), partition_key(year=9)])) == [(1, "x")]


def test_emptied_partitions_and_tables_read_back_typed(spark, root):
    tables = StoredTables(spark, root)
    tables.commit({"a": tables.stage(rows_of(spark, (1, "x"), (2, "y")), ["year"])})
    tables.commit({"a": tables.stage(rows_of(spark), ["year"])}, {"a": [partition_key(year=2)]})
    assert values(tables.read("a")) == [(1, "x")]
    tables.commit({"a": tables.stage(rows_of(spark), ["year"])})
    assert tables.read("a").collect() == [] and tables.read("a").schema == rows_of(spark).schema


def test_two_runs_cannot_both_commit(spark, root, monkeypatch):
    first, second = StoredTables(spark, root), StoredTables(spark, root)
    staged = first.stage(rows_of(spark, (1, "x")), ["year"])
    before = second.state()
    first.commit({"a": staged})
    monkeypatch.setattr(second, "state", lambda: before)
    with pytest.raises(RuntimeError, match="another run"):
        second.commit({"a": staged})


def test_a_shorter_rerun_leaves_no_old_years(spark, root):
    def dataset(year):
        return spark.createDataFrame([("municipality", "Aa", year, "Totaal", "Bestuur", "Begroting", "Baten", 1.0)], ", ".join(f"{c} {'double' if c == 'Waarde' else 'string'}" for c in GROUPED_COLUMNS))

    write_grouped_dataset(dataset("2018"), root)
    write_grouped_dataset(dataset("2020"), root)
    assert [r.Jaar for r in read_grouped_table(spark, root).collect()] == ["2020"]
    write_grouped_dataset(dataset("2020").limit(0), root)
    assert read_grouped_table(spark, root).collect() == []


def test_ingested_ledger_is_replaced_in_full(spark, root):
    docs = b.document_types(spark)
    for year in (2018, 2020):
        stored = ingest_ledger(b.lines(spark, [(f"{year}000.csv", "Aa", "0.1 Bestuur", "B1", 5)]), docs, root, root + "_set_aside")
    assert [r.Jaar for r in stored.collect()] == [2020]
    assert ingest_ledger(b.lines(spark, []), docs, root, root + "_set_aside").collect() == []


def test_a_stopped_merge_loses_nothing(spark, root, monkeypatch):
    docs = b.document_types(spark)
    store = CurrentLedgerStore(spark, root, docs)
    store.merge(b.lines(spark, [("2022000.csv", "Aa", "0.1 Bestuur", "B1", 5, 1, OLD)]))
    before = values(store.read())
    newer = b.lines(spark, [("2022000.csv", "Aa", "0.2 Zaken", "B1", 7, 2, NEW)])
    with monkeypatch.context() as stopped:
        stopped.setattr(store.tables, "commit", lambda *args: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            store.merge(newer)
    again = CurrentLedgerStore(spark, root, docs)
    assert values(again.read()) == before and again.watermark() == OLD
    again.merge(newer)
    assert [r.TaakveldBalanspost for r in again.read().collect()] == ["0.2 Zaken"] and again.watermark() == NEW


def test_totals_go_when_a_redelivery_has_no_grouped_task(spark, root):
    groups = b.task_groups(spark, GROUPS)
    store = CurrentLedgerStore(spark, root, b.document_types(spark), {"totals": lambda ledger: group_totals_of(ledger, groups)})
    assert store.read("totals").collect() == []
    store.merge(b.lines(spark, [("2022000.csv", "Aa", "0.1 Bestuur", "B1", 5, 1, OLD)]))
    assert [(r.Taakveld, r.Baten) for r in store.read("totals").collect()] == [("Bestuur", 5.0)]
    store.merge(b.lines(spark, [("2022000.csv", "Aa", "9.9 Overig", "B1", 5, 2, NEW)]))
    assert store.read("totals").collect() == [] and store.read().count() == 1


def test_refresh_reads_changed_files_only(spark, tiny):
    lines = spark.read.parquet(f"{tiny}/iv3_lines.parquet")
    plan = lines_of_years(lines, b.document_types(spark), [2019])._jdf.queryExecution().executedPlan().toString()
    assert "In(source_file, [2019000.csv,2019005.csv])" in plan


def test_release_needs_every_file_and_keeps_the_one_before(spark, root, tiny):
    lines = b.lines(spark, [("2022000.csv", "Aa", "0.1 Bestuur", "B1", 5)])
    snapshots = spark.createDataFrame([(2022, "Aa")], "Jaar int, Gemeenten string")
    with pytest.raises(ValueError, match="Begroting 2017.*classes 2017"):
        release.publish_release(spark, lines, b.document_types(spark), None, None, None, snapshots, root)
    assert StoredTables(spark, root).commit_number() == 0


def test_change_note_of_a_merged_municipality(spark):
    """Aa and Bb merge into Cc. Aa delivers again, Bb for the first time, and Dd stays as it was."""
    docs, groups = b.document_types(spark), b.task_groups(spark, GROUPS)
    rules = b.crosswalk(spark, [(1, "Cc", 2022, 1, "Aa", 1), (1, "Cc", 2022, 2, "Bb", 1)])
    classes = b.static_classes(spark, [("Cc", "P1", "klein", 1000), ("Dd", "P1", "groot", 100)])
    later = b.lines(spark, [
        ("2022000.csv", "Aa", "0.1 Bestuur", "L1", 4, 1, OLD),
        ("2022000.csv", "Dd", "0.1 Bestuur", "L1", 2, 2, OLD),
        ("2022000.csv", "Aa", "0.1 Bestuur", "L1", 5, 3, NEW),
        ("2022000.csv", "Bb", "0.2 Zaken", "L1", 7, 4, NEW),
    ])
    found = release.publication_changes(release.received_before(later), later, docs, groups, rules, classes)
    totals = found.where("Stand = 'Totaal' and Categorie = 'Lasten'").drop("Jaar", "Stand", "Document", "Categorie")
    assert values(totals) == sorted(
        row for level, name in (("municipality", "Cc"), ("country", "Nederland"), ("province", "P1"), ("size_class", "klein"))
        for base in [2.0 if level in ("country", "province") else 0.0]
        for row in ((level, name, "Bestuur", "revised", base + 4, base + 5, 0, 1), (level, name, "Zaken", "added", None, 7.0, 1, 0))
    )
