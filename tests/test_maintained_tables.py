"""Upserts, streams and refreshes end in the same table as a full rebuild, whatever the arrival order."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gemfin.operators.measures import finish_measures, task_measures_exact
from gemfin.operators.taxonomy import group_totals_exact
from gemfin.plans import store as store_module
from gemfin.plans.grouped import grouped_dataset
from gemfin.plans.refresh import refresh_grouped_dataset
from gemfin.plans.store import CurrentLedgerStore, upsert_in_arrival_order
from gemfin.sources.ledger import current_ledger
from gemfin.sources.stored import StoredTables
from gemfin.streaming.ledger_stream import maintain_current_ledger
from tests import builders as b

OLD = dt.datetime(2022, 3, 1)
NEW = dt.datetime(2024, 5, 1)
LATE = dt.datetime(2021, 1, 1)


def sample_lines(spark):
    return b.lines(
        spark,
        [
            ("2022000.csv", "Aa", "0.1 Bestuur", "B1.1", 10, 1, OLD),
            ("2022000.csv", "Aa", "0.2 Zaken", "L1.1", 4, 1, OLD),
            ("2022000.csv", "Aa", "0.1 Bestuur", "B1.1", 11, 2, NEW),
            ("2022000.csv", "Aa", "0.1 Bestuur", "B1.1", 11, 2, NEW),
            ("2022000.csv", "Bb", "0.1 Bestuur", "L1.1", 3, 3, NEW),
            ("2022000.csv", "Bb", "0.1 Bestuur", "L1.1", 9, 4, LATE),
            ("2023005.csv", "Aa", "0.1 Bestuur", "L1.1", 5, 5, OLD),
        ],
    )


def rows(df):
    return sorted(tuple(r) for r in df.select(*sorted(df.columns)).collect())


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="gemfin-state-")


def test_upsert_in_batches_equals_full_ingest(spark, folder):
    lines = sample_lines(spark)
    docs = b.document_types(spark)
    store = CurrentLedgerStore(spark, os.path.join(folder, "ledger"), docs)
    result = upsert_in_arrival_order(store, lines)
    assert rows(result) == rows(current_ledger(lines, docs))


def test_upsert_is_idempotent_and_ignores_older_deliveries(spark, folder):
    lines = sample_lines(spark)
    docs = b.document_types(spark)
    store = CurrentLedgerStore(spark, os.path.join(folder, "ledger"), docs)
    store.merge(lines.where(F.col("loaded_at") >= NEW))
    first = rows(store.read())
    store.merge(lines.where(F.col("loaded_at") >= NEW))
    assert rows(store.read()) == first
    store.merge(lines.where(F.col("loaded_at") < NEW))
    assert rows(store.read()) == rows(current_ledger(lines, docs))


def test_a_merge_writes_only_what_it_brings_in(spark, folder, monkeypatch):
    """Late lines join their delivery's stored rows; after enough merges a file's rows are written together again."""
    docs = b.document_types(spark)
    store = CurrentLedgerStore(spark, os.path.join(folder, "ledger"), docs)
    every = sample_lines(spark).where("source_file = '2023000.csv'")
    store.merge(every)
    first = store.tables.state()["tables"]["ledger"]["parts"]
    added = b.lines(spark, [("2023000.csv", "Zz", "0.1 Bestuur", "B1.1", 7)]).withColumn("delivery_id", F.lit(99).cast("bigint"))
    late = added.withColumn("Categorie", F.lit("L1.1"))
    store.merge(added)
    parts = store.tables.state()["tables"]["ledger"]["parts"]
    assert first.items() < parts.items()
    new = store.tables.read("ledger", only=parts.keys() - first.keys())
    assert new.count() == 1
    store.merge(late)
    whole = rows(current_ledger(every.unionByName(added).unionByName(late), docs))
    assert rows(store.read()) == whole
    monkeypatch.setattr(store_module, "MERGES_KEPT", 2)
    store.merge(late)
    assert rows(store.read()) == whole
    assert len(store.tables.state()["tables"]["ledger"]["parts"]) == 1


def test_upsert_resumes_after_the_last_watermark(spark, folder):
    lines = sample_lines(spark)
    docs = b.document_types(spark)
    path = os.path.join(folder, "ledger")
    store = CurrentLedgerStore(spark, path, docs)
    store.merge(lines.where(F.year("loaded_at") <= 2022))
    # A fresh store object stands for a restarted job.
    resumed = CurrentLedgerStore(spark, path, docs)
    assert resumed.watermark() == OLD
    assert rows(upsert_in_arrival_order(resumed, lines)) == rows(current_ledger(lines, docs))


def test_stream_in_any_arrival_order_equals_full_ingest(spark, folder):
    lines = sample_lines(spark)
    docs = b.document_types(spark)
    landing = os.path.join(folder, "landing")
    # Newest lines land first, the late and old ones afterwards, one file each.
    for i, cond in enumerate([F.col("loaded_at") >= NEW, F.col("loaded_at") == LATE, F.col("loaded_at") == OLD]):
        lines.where(cond).coalesce(1).write.mode("append").parquet(landing + f"/part{i}")
    groups = b.task_groups(spark, [("Bestuur", "0.1 "), ("Zaken", "0.2")])
    store = maintain_current_ledger(
        spark,
        landing + "/*",
        docs,
        os.path.join(folder, "ledger"),
        os.path.join(folder, "checkpoint"),
        task_groups=groups,
        max_files_per_trigger=1,
    )
    assert rows(store.read()) == rows(current_ledger(lines, docs))
    expected = finish_measures(group_totals_exact(task_measures_exact(current_ledger(lines, docs)), groups))
    got = store.read("totals")
    assert rows(got) == rows(expected.select(*got.columns))
    # Restarting on the same checkpoint reads nothing twice and changes nothing.
    again = maintain_current_ledger(
        spark, landing + "/*", docs, os.path.join(folder, "ledger"), os.path.join(folder, "checkpoint")
    )
    assert rows(again.read()) == rows(current_ledger(lines, docs))


def test_stream_keeps_no_copy_of_a_batch(spark, folder, monkeypatch):
    landing = os.path.join(folder, "landing")
    sample_lines(spark).write.parquet(landing)
    kept = []
    monkeypatch.setattr(CurrentLedgerStore, "merge", lambda self, batch: kept.append(batch.storageLevel.useMemory or batch.storageLevel.useDisk))
    maintain_current_ledger(spark, landing, b.document_types(spark), os.path.join(folder, "ledger"), os.path.join(folder, "checkpoint"))
    assert kept == [False]


def test_refresh_rebuilds_changed_years_only_and_equals_full_build(spark, folder):
    lines = sample_lines(spark)
    docs = b.document_types(spark)
    groups = b.task_groups(spark, [("Bestuur", "0.1 "), ("Zaken", "0.2")])
    cw = b.no_crosswalk(spark)
    classes = b.static_classes(spark, [("Aa", "P1", "klein", 1000)])
    path = os.path.join(folder, "grouped")
    earlier = lines.where(F.col("loaded_at") < NEW)
    refresh_grouped_dataset(spark, earlier, docs, groups, cw, classes, path)
    untouched = StoredTables(spark, path).state()["tables"]["grouped"]["parts"]["_Jaar=2023"]
    refreshed = refresh_grouped_dataset(spark, lines, docs, groups, cw, classes, path)
    assert rows(refreshed) == rows(grouped_dataset(lines, docs, groups, cw, classes))
    assert StoredTables(spark, path).state()["tables"]["grouped"]["parts"]["_Jaar=2023"] == untouched
