"""The stored current-ledger table and merging new deliveries into it.

A merge writes only the rows of deliveries that it brings in, to new partitions of
(Jaar, Document, merge). Beside them, a small table names the current delivery of every
municipality and file, and the merge that holds its rows; readers see just those. So a
newer delivery replaces the stored one in full (keys it no longer carries disappear), an
older one changes nothing, merging the same batch twice gives the same table, and a merge
costs as much as its batch, however large the table has become. Lines that arrive later
for a stored delivery are put together with its stored rows.

After ``MERGES_KEPT`` merges into one file, its current rows are written together again,
which removes those of replaced deliveries.

The merged partitions, everything derived from them and the batch's loaded_at
watermark become visible in one commit (see ``sources.stored``). A stopped
merge changes nothing, and a restart resumes after the last watermark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from gemfin.functions.frames import bounded_broadcast
from gemfin.session import ensure_checkpoint_dir
from gemfin.sources.ledger import CURRENT_LEDGER_COLUMNS, CURRENT_LEDGER_SCHEMA, current_deliveries, current_extract_rows
from gemfin.sources.stored import StoredTables, partition_key
from gemfin.sources.tables import LEDGER_LINES_SCHEMA

PARTITIONS = ["Jaar", "Document"]
MERGES_KEPT = 20
CURRENT_SCHEMA = "Jaar int, Document string, Gemeenten string, delivery_id bigint, loaded_at timestamp, merge int"
LEDGER_PART_SCHEMA = CURRENT_LEDGER_SCHEMA + ", merge int"


def _rows_of(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Stored ``rows`` of the ``current`` deliveries, from the merge that holds them."""
    live = bounded_broadcast(current.select("delivery_id", "merge"))
    return rows.join(live, ["delivery_id", "merge"], "left_semi").select(*CURRENT_LEDGER_COLUMNS)


class CurrentLedgerStore:
    """A current-ledger table at ``path`` with its arrival watermark.

    ``derived`` names tables to keep beside it, each a function of the ledger's rows that works
    file by file; they are replaced for the same files in the same commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, document_types: DataFrame, derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None
    ):
        self.spark = spark
        self.tables = StoredTables(spark, path)
        self.document_types = document_types
        self.derived = derived or {}

    def read(self, name: str = "ledger") -> DataFrame:
        """The stored rows, or those of a derived table; typed and empty before the first merge."""
        if name in self.derived and name not in self.tables.state()["tables"]:
            return self.derived[name](self.read()).limit(0)
        state = self.tables.state()
        if name != "ledger" or name not in state["tables"]:
            return self.tables.read(name, CURRENT_LEDGER_SCHEMA, state=state)
        return _rows_of(self.tables.read(name, state=state), self.tables.read("current", state=state))

    def watermark(self) -> dt.datetime | None:
        """The latest loaded_at of a merged batch, or None."""
        stored = self.tables.state()["details"].get("watermark")
        return None if stored is None else self.spark.range(1).select(F.timestamp_micros(F.lit(stored))).first()[0]

    def _as_lines(self, rows: DataFrame) -> DataFrame:
        """Stored rows back in landed-line form (source_file rebuilt from year and document code)."""
        codes = self.document_types.select("code", "Document")
        return rows.join(codes, "Document").select(
            F.concat(F.col("Jaar").cast("string"), F.col("code"), F.lit(".csv")).alias("source_file"),
            "Gemeenten",
            "TaakveldBalanspost",
            "Categorie",
            "k_1ePlaatsing_1",
            "k_2ePlaatsing_2",
            "delivery_id",
            "loaded_at",
        )

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of landed lines; only rows of deliveries that it brings in are written."""
        ensure_checkpoint_dir(self.spark)
        lines = batch.select(*[c.split(" ")[0] for c in LEDGER_LINES_SCHEMA.split(", ")])
        state = self.tables.state()
        number = state["number"] + 1
        arrived = current_deliveries(lines, self.document_types)
        touched = [partition_key(**row.asDict()) for row in arrived.select(*PARTITIONS).distinct().collect()]
        parts = {key: [part for part in state["tables"].get("ledger", {}).get("parts", {}) if part.startswith(f"{key}/")] for key in touched}
        crowded = [key for key in touched if len(parts[key]) >= MERGES_KEPT]
        known = self.tables.read("current", CURRENT_SCHEMA, only=touched, state=state)
        rewritten = self.tables.read("current", CURRENT_SCHEMA, only=crowded, state=state).withColumn("merge", F.lit(number))
        latest = (
            known.unionByName(rewritten).unionByName(arrived.withColumn("merge", F.lit(number)))
            .groupBy(*PARTITIONS, "Gemeenten", "delivery_id").agg(F.max("loaded_at").alias("loaded_at"), F.max("merge").alias("merge"))
            .groupBy(*PARTITIONS, "Gemeenten").agg(F.max(F.struct("loaded_at", "delivery_id", "merge")).alias("latest"))
            .select(*PARTITIONS, "Gemeenten", "latest.delivery_id", "latest.loaded_at", "latest.merge")
        )
        latest = bounded_broadcast(latest)
        written = latest.where(F.col("merge") == number).drop("merge")
        stored = self.tables.read("ledger", LEDGER_PART_SCHEMA, only=[part for key in touched for part in parts[key]], state=state)
        continued = known.join(written.select("delivery_id"), "delivery_id", "left_semi")
        if not continued.isEmpty():
            lines = lines.unionByName(self._as_lines(_rows_of(stored, continued)))
        rows = current_extract_rows(lines, self.document_types, current=written, by_file=True).withColumn("merge", F.lit(number))
        staged = {
            "ledger": self.tables.stage(rows, [*PARTITIONS, "merge"], arranged=True),
            "current": self.tables.stage(latest, PARTITIONS),
        }
        whole = _rows_of(stored.unionByName(self.tables.read_staged(staged["ledger"])), latest) if self.derived else None
        for name, derive in self.derived.items():
            staged[name] = self.tables.stage(derive(whole), PARTITIONS)
        before = state["details"].get("watermark")
        marks = [mark for mark in (before, batch.agg(F.unix_micros(F.max("loaded_at"))).first()[0]) if mark is not None]
        replaced = {name: touched for name in staged} | {"ledger": [part for key in crowded for part in parts[key]]}
        self.tables.commit(staged, replaced, {"watermark": max(marks, default=None)})


def arrival_batches(lines: DataFrame, after=None) -> list[tuple]:
    """Half-open loaded_at ranges, one per calendar year of arrival, after ``after``.

    Only the distinct arrival years reach the driver, never rows.
    """
    arrived = lines if after is None else lines.where(F.col("loaded_at") >= F.lit(after))
    years = sorted(r[0] for r in arrived.select(F.year("loaded_at")).distinct().collect() if r[0] is not None)
    return [(y, y + 1) for y in years]


def upsert_in_arrival_order(store: CurrentLedgerStore, lines: DataFrame) -> DataFrame:
    """Merge ``lines`` into ``store`` one arrival year at a time, resuming at the watermark.

    Lines that share the watermark's timestamp are merged again, which changes nothing for those stored.
    """
    after = store.watermark()
    arrived = lines if after is None else lines.where(F.col("loaded_at") >= F.lit(after))
    with store.tables.scratch_folder() as folder:
        # Sorted out by year in one pass, lines are not read again for every other year.
        arrived.withColumn("_arrived", F.year("loaded_at")).write.partitionBy("_arrived").parquet(folder)
        by_year = store.spark.read.schema(lines.withColumn("_arrived", F.lit(0)).schema).parquet(folder)
        for first, _ in arrival_batches(by_year.select("loaded_at")):
            store.merge(by_year.where(F.col("_arrived") == first).drop("_arrived"))
    return store.read()
