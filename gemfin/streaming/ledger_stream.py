"""Keep the current ledger, and task-group totals, up to date from a stream of landed lines.

Lines are read with Structured Streaming from the folder (or glob) where
extract lines land, in whatever order they arrive. Each micro-batch is merged
into the stored current-ledger table by (source_file, Gemeenten) through
``foreachBatch`` (see ``plans.store``), so a late delivery that is older than
the stored one changes nothing and a delivery landed twice counts once. The
stream's checkpoint records which input files were consumed; the merge is
idempotent, so a micro-batch replayed after a restart leaves the table as it
was, and none is lost or double counted.

Group totals are kept beside the ledger: each merge recomputes them for the
(Jaar, Document) partitions it touches and replaces both in one commit. This
retracts the contribution of superseded deliveries without keeping per-key
state in memory, also where a file has no grouped task left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gemfin.operators.measures import finish_measures, task_measures_exact
from gemfin.operators.taxonomy import group_totals_exact
from gemfin.plans.store import CurrentLedgerStore
from gemfin.sources.tables import LEDGER_LINES_SCHEMA

GROUP_TOTAL_COLUMNS = ["Jaar", "Document", "Gemeenten", "Taakveld", "Baten", "Lasten", "Saldo"]


def as_glob(path: str) -> str:
    """A glob matching exactly ``path``: file streams need a folder or a glob, not a single file name."""
    return path[:-1] + f"[{path[-1]}]"


def read_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed ledger lines as a stream, with the declared schema."""
    reader = spark.readStream.schema(LEDGER_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def group_totals_of(ledger: DataFrame, task_groups: DataFrame) -> DataFrame:
    """Unrestated task-group totals of the given ledger rows."""
    return finish_measures(group_totals_exact(task_measures_exact(ledger), task_groups)).select(*GROUP_TOTAL_COLUMNS)


def maintain_current_ledger(
    spark: SparkSession,
    source: str,
    document_types: DataFrame,
    table_path: str,
    checkpoint_path: str,
    task_groups: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    run_until_caught_up: bool = True,
):
    """Start (or resume) the stream that upserts arriving lines into the current-ledger table.

    With ``task_groups`` the store also has a table ``totals`` of unrestated task-group totals.
    With ``run_until_caught_up`` the stream processes what has landed and stops; otherwise it
    keeps running and the started query is returned.
    """
    derived = {} if task_groups is None else {"totals": lambda ledger: group_totals_of(ledger, task_groups)}
    store = CurrentLedgerStore(spark, table_path, document_types, derived)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Landed files can be read again, a few columns at a time. A kept copy of a large batch would take
        # the memory that the merge needs, and then go to disk.
        if not batch.isEmpty():
            store.merge(batch)

    writer = (
        read_line_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_path)
    )
    if run_until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return store
    return writer.start()
