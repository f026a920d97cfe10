"""Refresh a stored grouped dataset after new deliveries, rebuilding only the years that changed.

Every build stores, next to the dataset, which delivery of each (Jaar, Document, Gemeenten) it was
built from. A refresh compares those with the current deliveries and rebuilds the years in which one
differs, from the extract files of those years alone. A year's grouped rows depend only on that
year's two extracts (restatement and rollups never cross years), so the refreshed table equals a full
rebuild.

The rebuilt years and the deliveries behind them become visible in one commit (see
``sources.stored``). A stopped refresh changes nothing, and a year that new deliveries empty is gone.

Changes to the classes, the taxonomy or the crosswalk affect every year; pass ``full=True`` after
changing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gemfin.operators.measures import DEFAULT_AMOUNT
from gemfin.operators.restatement import APPORTION
from gemfin.plans.grouped import GROUPED_COLUMNS, GROUPED_YEARS, grouped_dataset, restrict_years
from gemfin.sources.ledger import extract_files, latest_deliveries
from gemfin.sources.stored import StoredTables, partition_key

DELIVERIES_SCHEMA = "Jaar int, Document string, Gemeenten string, delivery_id bigint"


def used_deliveries(lines: DataFrame, document_types: DataFrame, years=GROUPED_YEARS) -> DataFrame:
    """The current delivery of every (Jaar, Document, Gemeenten) in the dataset's years."""
    current = latest_deliveries(restrict_years(lines, years)).join(
        extract_files(lines, document_types), "source_file"
    )
    first, last = years
    return current.where(F.col("Jaar").between(first, last)).select("Jaar", "Document", "Gemeenten", "delivery_id")


def changed_years(current: DataFrame, stored: DataFrame) -> list[int]:
    """Years whose current deliveries differ from the stored ones."""
    key = ["Jaar", "Document", "Gemeenten"]
    diff = current.alias("c").join(stored.alias("s"), key, "full_outer").where(
        ~F.col("c.delivery_id").eqNullSafe(F.col("s.delivery_id"))
    )
    return sorted(r[0] for r in diff.select("Jaar").distinct().collect())


def lines_of_years(lines: DataFrame, document_types: DataFrame, years: list[int]) -> DataFrame:
    """The lines of these years' extract files, by exact names, so that the filter reaches the scan."""
    codes = [row.code for row in document_types.select("code").distinct().collect()]
    return lines.where(F.col("source_file").isin([f"{year}{code}.csv" for year in years for code in codes]))


def refresh_grouped_dataset(
    spark: SparkSession,
    lines: DataFrame,
    document_types: DataFrame,
    task_groups: DataFrame,
    boundary_changes: DataFrame,
    classes_raw: DataFrame,
    table_path: str,
    amount: str = DEFAULT_AMOUNT,
    mode: str = APPORTION,
    years=GROUPED_YEARS,
    full: bool = False,
) -> DataFrame:
    """Bring the grouped dataset at ``table_path`` up to date with ``lines``; returns the stored table."""
    tables = StoredTables(spark, table_path)
    current = used_deliveries(lines, document_types, years)
    first_build = "grouped" not in tables.state()["tables"]
    if full or first_build:
        changed = list(range(years[0], years[1] + 1))
    else:
        changed = changed_years(current, tables.read("deliveries", DELIVERIES_SCHEMA))
    if changed:
        rows = grouped_dataset(
            lines_of_years(lines, document_types, changed),
            document_types, task_groups, boundary_changes, classes_raw, amount, mode, years,
        )
        staged = {"grouped": tables.stage(rows, ["Jaar"]), "deliveries": tables.stage(current, ["Jaar"])}
        tables.commit(staged, {"grouped": [partition_key(Jaar=year) for year in changed]})
    return tables.read("grouped").select(*GROUPED_COLUMNS)
