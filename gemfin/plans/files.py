"""Files in, files out: build the datasets from folders of CSV extracts and class files.

``build_grouped_from_csv`` reads ``<year><code>.csv`` ledger extracts (``000``
budget, ``005`` annual accounts) for the requested years and a static class
file of any common delimiter; ``build_detail_from_csv`` reads the extracts the
detail dataset uses and the ``<year>.csv`` class snapshots. Both write the full
dataset as Parquet partitioned by ``Jaar`` and a CSV export. A missing extract
is an error; years outside a document's availability are never opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gemfin.operators.measures import DEFAULT_AMOUNT
from gemfin.operators.restatement import APPORTION
from gemfin.plans import detail, grouped
from gemfin.sources.classes import SNAPSHOT_FALLBACK, yearly_classes
from gemfin.sources.csv import read_ledger_extracts, read_static_classes_csv, read_yearly_classes_csv

CODES = {"Begroting": "000", "Jaarrekening": "005"}


def extract_paths(folder: str, years: range, documents: dict[str, int | None] | None = None) -> list[str]:
    """Paths of the extracts to read: every year for each document up to its last available year."""
    last = documents or {doc: None for doc in CODES}
    out = []
    for year in years:
        for doc, code in CODES.items():
            if doc in last and (last[doc] is None or year <= last[doc]):
                out.append(f"{folder.rstrip('/')}/{year}{code}.csv")
    return out


def build_grouped_from_csv(
    spark: SparkSession,
    extracts_folder: str,
    classes_csv: str,
    task_groups: DataFrame,
    boundary_changes: DataFrame,
    document_types: DataFrame,
    out_folder: str,
    years: tuple[int, int] = grouped.GROUPED_YEARS,
    amount: str = DEFAULT_AMOUNT,
    mode: str = APPORTION,
) -> DataFrame:
    """The grouped dataset from CSV files; written to ``out_folder``/table and ``out_folder``/csv."""
    paths = extract_paths(extracts_folder, range(years[0], years[1] + 1))
    lines = read_ledger_extracts(spark, paths)
    classes = read_static_classes_csv(spark, classes_csv)
    df = grouped.grouped_dataset(lines, document_types, task_groups, boundary_changes, classes, amount, mode, years)
    table = f"{out_folder.rstrip('/')}/table"
    grouped.write_grouped_dataset(df, table, f"{out_folder.rstrip('/')}/csv")
    return grouped.read_grouped_table(spark, table)


def build_detail_from_csv(
    spark: SparkSession,
    extracts_folder: str,
    snapshots_folder: str,
    document_types: DataFrame,
    out_folder: str,
    amounts: dict[int, str] | None = None,
) -> DataFrame:
    """The detail dataset from CSV files; written to ``out_folder``/table and ``out_folder``/recent_csv.

    ``amounts`` names the amount column of single years, such as a newest year with first-release
    amounts only; all others use the default one.
    """
    first, last = detail.DETAIL_YEARS
    paths = extract_paths(extracts_folder, range(first, last + 1), detail.LAST_YEAR_PER_DOCUMENT)
    lines = read_ledger_extracts(spark, paths)
    snapshot_years = sorted({SNAPSHOT_FALLBACK.get(y, y) for y in range(first, last + 1)})
    snaps = yearly_classes(
        read_yearly_classes_csv(spark, [f"{snapshots_folder.rstrip('/')}/{y}.csv" for y in snapshot_years])
    )
    rows = detail.detail_rows_exact(lines, document_types, snaps, amounts=amounts)
    table = f"{out_folder.rstrip('/')}/table"
    detail.write_detail_dataset(rows, table, f"{out_folder.rstrip('/')}/recent_csv")
    return detail.read_detail_table(spark, table)
