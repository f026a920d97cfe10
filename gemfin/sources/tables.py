"""Typed readers for the landed tables.

Every table is read with a declared schema so that columns bind by name and
types never depend on inference. The folder is always an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_LINES_SCHEMA = (
    "source_file string, Gemeenten string, TaakveldBalanspost string, Categorie string, "
    "k_1ePlaatsing_1 decimal(18,3), k_2ePlaatsing_2 decimal(18,3), "
    "delivery_id bigint, loaded_at timestamp"
)
DOCUMENT_TYPES_SCHEMA = "code string, Document string"
TASK_GROUPS_SCHEMA = "group_name string, prefix string"
BOUNDARY_CHANGES_SCHEMA = (
    "rule_no bigint, target string, last_year int, edge_no int, source string, weight decimal(5,4)"
)
YEARLY_CLASSES_SCHEMA = (
    "source_file string, Gemeenten string, Provincie string, Gemeentegrootte string, "
    "Stedelijkheid int, Inwonertal string"
)

SCHEMAS = {
    "iv3_lines": LEDGER_LINES_SCHEMA,
    "document_types": DOCUMENT_TYPES_SCHEMA,
    "task_groups": TASK_GROUPS_SCHEMA,
    "boundary_changes": BOUNDARY_CHANGES_SCHEMA,
    "yearly_classes": YEARLY_CLASSES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed Parquet table; tables with a fixed layout get their declared schema.

    The static class table is read as stored, since its population column is optional
    and its name varies (see ``sources.classes.static_classes``).
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class LedgerTables:
    """The landed tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
