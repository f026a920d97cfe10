"""Municipality class dimensions: static classes and yearly snapshots.

Names are compared exactly (case, accents, Unicode form and spaces all count).
Identical repeated rows collapse; a name with two *different* rows would
multiply fact rows in a join, so those jobs fail instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gemfin.functions import fail_when, parse_decimal_comma_integer, year_of_snapshot

# Population columns a static class file may carry, in order of preference.
POPULATION_COLUMNS = ("Inwoners", "Inwonertal", "Population", "Populatie")
STATIC_COLUMNS = ["Gemeenten", "Provincie", "Grootteklasse", "Inwoners"]
YEARLY_COLUMNS = ["Jaar", "Gemeenten", "Provincie", "Gemeentegrootte", "Stedelijkheid", "Inwonertal"]


def population_column(df: DataFrame) -> str | None:
    """The first population column present in ``df``, or None."""
    for name in POPULATION_COLUMNS:
        if name in df.columns:
            return name
    return None


def static_classes(raw: DataFrame, validate: bool = True) -> DataFrame:
    """One row per distinct name with Provincie, Grootteklasse and Inwoners (bigint or null).

    Missing class columns come out as nulls; with ``validate`` a name having two different
    rows fails the job.
    """
    pop = population_column(raw)
    cols = [
        F.col("Gemeenten").cast("string"),
        (F.col("Provincie") if "Provincie" in raw.columns else F.lit(None)).cast("string").alias("Provincie"),
        (F.col("Grootteklasse") if "Grootteklasse" in raw.columns else F.lit(None))
        .cast("string")
        .alias("Grootteklasse"),
        (F.col(pop) if pop else F.lit(None)).cast("bigint").alias("Inwoners"),
    ]
    distinct = raw.select(*cols).distinct()
    if not validate:
        return distinct
    counted = distinct.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("Gemeenten")))
    return counted.where(
        fail_when(F.col("_n") > 1, "a municipality has two different static class rows")
    ).drop("_n")


def has_class_columns(raw: DataFrame) -> bool:
    """Whether both peer-group columns are present, which rollups require."""
    return "Provincie" in raw.columns and "Grootteklasse" in raw.columns


def known_populations(raw: DataFrame) -> DataFrame:
    """(Gemeenten, Inwoners) for names with a known population; fails on two different values."""
    classes = static_classes(raw, validate=False).where(F.col("Inwoners").isNotNull())
    pops = classes.groupBy("Gemeenten").agg(
        F.min("Inwoners").alias("Inwoners"), F.max("Inwoners").alias("_max")
    )
    return pops.where(
        fail_when(F.col("Inwoners") != F.col("_max"), "a municipality has two different populations")
    ).drop("_max")


def yearly_classes(raw: DataFrame, validate: bool = True) -> DataFrame:
    """Typed yearly snapshots: one row per distinct (Jaar, Gemeenten).

    Jaar comes from the snapshot file name; Inwonertal is parsed from text with a decimal
    comma. With ``validate`` a (Jaar, Gemeenten) having two different rows fails the job.
    """
    typed = raw.select(
        year_of_snapshot("source_file").alias("Jaar"),
        "Gemeenten",
        "Provincie",
        "Gemeentegrootte",
        F.col("Stedelijkheid").cast("int"),
        parse_decimal_comma_integer("Inwonertal").alias("Inwonertal"),
    ).distinct()
    if not validate:
        return typed
    counted = typed.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("Jaar", "Gemeenten")))
    return counted.where(
        fail_when(F.col("_n") > 1, "a municipality has two different rows in one yearly snapshot")
    ).drop("_n")


# Ledger years without a snapshot of their own, and the snapshot year they use instead.
SNAPSHOT_FALLBACK = {2026: 2025}


def snapshot_year(year: str | Column = "Jaar", fallback: dict[int, int] | None = None) -> Column:
    """The class snapshot year used for a ledger year (2026 uses 2025)."""
    y = F.col(year) if isinstance(year, str) else year
    out = y
    for missing, used in (fallback or SNAPSHOT_FALLBACK).items():
        out = F.when(y == missing, F.lit(used)).otherwise(out)
    return out


def write_dimension(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store a dimension table in place of the one before."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
