"""Attach class dimensions and population to fact rows, and express values per inhabitant.

Dimensions are joined by exact name with equality joins only. They are small
next to the facts, so adaptive execution broadcasts them after measuring them
at run time; if one ever outgrows the broadcast limit the same plan falls back
to a shuffle join instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gemfin.functions import per_inhabitant
from gemfin.sources.classes import snapshot_year

TOTAL = "Totaal"
PER_INHABITANT = "Per inwoner"


def attach_static_classes(facts: DataFrame, classes: DataFrame) -> DataFrame:
    """Left join on exact ``Gemeenten``; names without a class row keep nulls. Null names never match."""
    return facts.join(classes, "Gemeenten", "left")


def attach_population(facts: DataFrame, populations: DataFrame) -> DataFrame:
    """Left join of known (Gemeenten, Inwoners) pairs, for facts that lack a population."""
    return facts.join(populations, "Gemeenten", "left")


def attach_snapshot(facts: DataFrame, snapshots: DataFrame, year: str = "Jaar") -> DataFrame:
    """Inner join with the class snapshot of the fact's year (2026 uses 2025); unmatched names drop."""
    snap = snapshots.withColumnsRenamed({"Jaar": "_snapshot_year", "Gemeenten": "_snapshot_name"})
    return facts.join(
        snap,
        (F.col("Gemeenten") == F.col("_snapshot_name"))
        & (snapshot_year(F.col(year)) == F.col("_snapshot_year")),
        "inner",
    ).drop("_snapshot_year", "_snapshot_name")


def snapshot_gaps(facts: DataFrame, snapshots: DataFrame, year: str = "Jaar") -> DataFrame:
    """Facts whose name is missing from the class snapshot of their year."""
    snap = snapshots.select(F.col("Gemeenten").alias("_g"), F.col("Jaar").alias("_snapshot_year"))
    return facts.join(
        snap,
        (F.col("Gemeenten") == F.col("_g")) & (snapshot_year(F.col(year)) == F.col("_snapshot_year")),
        "left_anti",
    )


def with_bases(df: DataFrame, value: str = "Waarde", population: str = "Inwoners", include: bool = True) -> DataFrame:
    """Emit each row as ``Totaal`` and, where the population is known, also ``Per inwoner``.

    The per-inhabitant value is ``1000 * value / population`` in euros, null when the
    population is 0. One generator over a two-element array, so no second pass.
    """
    total = F.struct(F.lit(TOTAL).alias("Stand"), F.col(value).cast("double").alias("_v"))
    options = [total]
    if include:
        per = F.when(
            F.col(population).isNotNull(),
            F.struct(
                F.lit(PER_INHABITANT).alias("Stand"),
                per_inhabitant(F.col(value), F.col(population)).alias("_v"),
            ),
        )
        options.append(per)
    exploded = df.withColumn("_basis", F.explode(F.array(*options))).where(F.col("_basis").isNotNull())
    return exploded.withColumn("Stand", F.col("_basis.Stand")).withColumn(value, F.col("_basis._v")).drop(
        "_basis"
    )
