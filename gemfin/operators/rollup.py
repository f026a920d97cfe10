"""Rollups to the country and to peer groups (province, size class, urbanisation).

The levels are *parallel* grouping sets, never crossed (no province by size
class), computed in one aggregation: Spark expands each row once per level and
aggregates partially before the shuffle, so the national key's skew is
absorbed map-side. A level is recognised with ``grouping()``, never by a null
class value, so a member with a null class is simply in no group of that level
rather than being mistaken for the country row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gemfin.functions import per_inhabitant

COUNTRY = "country"
COUNTRY_NAME = "Nederland"
GROUPED_LEVELS = {COUNTRY: None, "province": "Provincie", "size_class": "Grootteklasse"}
DETAIL_LEVELS = {
    COUNTRY: None,
    "province": "Provincie",
    "size_class": "Gemeentegrootte",
    "urbanisation": "Stedelijkheid",
}


def parallel_rollups(
    df: DataFrame,
    base_keys: list[str],
    levels: dict[str, str | None],
    sums: list[str],
    population: str | None = None,
    label: str = "Gemeenten",
    entity_level: str | None = None,
) -> DataFrame:
    """Sum ``sums`` per ``base_keys`` for every level; one row per level, label and key.

    ``levels`` maps a level name to its class column (None for the country). The class
    value becomes ``label`` (as text); the country row is labelled ``Nederland``. With
    ``population`` its known values are summed too, 0 when none is known. With
    ``entity_level`` the members themselves (rows of one ``label``) come out as one more
    grouping set of the same aggregation, keeping their own population (null if unknown),
    so members and rollups share one pass over the input.
    """
    class_cols = [c for c in levels.values() if c]
    sets = [base_keys + ([c] if c else []) for c in levels.values()]
    group_cols = [*base_keys, *class_cols]
    if entity_level:
        sets = [base_keys + [label], *sets]
        group_cols = [*base_keys, label, *class_cols]
    aggs = [F.sum(s).alias(s) for s in sums]
    if population:
        aggs.append(F.sum(population).cast("bigint").alias("_pop"))
    aggs += [F.grouping(c).alias(f"_g_{c}") for c in ([label] if entity_level else []) + class_cols]
    rolled = df.groupingSets(sets, *group_cols).agg(*aggs)

    level: Column = F.lit(None).cast("string")
    name: Column = F.lit(None).cast("string")
    for lvl, c in levels.items():
        if c is None:
            in_level = F.lit(True)
            for other in class_cols + ([label] if entity_level else []):
                in_level = in_level & (F.col(f"_g_{other}") == 1)
            value = F.lit(COUNTRY_NAME)
        else:
            in_level = F.col(f"_g_{c}") == 0
            value = F.col(c).cast("string")
        level = F.when(in_level, F.lit(lvl)).otherwise(level)
        name = F.when(in_level, value).otherwise(name)
    if entity_level:
        is_entity = F.col(f"_g_{label}") == 0
        level = F.when(is_entity, F.lit(entity_level)).otherwise(level)
        name = F.when(is_entity, F.col(label)).otherwise(name)
    out_cols = [level.alias("level"), name.alias(label), *base_keys, *sums]
    if population:
        pop = F.col("_pop")
        if entity_level:
            pop = F.when(F.col(f"_g_{label}") == 0, pop).otherwise(F.coalesce(pop, F.lit(0).cast("bigint")))
        else:
            pop = F.coalesce(pop, F.lit(0).cast("bigint"))
        out_cols.append(pop.alias(population))
    return rolled.select(*out_cols).where(F.col(label).isNotNull())


def rollup_per_inhabitant(total: str, population: str) -> Column:
    """A group's value per inhabitant: a ratio of sums, null when the population sum is 0."""
    return per_inhabitant(F.col(total), F.col(population))


def peer_group_means(
    df: DataFrame, base_keys: list[str], levels: dict[str, str], value: str = "Waarde", label: str = "peer"
) -> DataFrame:
    """Unweighted mean of the non-null ``value`` per peer group, for rows lacking a population.

    Returns one row per level, peer and key; the mean is null when every value is null.
    """
    rolled = parallel_rollups(
        df.withColumn("_v", F.col(value)).withColumn("_n", F.col(value).isNotNull().cast("bigint")),
        base_keys,
        levels,
        ["_v", "_n"],
        label=label,
    )
    return rolled.select(
        "level",
        label,
        *base_keys,
        F.try_divide(F.col("_v"), F.nullif(F.col("_n"), F.lit(0))).cast("double").alias(value),
    )


def basis_summary(df: DataFrame, basis: str = "Stand", total_label: str = "Totaal") -> DataFrame:
    """One row: distinct non-null bases, whether every row is a total (and there is one), row count."""
    return df.agg(
        F.count_distinct(basis).cast("bigint").alias("n_bases"),
        (
            F.coalesce(F.bool_and(F.coalesce(F.col(basis) == total_label, F.lit(False))), F.lit(False))
            & (F.count(F.lit(1)) > 0)
        ).alias("only_totaal"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )
