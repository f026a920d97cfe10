"""Comparisons over the published datasets: budget against accounts, year on year, peers, shares.

Each is a grouping or a window keyed by a whole series (one entity, basis,
group and measure), so partitions stay small and no entity is collected whole
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gemfin.functions import safe_ratio

BUDGET = "Begroting"
ACCOUNTS = "Jaarrekening"


def budget_vs_accounts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Budget and accounts value side by side per key, with difference and ratio."""
    return _compared(rows.groupBy(*keys).agg(*_both_documents("Waarde")), keys)


def measures_budget_vs_accounts(rows: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """``budget_vs_accounts`` of rows with a column per measure, which become rows only after they have met."""
    met = rows.groupBy(*keys).agg(*[F.struct(F.lit(m).alias("Categorie"), *_both_documents(m)).alias(m) for m in measures])
    return _compared(met.select(*keys, F.inline(F.array(*measures))), [*keys, "Categorie"])


def _both_documents(value: str) -> list[Column]:
    pairs = ((BUDGET, "begroting"), (ACCOUNTS, "jaarrekening"))
    return [F.max(F.when(F.col("Document") == document, F.col(value))).alias(name) for document, name in pairs]


def _compared(wide: DataFrame, keys: list[str]) -> DataFrame:
    return wide.select(
        *keys,
        "begroting",
        "jaarrekening",
        (F.col("jaarrekening") - F.col("begroting")).alias("difference"),
        safe_ratio(F.col("jaarrekening"), F.col("begroting")).alias("ratio"),
    )


def year_over_year(rows: DataFrame, series: list[str], year: str = "Jaar") -> DataFrame:
    """Each row with the value of the year before in the same series, and the change."""
    w = Window.partitionBy(*series).orderBy(F.col("_year")).rangeBetween(-1, -1)
    with_prev = rows.withColumn("_year", F.col(year).cast("int")).withColumn(
        "previous", F.max("Waarde").over(w)
    )
    return with_prev.drop("_year").withColumn("change", F.col("Waarde") - F.col("previous"))


def share_of_total(rows: DataFrame, group: list[str], value: str = "Waarde", total: str = "total") -> DataFrame:
    """Each row's value with the group's total and its share of it (null when the total is 0)."""
    w = Window.partitionBy(*group)
    return rows.withColumn(total, F.sum(value).over(w)).withColumn(
        "share", safe_ratio(F.col(value), F.col(total))
    )


def rank_within(rows: DataFrame, group: list[str], value: str = "Waarde") -> DataFrame:
    """Rank each row within its group by ``value``, highest first (ties share a rank), with group size.

    Groups are peer groups within one year, document, task group and measure, so each
    window partition holds at most the members of one peer group.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return rows.withColumn("rank", F.rank().over(w).cast("bigint")).withColumn(
        "n_members", F.count(F.lit(1)).over(Window.partitionBy(*group)).cast("bigint")
    )


def series_change(rows: DataFrame, series: list[str], year: str = "Jaar", value: str = "Waarde") -> DataFrame:
    """Per series: first and last year with a value, both values, the change and the yearly growth rate.

    The growth rate is ``(last / first) ** (1 / (last_year - first_year)) - 1``, null unless both
    values are positive and the years differ.
    """
    present = rows.where(F.col(value).isNotNull()).withColumn("_y", F.col(year).cast("int"))
    agg = present.groupBy(*series).agg(
        F.min("_y").alias("first_year"),
        F.max("_y").alias("last_year"),
        F.min_by(value, "_y").alias("first_value"),
        F.max_by(value, "_y").alias("last_value"),
    )
    span = F.col("last_year") - F.col("first_year")
    ok = (F.col("first_value") > 0) & (F.col("last_value") > 0) & (span > 0)
    growth = F.when(ok, F.pow(F.col("last_value") / F.col("first_value"), F.lit(1.0) / span) - F.lit(1.0))
    return agg.withColumn("change", F.col("last_value") - F.col("first_value")).withColumn("yearly_growth", growth)
