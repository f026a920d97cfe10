"""The municipal boundary crosswalk (mergers and splits) and its validation.

Each rule restates one target; its edges list the sources moved into it with a
weight, and it applies to ledger years up to and including ``last_year``.
Restatement is only well defined when no target is itself moved into a
different target (a chain), every rule has one target and one last year, and
weights lie in (0, 1]. Weights are used as given: a split whose weights do not
add up to exactly 1 is not renormalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gemfin.functions.frames import with_row_position


class CrosswalkError(ValueError):
    """The crosswalk cannot be applied by the restatement."""


def crosswalk_violations(boundary_changes: DataFrame) -> DataFrame:
    """Three (check, n) rows: chained edges, inconsistent rules and bad weights."""
    edges = boundary_changes.select("rule_no", "target", "last_year", "source", "weight")
    targets = edges.select(F.col("target").alias("_chained")).distinct()
    chains = (
        edges.where(F.col("source") != F.col("target"))
        .join(targets, F.col("source") == F.col("_chained"), "left_semi")
        .agg(F.lit("chained_edges").alias("check"), F.count(F.lit(1)).alias("n"))
    )
    rules = (
        edges.groupBy("rule_no")
        .agg(
            F.count_distinct("target").alias("_targets"),
            F.count_distinct("last_year").alias("_years"),
        )
        .agg(
            F.lit("inconsistent_rules").alias("check"),
            F.count_if((F.col("_targets") > 1) | (F.col("_years") > 1)).alias("n"),
        )
    )
    weights = edges.agg(
        F.lit("bad_weights").alias("check"),
        F.count_if(~((F.col("weight") > 0) & (F.col("weight") <= 1)) | F.col("weight").isNull()).alias("n"),
    )
    return chains.unionByName(rules).unionByName(weights)


def check_crosswalk(boundary_changes: DataFrame) -> None:
    """Raise ``CrosswalkError`` when the crosswalk has a chain, an inconsistent rule or a bad weight.

    The crosswalk is a small rule table, so the check runs eagerly and returns three counts.
    """
    rows = crosswalk_violations(boundary_changes).collect()
    problems = {r["check"]: r["n"] for r in rows if r["n"]}
    if problems:
        raise CrosswalkError(f"crosswalk rejected: {problems}")


def validated_edges(boundary_changes: DataFrame, validate: bool = True) -> DataFrame:
    """The crosswalk's distinct edges, after checking that restatement can apply them."""
    if validate:
        check_crosswalk(boundary_changes)
    return boundary_changes.select("rule_no", "target", "last_year", "edge_no", "source", "weight").distinct()


def ordered_edges(boundary_changes: DataFrame, validate: bool = True) -> DataFrame:
    """The crosswalk's edges in application order, with position, self flag and target count.

    ``ord`` is the edge's position, from 1, in ascending (rule_no, edge_no), numbered across
    range partitions so no single task holds the whole crosswalk.
    """
    edges = validated_edges(boundary_changes, validate)
    n_targets = edges.groupBy("source").agg(F.count_distinct("target").alias("n_targets"))
    numbered = with_row_position(edges.join(n_targets, "source"), ["rule_no", "edge_no"], "ord")
    return (
        numbered.withColumn("is_self", F.col("source") == F.col("target"))
        .select(
            "ord", "rule_no", "target", "last_year", "edge_no", "source", "weight", "is_self",
            F.col("n_targets").cast("bigint"),
        )
    )


def sequential_edges(edges: DataFrame) -> DataFrame:
    """Annotate edges with the years in which the as-written, one-by-one restatement uses them.

    Applying rules in (rule_no, edge_no) order and deleting each source after its first
    use means an edge only counts in a year where it is its source's first active edge,
    and only if its target has no self-edge at or after it (that self-edge doubles and
    then deletes the target). ``after_year`` is the largest last_year of the source's
    earlier edges: the edge is its source's first active edge for years in
    (after_year, last_year]. ``killed`` marks edges whose target is deleted afterwards.
    """
    earlier = Window.partitionBy("source").orderBy("rule_no", "edge_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # A target can have several rules with a self-edge; the last one deletes it for good.
    self_edges = (
        edges.where(F.col("source") == F.col("target"))
        .groupBy(F.col("target").alias("_self_target"))
        .agg(F.max(F.struct("rule_no", "edge_no")).alias("_self_pos"))
    )
    return (
        edges.withColumn("after_year", F.max("last_year").over(earlier))
        .join(self_edges, F.col("target") == F.col("_self_target"), "left")
        .withColumn(
            "killed",
            F.coalesce(F.col("_self_pos") >= F.struct("rule_no", "edge_no"), F.lit(False)),
        )
        .drop("_self_target", "_self_pos")
    )


# Reference SQL (DuckDB): the crosswalk's edges in application order with self flag and target count.
VALIDATE_BOUNDARY_RULES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rule_no, edge_no) AS BIGINT) AS ord, rule_no, target, last_year,
       edge_no, source, weight, source = target AS is_self,
       CAST(COUNT(DISTINCT target) OVER (PARTITION BY source) AS BIGINT) AS n_targets
FROM boundary_changes
"""

# Reference SQL (DuckDB): sources split over several targets or moved with a weight below one.
SPLIT_WEIGHT_TOTALS_SQL = """
SELECT source, CAST(COUNT(DISTINCT target) AS BIGINT) AS n_targets,
       CAST(SUM(weight) AS DECIMAL(15,4)) AS weight_total,
       list_sort(list(DISTINCT last_year)) AS last_years
FROM boundary_changes GROUP BY source
HAVING COUNT(DISTINCT target) >= 2 OR MIN(weight) < 1
"""
