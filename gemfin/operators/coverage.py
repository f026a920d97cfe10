"""Extract coverage: which municipality-files exist before a run, against the class snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gemfin.sources.classes import snapshot_year

FIRST_YEAR = 2017
# Last year of each document expected in the ledger: budgets to 2026, annual accounts to 2025.
LAST_EXPECTED_YEAR = {"Begroting": 2026, "Jaarrekening": 2025}


def expected_files(document_types: DataFrame, first_year: int = FIRST_YEAR, last_year: dict | None = None) -> DataFrame:
    """(Jaar, Document) of every extract file expected to exist."""
    last = F.lit(None).cast("int")
    for doc, year in (last_year or LAST_EXPECTED_YEAR).items():
        last = F.when(F.col("Document") == doc, F.lit(year)).otherwise(last)
    return (
        document_types.select("Document", last.alias("_last"))
        .where(F.col("_last").isNotNull())
        .select(F.explode(F.sequence(F.lit(first_year), F.col("_last"))).alias("Jaar"), "Document")
    )


def extract_coverage(ledger: DataFrame, snapshots: DataFrame, document_types: DataFrame) -> DataFrame:
    """Per expected file and municipality (in the snapshot or in the extract): rows present."""
    files = expected_files(document_types)
    key = ["Jaar", "Document", "Gemeenten"]
    in_snapshot = files.join(
        snapshots.select(F.col("Jaar").alias("_snap"), "Gemeenten"),
        snapshot_year(F.col("Jaar")) == F.col("_snap"),
    ).select(*key, F.lit(True).alias("in_snapshot"))
    counts = (
        ledger.groupBy(*key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .join(files, ["Jaar", "Document"], "left_semi")
    )
    both = in_snapshot.join(counts, key, "full_outer")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0).cast("bigint"))
    return both.select(
        *key,
        (n_rows > 0).alias("present"),
        n_rows.alias("n_rows"),
        F.coalesce(F.col("in_snapshot"), F.lit(False)).alias("in_snapshot"),
    )


def boundary_change_timeline(current: DataFrame, boundary_changes: DataFrame) -> DataFrame:
    """Per crosswalk name and role: the rule's last year, the years it reports, and any mismatch.

    ``current`` holds one row per current delivery with Gemeenten and Jaar. A source merged
    into another municipality should stop reporting after its rule's last year; a new target
    (one that is not its own source) should report only from the year after.
    """
    edges = boundary_changes.select("target", "source", "last_year")
    sources = (
        edges.where(F.col("source") != F.col("target"))
        .groupBy(F.col("source").alias("Gemeenten"))
        .agg(F.max("last_year").alias("rule_last_year"))
        .withColumn("role", F.lit("source"))
    )
    targets = edges.groupBy(F.col("target").alias("Gemeenten")).agg(
        F.max("last_year").alias("rule_last_year"),
        F.bool_or(F.col("source") == F.col("target")).alias("_keeps_own"),
    )
    targets = targets.withColumn("role", F.when(F.col("_keeps_own"), "continuing_target").otherwise("new_target")).drop(
        "_keeps_own"
    )
    reports = current.groupBy("Gemeenten").agg(
        F.min("Jaar").alias("first_year"),
        F.max("Jaar").alias("last_year"),
        F.count_distinct("Jaar", "Document").cast("bigint").alias("n_files"),
    )
    names = sources.unionByName(targets).join(reports, "Gemeenten", "left")
    issue = (
        F.when((F.col("role") == "source") & (F.col("last_year") > F.col("rule_last_year")), "reports after its rule")
        .when((F.col("role") == "new_target") & (F.col("first_year") <= F.col("rule_last_year")), "reports before its rule ends")
    )
    return names.select(
        "Gemeenten", "role", "rule_last_year", "first_year", "last_year",
        F.coalesce(F.col("n_files"), F.lit(0).cast("bigint")).alias("n_files"), issue.alias("issue"),
    )


# Reference SQL (DuckDB) for the merger timeline over the current ledger.
BOUNDARY_CHANGE_TIMELINE_SELECT = """
SELECT n.Gemeenten, n.role, n.rule_last_year, r.first_year, r.last_year, CAST(COALESCE(r.n_files, 0) AS BIGINT) AS n_files,
       CASE WHEN n.role = 'source' AND r.last_year > n.rule_last_year THEN 'reports after its rule'
            WHEN n.role = 'new_target' AND r.first_year <= n.rule_last_year THEN 'reports before its rule ends' END AS issue
FROM (
  SELECT source AS Gemeenten, 'source' AS role, MAX(last_year) AS rule_last_year
  FROM boundary_changes WHERE source <> target GROUP BY source
  UNION ALL
  SELECT target, CASE WHEN BOOL_OR(source = target) THEN 'continuing_target' ELSE 'new_target' END, MAX(last_year)
  FROM boundary_changes GROUP BY target
) n
LEFT JOIN (
  SELECT Gemeenten, MIN(Jaar) AS first_year, MAX(Jaar) AS last_year, COUNT(DISTINCT (Jaar, Document)) AS n_files
  FROM current_ledger GROUP BY Gemeenten
) r USING (Gemeenten)
"""
