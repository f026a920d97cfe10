"""Task groups: classify task codes by literal prefix and total them per group.

A task belongs to every group having a prefix its ``TaakveldBalanspost``
starts with (case- and space-sensitive: ``"0.1 "`` does not match ``0.10``),
once per group however many of the group's prefixes match.

Instead of a nested-loop join of every fact row against every prefix, the
classification runs on the *distinct* task labels: each label is expanded into
all of its own prefixes and equi-joined with the taxonomy. The result is a
small label -> group map that joins back to the facts on an equality key, so
Spark can broadcast it when its measured size allows, or shuffle-join it
otherwise; nothing is broadcast on trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gemfin.functions.frames import bounded_broadcast


def label_groups(labels: DataFrame, task_groups: DataFrame, label: str = "TaakveldBalanspost") -> DataFrame:
    """Map each distinct label to every task group it belongs to.

    Returns (label, group_name) pairs, one per label and group.
    """
    distinct_labels = labels.select(label).distinct()
    prefixes = distinct_labels.select(
        label,
        F.explode(F.sequence(F.lit(0), F.length(label))).alias("_len"),
    ).select(label, F.substring(F.col(label), 1, F.col("_len")).alias("prefix"))
    return (
        prefixes.join(task_groups.select("prefix", "group_name").distinct(), "prefix")
        .select(label, "group_name")
        .distinct()
    )


def unmatched_labels(labels: DataFrame, task_groups: DataFrame, label: str = "TaakveldBalanspost") -> DataFrame:
    """Distinct labels that start with no task-group prefix."""
    mapped = label_groups(labels, task_groups, label).select(label)
    return labels.select(label).distinct().join(mapped, label, "left_anti")


def group_totals_exact(
    measures: DataFrame,
    task_groups: DataFrame,
    keys: tuple[str, ...] = ("Jaar", "Document", "Gemeenten"),
    measure_columns: tuple[str, ...] = ("Baten", "Lasten"),
    labels: DataFrame | None = None,
) -> DataFrame:
    """Sum exact measures per ``keys`` and task group (as ``Taakveld``); unmapped tasks drop out.

    ``labels`` (any frame with ``TaakveldBalanspost``) lists the labels to classify; by default
    the measures' own labels. Passing a cheaper source keeps the facts from being computed twice.
    """
    mapping = bounded_broadcast(label_groups(measures if labels is None else labels, task_groups))
    return (
        measures.join(mapping, "TaakveldBalanspost")
        .groupBy(*keys, F.col("group_name").alias("Taakveld"))
        .agg(*[F.sum(m).alias(m) for m in measure_columns])
    )


# Reference SQL (DuckDB) CTEs: each label's groups by literal prefix, and exact totals per group.
TASK_GROUP_TOTALS_CTE = """
label_groups AS (
  SELECT DISTINCT t.TaakveldBalanspost, g.group_name
  FROM (SELECT DISTINCT TaakveldBalanspost FROM task_measures) t
  JOIN task_groups g ON starts_with(t.TaakveldBalanspost, g.prefix)
),
group_totals AS (
  SELECT m.Jaar, m.Document, m.Gemeenten, lg.group_name AS Taakveld,
         SUM(m.Baten) AS Baten, SUM(m.Lasten) AS Lasten
  FROM task_measures m JOIN label_groups lg USING (TaakveldBalanspost)
  GROUP BY m.Jaar, m.Document, m.Gemeenten, lg.group_name
)
"""


def _task_group_totals_sql() -> str:
    from gemfin.operators.measures import TASK_MEASURES_CTE
    from gemfin.sources.ledger import CURRENT_LEDGER_CTE

    return (
        "WITH " + CURRENT_LEDGER_CTE + "," + TASK_MEASURES_CTE + "," + TASK_GROUP_TOTALS_CTE
        + """SELECT Jaar, Document, Gemeenten, Taakveld, CAST(Baten AS DOUBLE) AS Baten,
       CAST(Lasten AS DOUBLE) AS Lasten, CAST(Baten - Lasten AS DOUBLE) AS Saldo FROM group_totals"""
    )


# Reference SQL (DuckDB): unrestated income, expense and balance per municipality, group and file.
TASK_GROUP_TOTALS_SQL = _task_group_totals_sql()


def _taxonomy_sql() -> dict[str, str]:
    from gemfin.operators.measures import TASK_MEASURES_CTE
    from gemfin.sources.ledger import CURRENT_LEDGER_CTE
    from gemfin.sql_parts import with_ctes

    return {
        "unmapped_task_codes": with_ctes(CURRENT_LEDGER_CTE, TASK_MEASURES_CTE)
        + """
SELECT TaakveldBalanspost, CAST(COUNT(DISTINCT (Jaar, Document)) AS BIGINT) AS n_files,
       CAST(COUNT(DISTINCT Gemeenten) AS BIGINT) AS n_municipalities,
       CAST(SUM(Baten) AS DOUBLE) AS baten, CAST(SUM(Lasten) AS DOUBLE) AS lasten
FROM task_measures m
WHERE NOT EXISTS (SELECT 1 FROM task_groups g WHERE starts_with(m.TaakveldBalanspost, g.prefix))
GROUP BY TaakveldBalanspost""",
        "category_mix": with_ctes(CURRENT_LEDGER_CTE)
        + """,
lg AS (
  SELECT DISTINCT t.TaakveldBalanspost, g.group_name
  FROM (SELECT DISTINCT TaakveldBalanspost FROM current_ledger) t
  JOIN task_groups g ON starts_with(t.TaakveldBalanspost, g.prefix)),
per_cat AS (
  SELECT c.Jaar, c.Document, lg.group_name AS Taakveld, c.Categorie,
         COALESCE(SUM(c.k_2ePlaatsing_2), 0) AS amount, COUNT(DISTINCT c.Gemeenten) AS n
  FROM current_ledger c JOIN lg USING (TaakveldBalanspost)
  WHERE NOT (starts_with(c.TaakveldBalanspost, 'A') OR starts_with(c.TaakveldBalanspost, 'P'))
  GROUP BY ALL)
SELECT Jaar, Document, Taakveld, Categorie, CAST(amount AS DOUBLE) AS amount, CAST(n AS BIGINT) AS n_municipalities,
       CASE WHEN starts_with(Categorie, 'L') AND l <> 0 THEN CAST(amount AS DOUBLE) / CAST(l AS DOUBLE) END
         AS share_of_lasten
FROM (SELECT *, SUM(CASE WHEN starts_with(Categorie, 'L') THEN amount END)
                  OVER (PARTITION BY Jaar, Document, Taakveld) AS l FROM per_cat)""",
    }


# Reference SQL (DuckDB) for the task-group checks, by query name.
TAXONOMY_SQL = _taxonomy_sql()
