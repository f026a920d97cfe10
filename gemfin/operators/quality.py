"""Checks on deliveries, extracts and class files, run before the datasets are built.

All checks are aggregations (no window over a hot municipality). Repeated lines
are found per delivery, one municipality's submission of one file, which has at
most a few lines per task and category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gemfin.functions import null_safe_differs, parse_decimal_comma_integer, year_of_snapshot
from gemfin.functions.frames import bounded_broadcast

LINE_COLUMNS = [
    "source_file",
    "Gemeenten",
    "TaakveldBalanspost",
    "Categorie",
    "k_1ePlaatsing_1",
    "k_2ePlaatsing_2",
    "delivery_id",
    "loaded_at",
]


def row_multiplicity(lines: DataFrame) -> DataFrame:
    """Distinct lines with how often each landed (nulls equal to each other).

    Lines travel once, by delivery, and whatever is counted per delivery afterwards is counted where they are.
    """
    return lines.repartition("delivery_id").groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def delivery_duplicates(lines: DataFrame) -> DataFrame:
    """Deliveries with exact repeat rows or with a (task, category) key holding differing rows."""
    per_key = row_multiplicity(lines).groupBy("delivery_id", "TaakveldBalanspost", "Categorie").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.min("source_file").alias("source_file"),
        F.min("Gemeenten").alias("Gemeenten"),
    )
    per_delivery = per_key.groupBy("delivery_id").agg(
        F.min("source_file").alias("source_file"),
        F.min("Gemeenten").alias("Gemeenten"),
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum("_distinct").cast("bigint").alias("n_distinct"),
        F.count_if(F.col("_distinct") > 1).cast("bigint").alias("n_conflict_keys"),
    )
    return per_delivery.where((F.col("n_rows") > F.col("n_distinct")) | (F.col("n_conflict_keys") > 0))


def delivery_history(lines: DataFrame) -> DataFrame:
    """Per (source_file, Gemeenten): deliveries, first and last arrival, and the current delivery."""
    per_delivery = row_multiplicity(lines).groupBy("source_file", "Gemeenten", "delivery_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("_distinct"),
        (F.max("_copies") > 1).alias("_repeat"),
    )
    per_pair = per_delivery.groupBy("source_file", "Gemeenten").agg(
        F.count_distinct("delivery_id").cast("bigint").alias("n_deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.max(F.struct("loaded_at", "delivery_id", "_distinct")).alias("_current"),
        F.bool_or("_repeat").alias("landed_twice"),
    )
    return per_pair.select(
        "source_file",
        "Gemeenten",
        "n_deliveries",
        "first_loaded_at",
        "last_loaded_at",
        F.col("_current.delivery_id").alias("current_delivery_id"),
        F.col("_current._distinct").cast("bigint").alias("current_rows"),
        "landed_twice",
    )


def redelivery_changes(lines: DataFrame) -> DataFrame:
    """Line-by-line differences between each delivery and the one it replaced.

    Deliveries of a (source_file, Gemeenten) are ordered by (loaded_at, delivery_id); the
    window runs over the small delivery table (one row per delivery), not over the lines.
    Rows are matched on (TaakveldBalanspost, Categorie) with an equality full outer join.
    """
    deliveries = lines.select("source_file", "Gemeenten", "delivery_id", "loaded_at").distinct()
    order = Window.partitionBy("source_file", "Gemeenten").orderBy("loaded_at", "delivery_id")
    pairs = bounded_broadcast(
        deliveries.withColumn("previous_delivery_id", F.lag("delivery_id").over(order)).where(
            F.col("previous_delivery_id").isNotNull()
        )
    )
    involved = pairs.select("delivery_id").unionByName(
        pairs.select(F.col("previous_delivery_id").alias("delivery_id"))
    ).distinct()
    # Only lines of deliveries that replaced, or were replaced by, another are compared.
    rows = (
        lines.join(bounded_broadcast(involved), "delivery_id", "left_semi")
        .select("delivery_id", "TaakveldBalanspost", "Categorie", "k_2ePlaatsing_2")
        .distinct()
    )
    new = rows.join(pairs.select("delivery_id", "previous_delivery_id"), "delivery_id").withColumnRenamed(
        "k_2ePlaatsing_2", "new_amount"
    )
    old = (
        rows.withColumnRenamed("delivery_id", "previous_delivery_id")
        .join(pairs.select("delivery_id", "previous_delivery_id"), "previous_delivery_id")
        .withColumnRenamed("k_2ePlaatsing_2", "old_amount")
    )
    keys = ["delivery_id", "previous_delivery_id", "TaakveldBalanspost", "Categorie"]
    compared = (
        new.withColumn("_in_new", F.lit(True))
        .join(old.withColumn("_in_old", F.lit(True)), keys, "full_outer")
        .join(pairs.select("delivery_id", "source_file", "Gemeenten"), "delivery_id")
    )
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .otherwise(F.lit("revised"))
    )
    differs = F.col("_in_old").isNull() | F.col("_in_new").isNull() | null_safe_differs("old_amount", "new_amount")
    return compared.where(differs).select(
        "delivery_id",
        "previous_delivery_id",
        "source_file",
        "Gemeenten",
        "TaakveldBalanspost",
        "Categorie",
        change.alias("change"),
        "old_amount",
        "new_amount",
    )


def release_differences(ledger: DataFrame) -> DataFrame:
    """Per (Jaar, Document, Gemeenten) with a revised row: changed rows and both releases' totals."""
    zero = F.lit(0).cast("decimal(1,0)")
    per_entity = ledger.groupBy("Jaar", "Document", "Gemeenten").agg(
        F.count_if(null_safe_differs("k_1ePlaatsing_1", "k_2ePlaatsing_2")).cast("bigint").alias("n_changed"),
        F.coalesce(F.sum("k_1ePlaatsing_1"), zero).cast("decimal(28,3)").alias("first_total"),
        F.coalesce(F.sum("k_2ePlaatsing_2"), zero).cast("decimal(28,3)").alias("second_total"),
    )
    return per_entity.where(F.col("n_changed") > 0)


def ledger_file_totals(ledger: DataFrame) -> DataFrame:
    """Per extract file: municipalities, rows, null amounts, and income and expense of non-balance tasks."""
    from gemfin.functions import EXPENSE_PREFIX, INCOME_PREFIX, conditional_sum, is_balance_sheet

    task = ~is_balance_sheet("TaakveldBalanspost")
    return ledger.groupBy("Jaar", "Document").agg(
        F.count_distinct("Gemeenten").cast("bigint").alias("n_municipalities"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("k_2ePlaatsing_2").isNull()).cast("bigint").alias("n_null"),
        conditional_sum("k_2ePlaatsing_2", task & F.col("Categorie").startswith(INCOME_PREFIX))
        .cast("double")
        .alias("baten"),
        conditional_sum("k_2ePlaatsing_2", task & F.col("Categorie").startswith(EXPENSE_PREFIX))
        .cast("double")
        .alias("lasten"),
    )


def class_duplicates(static_raw: DataFrame, yearly_raw: DataFrame) -> DataFrame:
    """Names with two or more rows in the static classes or in one yearly snapshot."""
    static_cols = static_raw.columns
    static = (
        static_raw.groupBy(*static_cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("Gemeenten")
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .select(F.lit("static").alias("origin"), F.lit("").alias("file"), "Gemeenten", "n_rows", "n_distinct")
    )
    yearly = (
        yearly_raw.groupBy(*yearly_raw.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("source_file", "Gemeenten")
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .select(F.lit("yearly").alias("origin"), F.col("source_file").alias("file"), "Gemeenten", "n_rows", "n_distinct")
    )
    both = static.unionByName(yearly)
    return both.where(F.col("n_rows") >= 2).select(
        "origin", "file", "Gemeenten", F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint")
    )


def population_parse_issues(yearly_raw: DataFrame) -> DataFrame:
    """Distinct snapshot rows whose population text is missing or not a plain run of digits."""
    raw = F.col("Inwonertal")
    issue = (
        F.when(raw.isNull() | (raw == ""), F.lit("missing"))
        .when(raw.rlike(r"^[0-9]+,[0-9]+\z"), F.lit("decimal_comma"))
        .otherwise(F.lit("invalid"))
    )
    rows = yearly_raw.distinct().where(~F.coalesce(raw.rlike(r"^[0-9]+\z"), F.lit(False)))
    return rows.select(
        year_of_snapshot("source_file").alias("Jaar"),
        "Gemeenten",
        raw.alias("raw"),
        issue.alias("issue"),
        parse_decimal_comma_integer(raw).alias("parsed"),
    )


def split_weight_totals(boundary_changes: DataFrame) -> DataFrame:
    """Sources split over several targets or moved with a weight below one, with weight sums."""
    per_source = boundary_changes.groupBy("source").agg(
        F.count_distinct("target").cast("bigint").alias("n_targets"),
        F.sum("weight").cast("decimal(15,4)").alias("weight_total"),
        F.array_sort(F.collect_set("last_year")).alias("last_years"),
        F.min("weight").alias("_min_weight"),
    )
    return per_source.where((F.col("n_targets") >= 2) | (F.col("_min_weight") < 1)).drop("_min_weight")


def _quality_sql() -> dict[str, str]:
    from gemfin.operators.measures import TASK_MEASURES_CTE
    from gemfin.sources.ledger import CURRENT_LEDGER_CTE
    from gemfin.sql_parts import with_ctes

    ledger = with_ctes(CURRENT_LEDGER_CTE)
    return {
        "ledger_file_totals": with_ctes(CURRENT_LEDGER_CTE, TASK_MEASURES_CTE)
        + """
SELECT l.Jaar, l.Document, l.n_municipalities, l.n_rows, l.n_null,
       CAST(COALESCE(m.baten, 0) AS DOUBLE) AS baten, CAST(COALESCE(m.lasten, 0) AS DOUBLE) AS lasten
FROM (SELECT Jaar, Document, CAST(COUNT(DISTINCT Gemeenten) AS BIGINT) AS n_municipalities,
             CAST(COUNT(*) AS BIGINT) AS n_rows,
             CAST(COUNT(*) FILTER (WHERE k_2ePlaatsing_2 IS NULL) AS BIGINT) AS n_null
      FROM current_ledger GROUP BY Jaar, Document) l
LEFT JOIN (SELECT Jaar, Document, SUM(Baten) AS baten, SUM(Lasten) AS lasten FROM task_measures
           GROUP BY Jaar, Document) m USING (Jaar, Document)""",
        "release_differences": ledger
        + """
SELECT Jaar, Document, Gemeenten,
       CAST(COUNT(*) FILTER (WHERE k_1ePlaatsing_1 IS DISTINCT FROM k_2ePlaatsing_2) AS BIGINT) AS n_changed,
       CAST(COALESCE(SUM(k_1ePlaatsing_1), 0) AS DECIMAL(28,3)) AS first_total,
       CAST(COALESCE(SUM(k_2ePlaatsing_2), 0) AS DECIMAL(28,3)) AS second_total
FROM current_ledger GROUP BY Jaar, Document, Gemeenten
HAVING COUNT(*) FILTER (WHERE k_1ePlaatsing_1 IS DISTINCT FROM k_2ePlaatsing_2) > 0""",
        "delivery_duplicates": """
WITH d AS (SELECT DISTINCT * FROM iv3_lines),
per_key AS (SELECT delivery_id, TaakveldBalanspost, Categorie, COUNT(*) AS n FROM d GROUP BY ALL),
per_delivery AS (
  SELECT delivery_id, MIN(source_file) AS source_file, MIN(Gemeenten) AS Gemeenten,
         CAST(COUNT(*) AS BIGINT) AS n_rows FROM iv3_lines GROUP BY delivery_id)
SELECT p.delivery_id, p.source_file, p.Gemeenten, p.n_rows,
       CAST((SELECT COUNT(*) FROM d WHERE d.delivery_id = p.delivery_id) AS BIGINT) AS n_distinct,
       CAST((SELECT COUNT(*) FROM per_key k WHERE k.delivery_id = p.delivery_id AND k.n > 1) AS BIGINT)
         AS n_conflict_keys
FROM per_delivery p
WHERE p.n_rows > (SELECT COUNT(*) FROM d WHERE d.delivery_id = p.delivery_id)
   OR EXISTS (SELECT 1 FROM per_key k WHERE k.delivery_id = p.delivery_id AND k.n > 1)""",
        "delivery_history": """
WITH d AS (SELECT DISTINCT * FROM iv3_lines),
cur AS (
  SELECT source_file, Gemeenten, delivery_id FROM (
    SELECT DISTINCT source_file, Gemeenten, delivery_id, loaded_at,
           row_number() OVER (PARTITION BY source_file, Gemeenten ORDER BY loaded_at DESC, delivery_id DESC) rn
    FROM (SELECT DISTINCT source_file, Gemeenten, delivery_id, loaded_at FROM iv3_lines)) WHERE rn = 1),
twice AS (
  SELECT DISTINCT source_file, Gemeenten FROM (
    SELECT *, COUNT(*) AS n FROM iv3_lines GROUP BY ALL) WHERE n > 1)
SELECT h.source_file, h.Gemeenten, h.n_deliveries, h.first_loaded_at, h.last_loaded_at,
       c.delivery_id AS current_delivery_id,
       CAST((SELECT COUNT(*) FROM d WHERE d.delivery_id = c.delivery_id) AS BIGINT) AS current_rows,
       t.source_file IS NOT NULL AS landed_twice
FROM (SELECT source_file, Gemeenten, CAST(COUNT(DISTINCT delivery_id) AS BIGINT) AS n_deliveries,
             MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
      FROM iv3_lines GROUP BY ALL) h
JOIN cur c USING (source_file, Gemeenten)
LEFT JOIN twice t USING (source_file, Gemeenten)""",
        "redelivery_changes": """
WITH deliveries AS (
  SELECT DISTINCT source_file, Gemeenten, delivery_id, loaded_at FROM iv3_lines),
pairs AS (
  SELECT * FROM (
    SELECT source_file, Gemeenten, delivery_id,
           lag(delivery_id) OVER (PARTITION BY source_file, Gemeenten ORDER BY loaded_at, delivery_id)
             AS previous_delivery_id
    FROM deliveries) WHERE previous_delivery_id IS NOT NULL),
r AS (SELECT DISTINCT delivery_id, TaakveldBalanspost, Categorie, k_2ePlaatsing_2 FROM iv3_lines),
new_rows AS (SELECT p.*, r.TaakveldBalanspost, r.Categorie, r.k_2ePlaatsing_2 AS new_amount
             FROM pairs p JOIN r USING (delivery_id)),
old_rows AS (SELECT p.*, r.TaakveldBalanspost, r.Categorie, r.k_2ePlaatsing_2 AS old_amount
             FROM pairs p JOIN r ON r.delivery_id = p.previous_delivery_id)
SELECT COALESCE(n.delivery_id, o.delivery_id) AS delivery_id,
       COALESCE(n.previous_delivery_id, o.previous_delivery_id) AS previous_delivery_id,
       COALESCE(n.source_file, o.source_file) AS source_file,
       COALESCE(n.Gemeenten, o.Gemeenten) AS Gemeenten,
       COALESCE(n.TaakveldBalanspost, o.TaakveldBalanspost) AS TaakveldBalanspost,
       COALESCE(n.Categorie, o.Categorie) AS Categorie,
       CASE WHEN o.delivery_id IS NULL THEN 'added' WHEN n.delivery_id IS NULL THEN 'removed'
            ELSE 'revised' END AS change,
       o.old_amount, n.new_amount
FROM new_rows n FULL OUTER JOIN old_rows o
  ON n.delivery_id = o.delivery_id AND n.TaakveldBalanspost = o.TaakveldBalanspost
 AND n.Categorie = o.Categorie
WHERE o.delivery_id IS NULL OR n.delivery_id IS NULL OR o.old_amount IS DISTINCT FROM n.new_amount""",
        "class_duplicates": """
SELECT 'static' AS origin, '' AS file, Gemeenten, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM municipality_classes d
                                   WHERE d.Gemeenten = m.Gemeenten)) AS BIGINT) AS n_distinct
FROM municipality_classes m GROUP BY Gemeenten HAVING COUNT(*) >= 2
UNION ALL
SELECT 'yearly', source_file, Gemeenten, CAST(COUNT(*) AS BIGINT),
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM yearly_classes d
                                   WHERE d.Gemeenten = y.Gemeenten AND d.source_file = y.source_file))
            AS BIGINT)
FROM yearly_classes y GROUP BY source_file, Gemeenten HAVING COUNT(*) >= 2""",
        "population_parse_issues": """
SELECT CAST(substr(source_file, 1, 4) AS INTEGER) AS Jaar, Gemeenten, Inwonertal AS raw,
       CASE WHEN Inwonertal IS NULL OR Inwonertal = '' THEN 'missing'
            WHEN regexp_full_match(Inwonertal, '[0-9]+,[0-9]+') THEN 'decimal_comma'
            ELSE 'invalid' END AS issue,
       CASE WHEN regexp_full_match(Inwonertal, '[0-9]+(,[0-9]+)?')
            THEN CAST(CAST(replace(Inwonertal, ',', '.') AS DECIMAL(38,6)) AS BIGINT) END AS parsed
FROM (SELECT DISTINCT * FROM yearly_classes)
WHERE Inwonertal IS NULL OR NOT regexp_full_match(Inwonertal, '[0-9]+')""",
        "extract_coverage": with_ctes(CURRENT_LEDGER_CTE)
        + """,
files AS (
  SELECT y AS Jaar, 'Begroting' AS Document FROM range(2017, 2027) t(y)
  UNION ALL SELECT y, 'Jaarrekening' FROM range(2017, 2026) t(y)),
snap AS (SELECT DISTINCT CAST(substr(source_file, 1, 4) AS INTEGER) AS sy, Gemeenten FROM yearly_classes),
in_snap AS (
  SELECT f.Jaar, f.Document, s.Gemeenten FROM files f
  JOIN snap s ON s.sy = CASE WHEN f.Jaar = 2026 THEN 2025 ELSE f.Jaar END),
counts AS (
  SELECT c.Jaar, c.Document, c.Gemeenten, COUNT(*) AS n FROM current_ledger c
  JOIN files f USING (Jaar, Document) GROUP BY ALL)
SELECT CAST(COALESCE(i.Jaar, c.Jaar) AS INTEGER) AS Jaar, COALESCE(i.Document, c.Document) AS Document,
       COALESCE(i.Gemeenten, c.Gemeenten) AS Gemeenten, COALESCE(c.n, 0) > 0 AS present,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS n_rows, i.Gemeenten IS NOT NULL AS in_snapshot
FROM in_snap i FULL OUTER JOIN counts c
  ON i.Jaar = c.Jaar AND i.Document = c.Document AND i.Gemeenten = c.Gemeenten""",
    }


# Reference SQL (DuckDB) for the ledger and class-file checks, by query name.
QUALITY_SQL = _quality_sql()
