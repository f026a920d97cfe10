"""The detail comparison dataset.

Every task label per municipality (a label absorbing longer labels that start
with it), enriched with the class snapshot of the same year, plus country,
province, size-class and urbanisation totals, 2017 to 2026. There are no task
groups, no restatement and no per-inhabitant rows; population is carried as
``Inwonertal`` and summed by the rollups.

Budgets (Begroting) are read up to 2026, annual accounts (Jaarrekening) up to
2024; a year without a snapshot of its own (2026) uses the latest (2025).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gemfin.functions import fail_when, is_balance_sheet
from gemfin.operators.enrich import attach_snapshot
from gemfin.operators.labels import PREFIX, label_totals_exact
from gemfin.operators.measures import DEFAULT_AMOUNT, DELIVERY_TASK_KEY, amount_for_years, task_measures_exact, unpivot_measures, with_balance
from gemfin.operators.rollup import DETAIL_LEVELS, parallel_rollups
from gemfin.plans.grouped import restrict_years
from gemfin.sources.classes import snapshot_year
from gemfin.sources.ledger import current_deliveries, current_extract_rows, current_file_labels
from gemfin.sources.stored import StoredTables

DETAIL_YEARS = (2017, 2026)
# Last ledger year read per document in the detail dataset.
LAST_YEAR_PER_DOCUMENT = {"Begroting": 2026, "Jaarrekening": 2024}
DETAIL_COLUMNS = ["level", "Gemeenten", "Jaar", "Document", "Taakveld", "Categorie", "Waarde", "Inwonertal"]


def available(year: str = "Jaar", document: str = "Document") -> F.Column:
    """Whether a file belongs to the detail dataset's years for its document."""
    cond = F.lit(False)
    for doc, last in LAST_YEAR_PER_DOCUMENT.items():
        cond = cond | ((F.col(document) == doc) & (F.col(year) <= last))
    return cond & (F.col(year) >= DETAIL_YEARS[0])


def detail_measures_exact(
    lines: DataFrame, document_types: DataFrame, amount: str = DEFAULT_AMOUNT, limit_to_available: bool = True
) -> DataFrame:
    """Exact per-task measures of the files the detail dataset reads."""
    years = DETAIL_YEARS if limit_to_available else None
    ledger = current_extract_rows(restrict_years(lines, years), document_types, [amount])
    measures = task_measures_exact(ledger, amount)
    return measures.where(available()) if limit_to_available else measures


def detail_labels_exact(
    lines: DataFrame,
    document_types: DataFrame,
    match: str = PREFIX,
    limit_to_available: bool = True,
    amounts: dict[int, str] | None = None,
) -> DataFrame:
    """Exact Baten and Lasten per (Jaar, Document, Gemeenten, Taakveld = task label).

    ``amounts`` names the amount column of single years; all others use the default one.
    """
    amount, stored = amount_for_years(DEFAULT_AMOUNT, amounts)
    lines = restrict_years(lines, DETAIL_YEARS if limit_to_available else None)
    current = current_deliveries(lines, document_types)
    ledger = current_extract_rows(lines, document_types, stored, current=current)
    measures = task_measures_exact(ledger, amount, DELIVERY_TASK_KEY)
    labels = current_file_labels(lines, current).where(~is_balance_sheet())
    if limit_to_available:
        measures = measures.where(available())
        labels = labels.where(available())
    return label_totals_exact(measures, match, labels)


def detail_year_document(
    lines: DataFrame,
    document_types: DataFrame,
    year: int | None = None,
    document: str | None = None,
    match: str = PREFIX,
) -> DataFrame:
    """Per-label measures of one extract (or of every available extract) as rows.

    Columns: Gemeenten, Jaar (bigint), Document, Taakveld, Categorie, Waarde. Files outside the
    detail years (budgets after 2026, accounts after 2024) give no rows.
    """
    if year is not None:
        lines = restrict_years(lines, (year, year))
    labels = detail_labels_exact(lines, document_types, match)
    if year is not None:
        labels = labels.where(F.col("Jaar") == year)
    if document is not None:
        labels = labels.where(F.col("Document") == document)
    rows = unpivot_measures(with_balance(labels), ["Gemeenten", "Jaar", "Document", "Taakveld"])
    return rows.select(
        "Gemeenten",
        F.col("Jaar").cast("bigint").alias("Jaar"),
        "Document",
        "Taakveld",
        "Categorie",
        F.col("Waarde").cast("double").alias("Waarde"),
    )


def checked_snapshot_years(facts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``facts`` unchanged, but the job fails if a fact's year has no snapshot to use."""
    years = snapshots.select(F.col("Jaar").alias("_snap")).distinct()
    joined = facts.join(years, snapshot_year(F.col("Jaar")) == F.col("_snap"), "left")
    return joined.where(fail_when(F.col("_snap").isNull(), "a ledger year has no class snapshot")).drop("_snap")


def detail_rows_exact(
    lines: DataFrame, document_types: DataFrame, snapshots: DataFrame, match: str = PREFIX, amounts: dict[int, str] | None = None
) -> DataFrame:
    """Entities and the four parallel rollups as rows per measure, Waarde still exact."""
    return detail_rows_from_labels(detail_labels_exact(lines, document_types, match, amounts=amounts), snapshots)


def detail_levels_exact(labels: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Exact label measures of the entities and the four parallel rollups, with income, expense and balance side by side."""
    entities = attach_snapshot(checked_snapshot_years(labels, snapshots), snapshots)
    return with_balance(
        parallel_rollups(
            entities, ["Jaar", "Document", "Taakveld"], DETAIL_LEVELS, ["Baten", "Lasten"], population="Inwonertal", entity_level="municipality"
        )
    )


def detail_rows_from_labels(labels: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Exact label measures of the entities and the four parallel rollups as rows per measure."""
    rows = unpivot_measures(detail_levels_exact(labels, snapshots), ["level", "Gemeenten", "Jaar", "Document", "Taakveld", "Inwonertal"])
    return rows.select(
        "level",
        "Gemeenten",
        F.col("Jaar").cast("bigint").alias("Jaar"),
        "Document",
        "Taakveld",
        "Categorie",
        "Waarde",
        F.col("Inwonertal").cast("bigint").alias("Inwonertal"),
    )


def detail_dataset(
    lines: DataFrame, document_types: DataFrame, snapshots: DataFrame, match: str = PREFIX
) -> DataFrame:
    """The detail comparison dataset (columns ``DETAIL_COLUMNS``); ``snapshots`` is the typed snapshot table."""
    rows = detail_rows_exact(lines, document_types, snapshots, match)
    return rows.withColumn("Waarde", F.col("Waarde").cast("double"))


# Detail rows of years after this one are exported as CSV text.
RECENT_AFTER = 2023


def recent_rows_as_text(rows_exact: DataFrame, after_year: int = RECENT_AFTER) -> DataFrame:
    """Detail rows of recent years with Waarde printed at exactly four decimals.

    Formatting starts from the exact decimal, rounding half away from zero, so the text
    never depends on binary floating point.
    """
    return rows_exact.where(F.col("Jaar") > after_year).withColumn(
        "Waarde", F.col("Waarde").cast("decimal(38,4)").cast("string")
    )


def write_detail_dataset(rows_exact: DataFrame, table_path: str, csv_path: str | None = None) -> None:
    """Store the detail dataset partitioned by Jaar, in place of the one before, and the recent years as CSV.

    The CSV needs exact amounts, so the rows are first written as they are and both results are read from there.
    """
    from gemfin.sources.csv import write_csv

    tables = StoredTables(rows_exact.sparkSession, table_path)
    if csv_path:
        rows_exact = tables.read_staged(tables.stage(rows_exact, ["Jaar"]))
        write_csv(recent_rows_as_text(rows_exact).select(*DETAIL_COLUMNS), csv_path)
    # Rows read back from there already lie together by year.
    rows = rows_exact.withColumn("Waarde", F.col("Waarde").cast("double"))
    tables.commit({"detail": tables.stage(rows, ["Jaar"], arranged=csv_path is not None)})


def read_detail_table(spark, path: str) -> DataFrame:
    """Read a stored detail dataset back with its published column order and types."""
    return StoredTables(spark, path).read("detail").select(*DETAIL_COLUMNS)


def read_recent_csv(spark, path: str) -> DataFrame:
    """Read the recent-years CSV back: Waarde as the written text, other columns typed."""
    from gemfin.sources.csv import read_csv_text

    text = read_csv_text(spark, path, DETAIL_COLUMNS)
    return text.select(
        "level",
        "Gemeenten",
        F.col("Jaar").cast("bigint"),
        "Document",
        "Taakveld",
        "Categorie",
        "Waarde",
        F.col("Inwonertal").cast("bigint"),
    )


def detail_sql(match: str = PREFIX, final: str = "dataset", amount: str = DEFAULT_AMOUNT) -> str:
    """Reference SQL (DuckDB) for the detail dataset over the landed tables.

    ``final`` picks the output: ``dataset`` (all rows, double Waarde), ``entities`` (the per-label
    rows of every available extract before enrichment) or ``recent`` (years after 2023, Waarde
    as text at four decimals).
    """
    from gemfin.operators.measures import task_measures_cte
    from gemfin.sources.ledger import CURRENT_LEDGER_CTE

    label_join = (
        "starts_with(m.TaakveldBalanspost, l.TaakveldBalanspost)"
        if match == PREFIX
        else "m.TaakveldBalanspost = l.TaakveldBalanspost"
    )
    body = f""",
avail AS (
  SELECT * FROM task_measures
  WHERE Jaar >= 2017 AND ((Document = 'Begroting' AND Jaar <= 2026) OR (Document = 'Jaarrekening' AND Jaar <= 2024))
),
file_labels AS (SELECT DISTINCT Jaar, Document, TaakveldBalanspost FROM avail),
labels AS (
  SELECT m.Jaar, m.Document, m.Gemeenten, l.TaakveldBalanspost AS Taakveld,
         SUM(m.Baten) AS Baten, SUM(m.Lasten) AS Lasten
  FROM avail m JOIN file_labels l ON m.Jaar = l.Jaar AND m.Document = l.Document AND {label_join}
  GROUP BY ALL
),
snap AS (
  SELECT DISTINCT CAST(substr(source_file, 1, 4) AS INTEGER) AS snap_year, Gemeenten, Provincie, Gemeentegrootte,
         CAST(Stedelijkheid AS INTEGER) AS Stedelijkheid,
         CASE WHEN regexp_full_match(Inwonertal, '[0-9]+(,[0-9]+)?')
              THEN CAST(CAST(replace(Inwonertal, ',', '.') AS DECIMAL(38,6)) AS BIGINT) END AS Inwonertal
  FROM yearly_classes
),
entities AS (
  SELECT l.*, s.Provincie, s.Gemeentegrootte, s.Stedelijkheid, s.Inwonertal
  FROM labels l JOIN snap s
    ON s.Gemeenten = l.Gemeenten AND s.snap_year = CASE WHEN l.Jaar = 2026 THEN 2025 ELSE l.Jaar END
),
wide AS (
  SELECT 'municipality' AS level, Gemeenten, Jaar, Document, Taakveld, Baten, Lasten, Inwonertal FROM entities
  UNION ALL
  SELECT 'country', 'Nederland', Jaar, Document, Taakveld, SUM(Baten), SUM(Lasten), COALESCE(SUM(Inwonertal), 0)
  FROM entities GROUP BY Jaar, Document, Taakveld
  UNION ALL
  SELECT 'province', Provincie, Jaar, Document, Taakveld, SUM(Baten), SUM(Lasten), COALESCE(SUM(Inwonertal), 0)
  FROM entities WHERE Provincie IS NOT NULL GROUP BY Provincie, Jaar, Document, Taakveld
  UNION ALL
  SELECT 'size_class', Gemeentegrootte, Jaar, Document, Taakveld, SUM(Baten), SUM(Lasten),
         COALESCE(SUM(Inwonertal), 0)
  FROM entities WHERE Gemeentegrootte IS NOT NULL GROUP BY Gemeentegrootte, Jaar, Document, Taakveld
  UNION ALL
  SELECT 'urbanisation', CAST(Stedelijkheid AS VARCHAR), Jaar, Document, Taakveld, SUM(Baten), SUM(Lasten),
         COALESCE(SUM(Inwonertal), 0)
  FROM entities WHERE Stedelijkheid IS NOT NULL GROUP BY Stedelijkheid, Jaar, Document, Taakveld
),
measure_rows AS (
  SELECT level, Gemeenten, Jaar, Document, Taakveld, Inwonertal, 'Baten' AS Categorie, Baten AS W FROM wide
  UNION ALL SELECT level, Gemeenten, Jaar, Document, Taakveld, Inwonertal, 'Lasten', Lasten FROM wide
  UNION ALL SELECT level, Gemeenten, Jaar, Document, Taakveld, Inwonertal, 'Saldo', Baten - Lasten FROM wide
)
"""
    if final == "entities":
        select = """
SELECT Gemeenten, CAST(Jaar AS BIGINT) AS Jaar, Document, Taakveld, Categorie, CAST(W AS DOUBLE) AS Waarde
FROM (SELECT Gemeenten, Jaar, Document, Taakveld, 'Baten' AS Categorie, Baten AS W FROM labels
      UNION ALL SELECT Gemeenten, Jaar, Document, Taakveld, 'Lasten', Lasten FROM labels
      UNION ALL SELECT Gemeenten, Jaar, Document, Taakveld, 'Saldo', Baten - Lasten FROM labels)"""
    elif final == "recent":
        select = """
SELECT level, Gemeenten, CAST(Jaar AS BIGINT) AS Jaar, Document, Taakveld, Categorie,
       CAST(CAST(W AS DECIMAL(38,4)) AS VARCHAR) AS Waarde, CAST(Inwonertal AS BIGINT) AS Inwonertal
FROM measure_rows WHERE Jaar > 2023"""
    else:
        select = """
SELECT level, Gemeenten, CAST(Jaar AS BIGINT) AS Jaar, Document, Taakveld, Categorie,
       CAST(W AS DOUBLE) AS Waarde, CAST(Inwonertal AS BIGINT) AS Inwonertal
FROM measure_rows"""
    return "WITH " + CURRENT_LEDGER_CTE + "," + task_measures_cte(amount) + body + select


DETAIL_DATASET_SQL = detail_sql()
DETAIL_EXACT_LABELS_SQL = detail_sql("exact")
DETAIL_YEAR_DOCUMENT_SQL = detail_sql(final="entities")
DETAIL_RECENT_CSV_SQL = detail_sql(final="recent")
DETAIL_AMOUNT_BY_YEAR_SQL = detail_sql(amount="CASE WHEN Jaar = 2026 THEN k_1ePlaatsing_1 ELSE k_2ePlaatsing_2 END")


def _detail_analysis_sql() -> dict[str, str]:
    from gemfin.operators.measures import TASK_MEASURES_CTE
    from gemfin.sources.ledger import CURRENT_LEDGER_CTE
    from gemfin.sql_parts import with_ctes

    snap = """
snap AS (
  SELECT DISTINCT CAST(substr(source_file, 1, 4) AS INTEGER) AS Jaar, Gemeenten, Provincie, Gemeentegrootte,
         CAST(Stedelijkheid AS INTEGER) AS Stedelijkheid,
         CASE WHEN regexp_full_match(Inwonertal, '[0-9]+(,[0-9]+)?')
              THEN CAST(CAST(replace(Inwonertal, ',', '.') AS DECIMAL(38,6)) AS BIGINT) END AS Inwonertal
  FROM yearly_classes
)"""
    enriched = """
enriched AS (
  SELECT m.*, s.Provincie, s.Gemeentegrootte, s.Stedelijkheid, s.Inwonertal
  FROM task_measures m JOIN snap s
    ON s.Gemeenten = m.Gemeenten AND s.Jaar = CASE WHEN m.Jaar = 2026 THEN 2025 ELSE m.Jaar END
)"""
    measures = with_ctes(CURRENT_LEDGER_CTE, TASK_MEASURES_CTE)
    rollup_select = """
SELECT '{level}' AS level, {label} AS Gemeenten, Jaar, Document, TaakveldBalanspost,
       CAST(SUM(Baten) AS DOUBLE) AS Baten, CAST(SUM(Lasten) AS DOUBLE) AS Lasten,
       CAST(SUM(Baten) - SUM(Lasten) AS DOUBLE) AS Saldo, CAST(COALESCE(SUM(Inwonertal), 0) AS BIGINT) AS Inwonertal
FROM enriched {where} GROUP BY {group} Jaar, Document, TaakveldBalanspost"""
    four_levels = "\nUNION ALL".join(
        rollup_select.format(level=lvl, label=label, where=where, group=group)
        for lvl, label, where, group in [
            ("country", "'Nederland'", "", ""),
            ("province", "Provincie", "WHERE Provincie IS NOT NULL", "Provincie,"),
            ("size_class", "Gemeentegrootte", "WHERE Gemeentegrootte IS NOT NULL", "Gemeentegrootte,"),
            ("urbanisation", "CAST(Stedelijkheid AS VARCHAR)", "WHERE Stedelijkheid IS NOT NULL", "Stedelijkheid,"),
        ]
    )
    return {
        "ingest_yearly_classes": with_ctes(snap)
        + "SELECT Jaar, Gemeenten, Provincie, Gemeentegrootte, Stedelijkheid, Inwonertal FROM snap",
        "ingest_static_classes": """
SELECT DISTINCT Gemeenten, Provincie, Grootteklasse, CAST(Inwoners AS BIGINT) AS Inwoners
FROM municipality_classes""",
        "task_label_totals": measures
        + """,
file_labels AS (SELECT DISTINCT Jaar, Document, TaakveldBalanspost FROM task_measures)
SELECT m.Jaar, m.Document, m.Gemeenten, l.TaakveldBalanspost AS Taakveld,
       CAST(SUM(m.Baten) AS DOUBLE) AS Baten, CAST(SUM(m.Lasten) AS DOUBLE) AS Lasten,
       CAST(SUM(m.Baten) - SUM(m.Lasten) AS DOUBLE) AS Saldo
FROM task_measures m JOIN file_labels l
  ON m.Jaar = l.Jaar AND m.Document = l.Document AND starts_with(m.TaakveldBalanspost, l.TaakveldBalanspost)
GROUP BY ALL""",
        "distinct_task_labels": with_ctes(CURRENT_LEDGER_CTE)
        + """
SELECT Jaar, Document, TaakveldBalanspost, CAST(COUNT(DISTINCT Gemeenten) AS BIGINT) AS n_municipalities,
       CAST(COUNT(*) AS BIGINT) AS n_rows,
       starts_with(TaakveldBalanspost, 'A') OR starts_with(TaakveldBalanspost, 'P') AS balance_sheet
FROM current_ledger GROUP BY Jaar, Document, TaakveldBalanspost""",
        "label_prefix_overlaps": with_ctes(CURRENT_LEDGER_CTE)
        + """,
labels AS (
  SELECT Jaar, Document, TaakveldBalanspost, COUNT(DISTINCT Gemeenten) AS n FROM current_ledger
  WHERE NOT (starts_with(TaakveldBalanspost, 'A') OR starts_with(TaakveldBalanspost, 'P'))
  GROUP BY ALL)
SELECT s.Jaar, s.Document, s.TaakveldBalanspost AS short_label, l.TaakveldBalanspost AS long_label,
       CAST(s.n AS BIGINT) AS n_short, CAST(l.n AS BIGINT) AS n_long
FROM labels s JOIN labels l
  ON s.Jaar = l.Jaar AND s.Document = l.Document AND s.TaakveldBalanspost <> l.TaakveldBalanspost
 AND starts_with(l.TaakveldBalanspost, s.TaakveldBalanspost)""",
        "snapshot_enrichment": with_ctes(CURRENT_LEDGER_CTE, TASK_MEASURES_CTE, snap, enriched)
        + """
SELECT Jaar, Document, Gemeenten, TaakveldBalanspost, CAST(Baten AS DOUBLE) AS Baten,
       CAST(Lasten AS DOUBLE) AS Lasten, CAST(Baten - Lasten AS DOUBLE) AS Saldo,
       Provincie, Gemeentegrootte, Stedelijkheid, Inwonertal
FROM enriched""",
        "four_level_rollup": with_ctes(CURRENT_LEDGER_CTE, TASK_MEASURES_CTE, snap, enriched) + four_levels,
        "snapshot_coverage_gaps": with_ctes(CURRENT_LEDGER_CTE, TASK_MEASURES_CTE, snap)
        + """
SELECT m.Jaar, m.Document, m.Gemeenten, CAST(COUNT(DISTINCT m.TaakveldBalanspost) AS BIGINT) AS n_tasks,
       CAST(SUM(m.Lasten) AS DOUBLE) AS lasten
FROM task_measures m
WHERE m.Jaar >= 2017 AND ((m.Document = 'Begroting' AND m.Jaar <= 2026)
                          OR (m.Document = 'Jaarrekening' AND m.Jaar <= 2024))
  AND NOT EXISTS (SELECT 1 FROM snap s WHERE s.Gemeenten = m.Gemeenten
                  AND s.Jaar = CASE WHEN m.Jaar = 2026 THEN 2025 ELSE m.Jaar END)
GROUP BY m.Jaar, m.Document, m.Gemeenten""",
        "budget_vs_accounts_detail": f"""
SELECT level, Gemeenten, Jaar, Taakveld, Categorie, begroting, jaarrekening,
       jaarrekening - begroting AS difference,
       CASE WHEN begroting = 0 THEN NULL ELSE jaarrekening / begroting END AS ratio
FROM (SELECT level, Gemeenten, Jaar, Taakveld, Categorie,
             MAX(CASE WHEN Document = 'Begroting' THEN Waarde END) AS begroting,
             MAX(CASE WHEN Document = 'Jaarrekening' THEN Waarde END) AS jaarrekening
      FROM ({DETAIL_DATASET_SQL}) GROUP BY ALL)""",
    }


# Reference SQL (DuckDB) for the detail-side jobs, by query name.
DETAIL_ANALYSIS_SQL = _detail_analysis_sql()
