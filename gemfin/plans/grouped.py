"""The grouped comparison dataset.

Restated income, expense and balance per task group for every municipality,
with per-inhabitant values and country, province and size-class totals, for
budgets (Begroting) and annual accounts (Jaarrekening).

The plan is one lazy DataFrame over all files:

    ledger lines -> current extract -> task measures -> task groups
      -> restatement -> static classes -> (entities + parallel rollups)
      -> measures to rows -> Totaal / Per inwoner

Income and expense stay exact decimal columns through restatement and
rollup; the balance, the unpivot to rows and the per-inhabitant basis are
added last, so the heavy steps carry up to six times fewer rows. Entities and
rollups share one exchange of the restated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gemfin.operators.enrich import attach_static_classes, with_bases
from gemfin.operators.measures import DEFAULT_AMOUNT, DELIVERY_TASK_KEY, task_measures_exact, unpivot_measures, with_balance
from gemfin.operators.restatement import APPORTION, restate
from gemfin.operators.rollup import GROUPED_LEVELS, parallel_rollups
from gemfin.operators.taxonomy import group_totals_exact
from gemfin.sources.classes import has_class_columns, population_column, static_classes
from gemfin.sources.ledger import current_deliveries, current_extract_rows, current_file_labels
from gemfin.sources.stored import StoredTables

GROUPED_YEARS = (2017, 2024)
ENTITY = "municipality"
GROUPED_COLUMNS = ["level", "Gemeenten", "Jaar", "Stand", "Taakveld", "Document", "Categorie", "Waarde"]


def restrict_years(lines: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    """Keep lines of extract files for years in ``years`` (inclusive).

    Expressed as a string range on ``source_file`` so the filter reaches the Parquet scan;
    malformed file names that slip through are dropped later by the name check.
    """
    if years is None:
        return lines
    first, last = years
    return lines.where((F.col("source_file") >= str(first)) & (F.col("source_file") < str(last + 1)))


def group_measures_exact(
    lines: DataFrame,
    document_types: DataFrame,
    task_groups: DataFrame,
    amount: str = DEFAULT_AMOUNT,
    years: tuple[int, int] | None = None,
    validate: bool = True,
) -> DataFrame:
    """Unrestated exact Baten and Lasten per (Jaar, Document, Gemeenten, Taakveld = task group)."""
    lines = restrict_years(lines, years)
    current = current_deliveries(lines, document_types)
    ledger = current_extract_rows(lines, document_types, [amount], validate, current)
    measures = task_measures_exact(ledger, amount, DELIVERY_TASK_KEY)
    return group_totals_exact(measures, task_groups, labels=current_file_labels(lines, current))


def restate_groups(groups: DataFrame, boundary_changes: DataFrame, mode: str = APPORTION, validate: bool = True) -> DataFrame:
    """Exact group measures restated onto later boundaries."""
    return restate(groups, boundary_changes, ["Jaar", "Document", "Taakveld"], ["Baten", "Lasten"], mode, validate=validate)


def restated_groups_exact(
    lines: DataFrame,
    document_types: DataFrame,
    task_groups: DataFrame,
    boundary_changes: DataFrame,
    amount: str = DEFAULT_AMOUNT,
    mode: str = APPORTION,
    years: tuple[int, int] | None = None,
    validate: bool = True,
) -> DataFrame:
    """Restated exact Baten and Lasten per (Jaar, Document, Gemeenten, Taakveld)."""
    groups = group_measures_exact(lines, document_types, task_groups, amount, years, validate)
    return restate_groups(groups, boundary_changes, mode, validate)


def grouped_year_document(
    lines: DataFrame,
    document_types: DataFrame,
    task_groups: DataFrame,
    boundary_changes: DataFrame,
    year: int | None = None,
    document: str | None = None,
    amount: str = DEFAULT_AMOUNT,
    mode: str = APPORTION,
) -> DataFrame:
    """Restated measures of one extract (or of every extract when year/document are None) as rows.

    Columns: Gemeenten, Jaar (text), Taakveld, Document, Categorie, Waarde.
    """
    years = (year, year) if year is not None else None
    restated = restated_groups_exact(
        lines, document_types, task_groups, boundary_changes, amount, mode, years
    )
    if document is not None:
        restated = restated.where(F.col("Document") == document)
    rows = unpivot_measures(with_balance(restated), ["Gemeenten", "Jaar", "Taakveld", "Document"])
    return rows.select(
        "Gemeenten",
        F.col("Jaar").cast("string").alias("Jaar"),
        "Taakveld",
        "Document",
        "Categorie",
        F.col("Waarde").cast("double").alias("Waarde"),
    )


def enriched_entities(
    lines: DataFrame,
    document_types: DataFrame,
    task_groups: DataFrame,
    boundary_changes: DataFrame,
    classes_raw: DataFrame,
    amount: str = DEFAULT_AMOUNT,
    mode: str = APPORTION,
    years: tuple[int, int] | None = GROUPED_YEARS,
) -> DataFrame:
    """Restated exact group measures with Provincie, Grootteklasse and Inwoners attached."""
    restated = restated_groups_exact(lines, document_types, task_groups, boundary_changes, amount, mode, years)
    return attach_static_classes(restated, static_classes(classes_raw))


def static_enrichment_rows(entities: DataFrame) -> DataFrame:
    """Enriched entities as one row per measure, Waarde in double."""
    rows = unpivot_measures(
        with_balance(entities),
        ["Gemeenten", "Jaar", "Taakveld", "Document", "Provincie", "Grootteklasse", "Inwoners"],
    )
    return rows.select(
        "Gemeenten",
        F.col("Jaar").cast("string").alias("Jaar"),
        "Taakveld",
        "Document",
        "Categorie",
        F.col("Waarde").cast("double").alias("Waarde"),
        "Provincie",
        "Grootteklasse",
        "Inwoners",
    )


def grouped_rollups_exact(entities: DataFrame, with_population: bool = True) -> DataFrame:
    """Country, province and size-class sums of the enriched entities (exact), with population."""
    return parallel_rollups(
        entities,
        ["Jaar", "Document", "Taakveld"],
        GROUPED_LEVELS,
        ["Baten", "Lasten"],
        population="Inwoners" if with_population else None,
    )


def grouped_dataset_from_entities(
    entities: DataFrame, with_population: bool = True, with_rollups: bool = True
) -> DataFrame:
    """Entities plus rollups, as rows per measure and basis.

    Entities are one more grouping set of the rollup aggregation, so the restated rows
    are computed once and feed every level.
    """
    levels = GROUPED_LEVELS if with_rollups else {}
    wide = parallel_rollups(
        entities,
        ["Jaar", "Document", "Taakveld"],
        levels,
        ["Baten", "Lasten"],
        population="Inwoners" if with_population else None,
        entity_level=ENTITY,
    )
    if not with_population:
        wide = wide.withColumn("Inwoners", F.lit(None).cast("bigint"))
    rows = unpivot_measures(
        with_balance(wide), ["level", "Gemeenten", "Jaar", "Document", "Taakveld", "Inwoners"]
    )
    rows = with_bases(rows, "Waarde", "Inwoners", include=with_population)
    return rows.select(
        "level",
        "Gemeenten",
        F.col("Jaar").cast("string").alias("Jaar"),
        "Stand",
        "Taakveld",
        "Document",
        "Categorie",
        "Waarde",
    )


def grouped_dataset(
    lines: DataFrame,
    document_types: DataFrame,
    task_groups: DataFrame,
    boundary_changes: DataFrame,
    classes_raw: DataFrame,
    amount: str = DEFAULT_AMOUNT,
    mode: str = APPORTION,
    years: tuple[int, int] | None = GROUPED_YEARS,
) -> DataFrame:
    """The grouped comparison dataset (columns ``GROUPED_COLUMNS``).

    Without a population column in the classes no ``Per inwoner`` rows are produced; without
    both peer-group columns no rollup (not even the country) is produced.
    """
    restated = restated_groups_exact(lines, document_types, task_groups, boundary_changes, amount, mode, years)
    return grouped_dataset_from_restated(restated, classes_raw)


def grouped_dataset_from_restated(restated: DataFrame, classes_raw: DataFrame) -> DataFrame:
    """The grouped comparison dataset of restated exact group measures."""
    return grouped_dataset_from_entities(
        attach_static_classes(restated, static_classes(classes_raw)),
        with_population=population_column(classes_raw) is not None,
        with_rollups=has_class_columns(classes_raw),
    )


def read_grouped_table(spark, path: str) -> DataFrame:
    """Read a stored grouped dataset back with its published column order and types."""
    return StoredTables(spark, path).read("grouped").select(*GROUPED_COLUMNS)


def write_grouped_dataset(df: DataFrame, table_path: str, csv_path: str | None = None) -> None:
    """Store the dataset partitioned by year, in place of the one before, and, optionally, as CSV with a header."""
    tables = StoredTables(df.sparkSession, table_path)
    tables.commit({"grouped": tables.stage(df, ["Jaar"])})
    if csv_path:
        from gemfin.sources.csv import write_csv

        write_csv(read_grouped_table(df.sparkSession, table_path), csv_path)


def grouped_ctes(
    amount: str = DEFAULT_AMOUNT, mode: str = APPORTION, with_population: bool = True, years=GROUPED_YEARS
) -> list[str]:
    """Reference SQL (DuckDB) CTEs of the grouped dataset: ``entities``, ``wide`` and ``measure_rows``."""
    from gemfin.operators.measures import task_measures_cte
    from gemfin.operators.restatement import restated_cte
    from gemfin.operators.taxonomy import TASK_GROUP_TOTALS_CTE
    from gemfin.sources.ledger import CURRENT_LEDGER_CTE

    pop = "CAST(Inwoners AS BIGINT)" if with_population else "CAST(NULL AS BIGINT)"
    first, last = years
    return [
        CURRENT_LEDGER_CTE,
        task_measures_cte(amount),
        TASK_GROUP_TOTALS_CTE,
        restated_cte("restated", "group_totals", "Taakveld", mode),
        f"""
classes AS (
  SELECT DISTINCT Gemeenten, Provincie, Grootteklasse, {pop} AS Inwoners FROM municipality_classes
),
entities AS (
  SELECT r.*, c.Provincie, c.Grootteklasse, c.Inwoners
  FROM restated r LEFT JOIN classes c USING (Gemeenten)
  WHERE r.Jaar BETWEEN {first} AND {last}
),
wide AS (
  SELECT 'municipality' AS level, Gemeenten, Jaar, Document, Taakveld, Baten, Lasten, Inwoners FROM entities
  UNION ALL
  SELECT 'country', 'Nederland', Jaar, Document, Taakveld, SUM(Baten), SUM(Lasten),
         COALESCE(SUM(Inwoners), 0) FROM entities GROUP BY Jaar, Document, Taakveld
  UNION ALL
  SELECT 'province', Provincie, Jaar, Document, Taakveld, SUM(Baten), SUM(Lasten),
         COALESCE(SUM(Inwoners), 0) FROM entities WHERE Provincie IS NOT NULL
  GROUP BY Provincie, Jaar, Document, Taakveld
  UNION ALL
  SELECT 'size_class', Grootteklasse, Jaar, Document, Taakveld, SUM(Baten), SUM(Lasten),
         COALESCE(SUM(Inwoners), 0) FROM entities WHERE Grootteklasse IS NOT NULL
  GROUP BY Grootteklasse, Jaar, Document, Taakveld
),
measure_rows AS (
  SELECT level, Gemeenten, Jaar, Document, Taakveld, Inwoners, 'Baten' AS Categorie, Baten AS W FROM wide
  UNION ALL
  SELECT level, Gemeenten, Jaar, Document, Taakveld, Inwoners, 'Lasten', Lasten FROM wide
  UNION ALL
  SELECT level, Gemeenten, Jaar, Document, Taakveld, Inwoners, 'Saldo', Baten - Lasten FROM wide
)""",
    ]


def grouped_dataset_sql(
    amount: str = DEFAULT_AMOUNT, mode: str = APPORTION, with_population: bool = True, years=GROUPED_YEARS
) -> str:
    """Reference SQL (DuckDB) for the grouped dataset over the landed tables."""
    from gemfin.sql_parts import with_ctes

    per_inwoner = (
        """
UNION ALL
SELECT level, Gemeenten, CAST(Jaar AS VARCHAR), 'Per inwoner', Taakveld, Document, Categorie,
       CASE WHEN Inwoners = 0 THEN NULL ELSE 1000 * CAST(W AS DOUBLE) / Inwoners END
FROM measure_rows WHERE level <> 'municipality' OR Inwoners IS NOT NULL"""
        if with_population
        else ""
    )
    return (
        with_ctes(*grouped_ctes(amount, mode, with_population, years))
        + """
SELECT level, Gemeenten, CAST(Jaar AS VARCHAR) AS Jaar, 'Totaal' AS Stand, Taakveld, Document, Categorie,
       CAST(W AS DOUBLE) AS Waarde
FROM measure_rows"""
        + per_inwoner
    )


GROUPED_DATASET_SQL = grouped_dataset_sql()
GROUPED_DATASET_SEQUENTIAL_SQL = grouped_dataset_sql(mode="sequential")
GROUPED_DATASET_FIRST_RELEASE_SQL = grouped_dataset_sql(amount="k_1ePlaatsing_1")
GROUPED_DATASET_NO_POPULATION_SQL = grouped_dataset_sql(with_population=False)


def grouped_rows_for_years(
    lines: DataFrame,
    document_types: DataFrame,
    task_groups: DataFrame,
    boundary_changes: DataFrame,
    years: tuple[int, int] = GROUPED_YEARS,
) -> DataFrame:
    """Restated task-group rows (one per measure) of both documents for the dataset's years."""
    restated = restated_groups_exact(lines, document_types, task_groups, boundary_changes, years=years)
    rows = unpivot_measures(with_balance(restated), ["Gemeenten", "Jaar", "Taakveld", "Document"])
    return rows.select(
        "Gemeenten",
        F.col("Jaar").cast("string").alias("Jaar"),
        "Taakveld",
        "Document",
        "Categorie",
        F.col("Waarde").cast("double").alias("Waarde"),
    )


def _analysis_sql() -> dict[str, str]:
    from gemfin.sql_parts import unpivot_rows, with_ctes

    ctes = grouped_ctes()
    g = f"({GROUPED_DATASET_SQL})"
    enrichment = (
        "SELECT Gemeenten, CAST(Jaar AS VARCHAR) AS Jaar, Taakveld, Document, Categorie, CAST(W AS DOUBLE) AS Waarde,"
        " Provincie, Grootteklasse, Inwoners FROM ("
        + unpivot_rows("entities", "Gemeenten, Jaar, Taakveld, Document, Provincie, Grootteklasse, Inwoners")
        + ")"
    )
    per_capita = f"""
SELECT Gemeenten, Jaar, 'Totaal' AS Stand, Taakveld, Document, Categorie, Waarde, Provincie, Grootteklasse
FROM ({enrichment})
UNION ALL
SELECT Gemeenten, Jaar, 'Per inwoner', Taakveld, Document, Categorie,
       CASE WHEN Inwoners = 0 THEN NULL ELSE 1000 * Waarde / Inwoners END, Provincie, Grootteklasse
FROM ({enrichment}) WHERE Inwoners IS NOT NULL"""
    out = {
        "grouped_year_document": with_ctes(*ctes[:4])
        + "SELECT Gemeenten, CAST(Jaar AS VARCHAR) AS Jaar, Taakveld, Document, Categorie, CAST(W AS DOUBLE) AS Waarde"
        + " FROM (" + unpivot_rows("restated", "Gemeenten, Jaar, Taakveld, Document") + ")",
        "grouped_csv_export": GROUPED_DATASET_SQL,
        "static_enrichment": with_ctes(*ctes) + enrichment,
        "per_capita_values": with_ctes(*ctes)
        + f"SELECT Gemeenten, Jaar, Stand, Taakveld, Document, Categorie, Waarde FROM ({per_capita})",
        "population_lookup": with_ctes(*ctes)
        + """
SELECT r.Gemeenten, CAST(r.Jaar AS VARCHAR) AS Jaar, r.Taakveld, r.Document, r.Categorie,
       CAST(r.W AS DOUBLE) AS Waarde, p.Inwoners
FROM ("""
        + unpivot_rows("restated", "Gemeenten, Jaar, Taakveld, Document")
        + """) r
LEFT JOIN (SELECT DISTINCT Gemeenten, CAST(Inwoners AS BIGINT) AS Inwoners FROM municipality_classes
           WHERE Inwoners IS NOT NULL) p USING (Gemeenten)
WHERE r.Jaar BETWEEN 2017 AND 2024""",
        "national_totals": with_ctes(*ctes)
        + """
SELECT CAST(Jaar AS VARCHAR) AS Jaar, Document, Taakveld, Categorie, CAST(W AS DOUBLE) AS Waarde,
       CAST(Inwoners AS BIGINT) AS Inwoners
FROM measure_rows WHERE level = 'country'""",
        "peer_group_totals": with_ctes(*ctes)
        + """
SELECT level, Gemeenten AS peer, CAST(Jaar AS VARCHAR) AS Jaar, Document, Taakveld, Categorie,
       CAST(W AS DOUBLE) AS Waarde, CAST(Inwoners AS BIGINT) AS Inwoners
FROM measure_rows WHERE level IN ('province', 'size_class')""",
        "per_capita_rollups": with_ctes(*ctes)
        + """
SELECT level, Gemeenten, CAST(Jaar AS VARCHAR) AS Jaar, Document, Taakveld, Categorie,
       CASE WHEN Inwoners = 0 THEN NULL ELSE 1000 * CAST(W AS DOUBLE) / Inwoners END AS Waarde
FROM measure_rows WHERE level <> 'municipality'""",
        "peer_group_means": with_ctes(*ctes)
        + f"""
SELECT 'province' AS level, Provincie AS peer, Jaar, Stand, Document, Taakveld, Categorie, AVG(Waarde) AS Waarde
FROM ({per_capita}) WHERE Provincie IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'size_class', Grootteklasse, Jaar, Stand, Document, Taakveld, Categorie, AVG(Waarde)
FROM ({per_capita}) WHERE Grootteklasse IS NOT NULL GROUP BY ALL""",
        "basis_check": with_ctes(*ctes)
        + f"""
SELECT CAST(COUNT(DISTINCT Stand) AS BIGINT) AS n_bases,
       COALESCE(BOOL_AND(Stand = 'Totaal'), false) AND COUNT(*) > 0 AS only_totaal,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM ({per_capita})""",
        "unmatched_class_names": with_ctes(*ctes)
        + f"""
SELECT u.Gemeenten, u.n_rows, u.first_year, u.last_year, c.candidate
FROM (SELECT Gemeenten, CAST(COUNT(*) AS BIGINT) AS n_rows, MIN(CAST(Jaar AS INTEGER)) AS first_year,
             MAX(CAST(Jaar AS INTEGER)) AS last_year
      FROM ({enrichment}) WHERE Grootteklasse IS NULL GROUP BY Gemeenten) u
LEFT JOIN (SELECT lower(strip_accents(nfc_normalize(Gemeenten))) AS k, MIN(Gemeenten) AS candidate
           FROM municipality_classes GROUP BY 1) c
  ON c.k = lower(strip_accents(nfc_normalize(u.Gemeenten)))""",
        "budget_vs_accounts": f"""
SELECT level, Gemeenten, Jaar, Stand, Taakveld, Categorie, begroting, jaarrekening,
       jaarrekening - begroting AS difference,
       CASE WHEN begroting = 0 THEN NULL ELSE jaarrekening / begroting END AS ratio
FROM (SELECT level, Gemeenten, Jaar, Stand, Taakveld, Categorie,
             MAX(CASE WHEN Document = 'Begroting' THEN Waarde END) AS begroting,
             MAX(CASE WHEN Document = 'Jaarrekening' THEN Waarde END) AS jaarrekening
      FROM {g} GROUP BY ALL)""",
        "year_over_year_change": f"""
SELECT a.*, b.Waarde AS previous, a.Waarde - b.Waarde AS change
FROM {g} a LEFT JOIN {g} b
  ON a.level = b.level AND a.Gemeenten = b.Gemeenten AND a.Stand = b.Stand AND a.Taakveld = b.Taakveld
 AND a.Document = b.Document AND a.Categorie = b.Categorie
 AND CAST(b.Jaar AS INTEGER) = CAST(a.Jaar AS INTEGER) - 1""",
        "peer_deviation_per_capita": f"""
SELECT m.Gemeenten, m.Jaar, m.Taakveld, m.Document, m.Categorie, m.Waarde, c.Provincie, c.Grootteklasse,
       p.Waarde AS province_value, s.Waarde AS size_value,
       m.Waarde - p.Waarde AS province_gap, m.Waarde - s.Waarde AS size_gap
FROM (SELECT * FROM {g} WHERE level = 'municipality' AND Stand = 'Per inwoner') m
LEFT JOIN (SELECT DISTINCT Gemeenten, Provincie, Grootteklasse FROM municipality_classes) c USING (Gemeenten)
LEFT JOIN (SELECT * FROM {g} WHERE level = 'province' AND Stand = 'Per inwoner') p
  ON p.Gemeenten = c.Provincie AND p.Jaar = m.Jaar AND p.Document = m.Document
 AND p.Taakveld = m.Taakveld AND p.Categorie = m.Categorie
LEFT JOIN (SELECT * FROM {g} WHERE level = 'size_class' AND Stand = 'Per inwoner') s
  ON s.Gemeenten = c.Grootteklasse AND s.Jaar = m.Jaar AND s.Document = m.Document
 AND s.Taakveld = m.Taakveld AND s.Categorie = m.Categorie""",
        "per_capita_rank": f"""
SELECT c.Provincie, m.Gemeenten, m.Jaar, m.Document, m.Taakveld, m.Categorie, m.Waarde,
       CAST(RANK() OVER (PARTITION BY c.Provincie, m.Jaar, m.Document, m.Taakveld, m.Categorie
                         ORDER BY m.Waarde DESC) AS BIGINT) AS rank,
       CAST(COUNT(*) OVER (PARTITION BY c.Provincie, m.Jaar, m.Document, m.Taakveld, m.Categorie) AS BIGINT)
         AS n_members
FROM (SELECT * FROM {g} WHERE level = 'municipality' AND Stand = 'Per inwoner' AND Waarde IS NOT NULL) m
JOIN (SELECT DISTINCT Gemeenten, Provincie FROM municipality_classes WHERE Provincie IS NOT NULL) c
  USING (Gemeenten)""",
        "multi_year_change": f"""
SELECT level, Gemeenten, Taakveld, Document, Categorie, first_year, last_year, first_value, last_value,
       last_value - first_value AS change,
       CASE WHEN first_value > 0 AND last_value > 0 AND last_year > first_year
            THEN pow(last_value / first_value, 1.0 / (last_year - first_year)) - 1 END AS yearly_growth
FROM (SELECT level, Gemeenten, Taakveld, Document, Categorie,
             MIN(CAST(Jaar AS INTEGER)) AS first_year, MAX(CAST(Jaar AS INTEGER)) AS last_year,
             arg_min(Waarde, CAST(Jaar AS INTEGER)) AS first_value,
             arg_max(Waarde, CAST(Jaar AS INTEGER)) AS last_value
      FROM {g} WHERE Stand = 'Totaal' AND Waarde IS NOT NULL GROUP BY ALL)""",
        "group_share_of_expense": f"""
SELECT level, Gemeenten, Jaar, Document, Taakveld, Waarde, total_lasten,
       CASE WHEN total_lasten = 0 THEN NULL ELSE Waarde / total_lasten END AS share
FROM (SELECT *, SUM(Waarde) OVER (PARTITION BY level, Gemeenten, Jaar, Document) AS total_lasten
      FROM {g} WHERE Stand = 'Totaal' AND Categorie = 'Lasten')""",
    }
    return out


ANALYSIS_SQL = _analysis_sql()
