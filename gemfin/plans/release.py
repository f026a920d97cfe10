"""Publishing both comparison datasets as one release, and telling what changed since an earlier edition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gemfin.functions import is_balance_sheet
from gemfin.functions.frames import bounded_broadcast
from gemfin.operators.labels import label_totals_exact
from gemfin.operators.measures import DEFAULT_AMOUNT, DELIVERY_TASK_KEY, task_measures_exact
from gemfin.operators.restatement import prepared_edges, with_active_edges
from gemfin.operators.rollup import COUNTRY, COUNTRY_NAME
from gemfin.operators.taxonomy import group_totals_exact, label_groups
from gemfin.plans.detail import DETAIL_COLUMNS, DETAIL_DATASET_SQL, DETAIL_YEARS, LAST_YEAR_PER_DOCUMENT, available, detail_rows_from_labels
from gemfin.plans.grouped import (
    ENTITY,
    GROUPED_COLUMNS,
    GROUPED_DATASET_SQL,
    GROUPED_YEARS,
    grouped_dataset,
    grouped_dataset_from_restated,
    restate_groups,
    restrict_years,
)
from gemfin.plans.refresh import lines_of_years
from gemfin.sources.classes import SNAPSHOT_FALLBACK, static_classes
from gemfin.sources.ledger import current_extract_rows, extract_files, latest_deliveries
from gemfin.sources.stored import StoredTables

FIGURE_KEY = [c for c in GROUPED_COLUMNS if c != "Waarde"]


def needed_files() -> set[tuple[int, str]]:
    """Year and document of every extract that either dataset covers."""
    grouped = {(year, document) for year in range(GROUPED_YEARS[0], GROUPED_YEARS[1] + 1) for document in LAST_YEAR_PER_DOCUMENT}
    return grouped | {(year, document) for document, last in LAST_YEAR_PER_DOCUMENT.items() for year in range(DETAIL_YEARS[0], last + 1)}


def check_inputs(lines: DataFrame, document_types: DataFrame, snapshots: DataFrame) -> None:
    """Fail if an extract or class snapshot that either dataset covers has no rows."""
    files = {(row.Jaar, row.Document) for row in extract_files(lines, document_types).select("Jaar", "Document").distinct().collect()}
    years = {row.Jaar for row in snapshots.select("Jaar").distinct().collect()}
    missing = [f"{document} {year}" for year, document in sorted(needed_files() - files)]
    missing += [f"classes {year}" for year in range(DETAIL_YEARS[0], DETAIL_YEARS[1] + 1) if SNAPSHOT_FALLBACK.get(year, year) not in years]
    if missing:
        raise ValueError(f"nothing was published, as these have no rows: {', '.join(missing)}")


def publish_release(
    spark: SparkSession, lines: DataFrame, document_types: DataFrame, task_groups: DataFrame, boundary_changes: DataFrame,
    classes_raw: DataFrame, snapshots: DataFrame, path: str,
) -> StoredTables:
    """Store the grouped and the detail dataset at ``path`` and make both visible in one commit.

    Both are built from the deliveries received when the run begins. Until the commit, and after a
    stopped or failed run, readers see the release before.
    """
    check_inputs(lines, document_types, snapshots)
    until = lines.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    received = lines.where(F.col("loaded_at") <= F.timestamp_micros(F.lit(until)))
    tables = StoredTables(spark, path)
    current = current_extract_rows(restrict_years(received, DETAIL_YEARS), document_types, [DEFAULT_AMOUNT])
    with tables.scratch_folder() as folder:
        # Both datasets start from the same sums per task, so the lines are put together once.
        task_measures_exact(current, keys=DELIVERY_TASK_KEY).write.parquet(folder)
        measures = spark.read.parquet(folder)
        groups = group_totals_exact(measures.where(F.col("Jaar").between(*GROUPED_YEARS)), task_groups)
        grouped = grouped_dataset_from_restated(restate_groups(groups, boundary_changes), classes_raw).select(*GROUPED_COLUMNS)
        detail = detail_rows_from_labels(label_totals_exact(measures.where(available())), snapshots)
        detail = detail.withColumn("Waarde", F.col("Waarde").cast("double")).select(*DETAIL_COLUMNS)
        staged = {"grouped": tables.stage(grouped, ["Jaar"]), "detail": tables.stage(detail, ["Jaar"])}
    tables.commit(staged, details={"received_until": until})
    return tables


def release_manifest(tables: StoredTables) -> DataFrame:
    """What a release holds per dataset, level, year and document: rows, names and total expense."""
    state = tables.state()
    columns = ["level", "Jaar", "Document", "Gemeenten", "Categorie", "Waarde"]
    grouped, detail = (tables.read(name, state=state) for name in ("grouped", "detail"))
    counted = grouped.select(F.lit("grouped").alias("dataset"), *columns, (F.col("Stand") == "Totaal").alias("total")).union(
        detail.select(F.lit("detail").alias("dataset"), *columns, F.lit(True).alias("total"))
    )
    # Amounts have seven decimals at most. As decimals they add up to the same at every level.
    expense = F.when(F.col("total") & (F.col("Categorie") == "Lasten"), F.col("Waarde").cast("decimal(28,7)"))
    return counted.groupBy("dataset", "level", F.col("Jaar").cast("int").alias("Jaar"), "Document").agg(
        F.count("*").alias("n_rows"), F.count_distinct("Gemeenten").alias("n_names"), F.sum(expense).cast("double").alias("lasten")
    )


def changed_files(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Municipality-files whose current delivery is new or another one: both delivery ids, ``is_new`` and ``is_redelivered``."""
    key = ["source_file", "Gemeenten"]
    before = latest_deliveries(earlier).select(*key, F.col("delivery_id").alias("old_id"))
    now = latest_deliveries(later).select(*key, F.col("delivery_id").alias("new_id"))
    changed = now.join(before, key, "left").where(~F.col("new_id").eqNullSafe(F.col("old_id")))
    return changed.withColumns({"is_new": F.col("old_id").isNull(), "is_redelivered": F.col("old_id").isNotNull()})


def publication_changes(
    earlier: DataFrame, later: DataFrame, document_types: DataFrame, task_groups: DataFrame, boundary_changes: DataFrame, classes_raw: DataFrame
) -> DataFrame:
    """Figures of the grouped dataset that differ between two states of the ledger lines, and the deliveries behind them.

    ``change`` is added, removed or revised. ``n_new`` and ``n_redelivered`` count the municipalities
    feeding the figure, through mergers and rollups, that had not delivered the file before or have
    delivered it again. Only the years with such deliveries are built.
    """
    files = changed_files(earlier, later).join(extract_files(later, document_types).where("Document is not null"), "source_file")
    files = files.where(F.col("Jaar").between(*GROUPED_YEARS)).checkpoint()
    years = [row.Jaar for row in files.select("Jaar").distinct().collect()]
    editions = [
        grouped_dataset(lines_of_years(lines, document_types, years), document_types, task_groups, boundary_changes, classes_raw)
        for lines in (earlier, later)
    ]
    old, new = (e.select(*FIGURE_KEY, F.col("Waarde").alias(name), F.lit(True).alias(f"has_{name}")) for e, name in zip(editions, ("old_value", "new_value")))
    figures = old.join(new, FIGURE_KEY, "full_outer")
    change = F.when(F.col("has_old_value").isNull(), "added").when(F.col("has_new_value").isNull(), "removed")
    change = change.when(~F.col("old_value").eqNullSafe(F.col("new_value")), "revised")
    figures = figures.withColumn("change", change).where("change is not null")

    deliveries = files.select("Jaar", "Document", "Gemeenten", "is_new", "is_redelivered", F.explode(F.array_compact(F.array("old_id", "new_id"))).alias("delivery_id"))
    tasks = later.select("delivery_id", "TaakveldBalanspost").where(~is_balance_sheet()).distinct().join(deliveries, "delivery_id")
    groups = tasks.join(bounded_broadcast(label_groups(tasks, task_groups)), "TaakveldBalanspost")
    sources = groups.select("Jaar", "Document", F.col("group_name").alias("Taakveld"), "Gemeenten", "is_new", "is_redelivered").distinct()
    restated = with_active_edges(sources, prepared_edges(boundary_changes)).withColumn("target", F.coalesce("_target", "Gemeenten"))
    classed = restated.join(static_classes(classes_raw).select(F.col("Gemeenten").alias("target"), "Provincie", "Grootteklasse"), "target", "left")
    levels = F.array(*(
        F.struct(F.lit(level).alias("level"), name.alias("name"))
        for level, name in ((ENTITY, F.col("target")), (COUNTRY, F.lit(COUNTRY_NAME)), ("province", F.col("Provincie")), ("size_class", F.col("Grootteklasse")))
    ))
    feeding = classed.select("Jaar", "Document", "Taakveld", F.col("Gemeenten").alias("source"), "is_new", "is_redelivered", F.explode(levels).alias("fed"))
    counts = feeding.distinct().groupBy(
        F.col("fed.level").alias("level"), F.col("fed.name").alias("Gemeenten"), F.col("Jaar").cast("string").alias("Jaar"), "Document", "Taakveld"
    ).agg(F.count_if("is_new").alias("n_new"), F.count_if("is_redelivered").alias("n_redelivered"))
    return figures.join(counts, ["level", "Gemeenten", "Jaar", "Document", "Taakveld"], "left").select(
        *FIGURE_KEY, "change", "old_value", "new_value", F.coalesce("n_new", F.lit(0)).alias("n_new"), F.coalesce("n_redelivered", F.lit(0)).alias("n_redelivered")
    )


def received_before(lines: DataFrame, years: int = 1) -> DataFrame:
    """The lines received at least so many years before the latest ones."""
    last = lines.agg(F.max("loaded_at").alias("last"))
    return lines.join(F.broadcast(last), F.col("loaded_at") <= F.col("last") - F.make_ym_interval(F.lit(years))).drop("last")


COMPARISON_RELEASE_SQL = f"""
SELECT dataset, level, Jaar, Document, COUNT(*) AS n_rows, COUNT(DISTINCT Gemeenten) AS n_names,
       CAST(SUM(CASE WHEN Categorie = 'Lasten' AND total THEN CAST(Waarde AS DECIMAL(28,7)) END) AS DOUBLE) AS lasten
FROM (
  SELECT 'grouped' AS dataset, level, CAST(Jaar AS INTEGER) AS Jaar, Document, Gemeenten, Categorie, Waarde, Stand = 'Totaal' AS total
  FROM ({GROUPED_DATASET_SQL})
  UNION ALL
  SELECT 'detail', level, CAST(Jaar AS INTEGER), Document, Gemeenten, Categorie, Waarde, TRUE FROM ({DETAIL_DATASET_SQL})
) GROUP BY ALL
"""

PUBLICATION_CHANGES_SQL = f"""
WITH earlier_lines AS (
  SELECT * FROM iv3_lines WHERE loaded_at <= (SELECT MAX(loaded_at) FROM iv3_lines) - INTERVAL 1 YEAR
),
old AS (SELECT *, TRUE AS here FROM ({GROUPED_DATASET_SQL.replace("iv3_lines", "earlier_lines")})),
new AS (SELECT *, TRUE AS here FROM ({GROUPED_DATASET_SQL})),
figures AS (
  SELECT {", ".join(f"COALESCE(old.{c}, new.{c}) AS {c}" for c in FIGURE_KEY)},
         CASE WHEN old.here IS NULL THEN 'added' WHEN new.here IS NULL THEN 'removed' ELSE 'revised' END AS change,
         old.Waarde AS old_value, new.Waarde AS new_value
  FROM old FULL JOIN new ON {" AND ".join(f"old.{c} = new.{c}" for c in FIGURE_KEY)}
  WHERE old.here IS NULL OR new.here IS NULL OR old.Waarde IS DISTINCT FROM new.Waarde
),
current_ids AS (
  SELECT source_file, Gemeenten, arg_max(delivery_id, (loaded_at, delivery_id)) AS id FROM iv3_lines GROUP BY ALL
),
earlier_ids AS (
  SELECT source_file, Gemeenten, arg_max(delivery_id, (loaded_at, delivery_id)) AS id FROM earlier_lines GROUP BY ALL
),
sources AS (
  SELECT DISTINCT CAST(substr(l.source_file, 1, 4) AS INTEGER) AS Jaar, d.Document, g.group_name AS Taakveld, l.Gemeenten AS source, e.id IS NULL AS is_new
  FROM iv3_lines l
  JOIN current_ids c USING (source_file, Gemeenten)
  LEFT JOIN earlier_ids e USING (source_file, Gemeenten)
  JOIN document_types d ON l.source_file = substr(l.source_file, 1, 4) || d.code || '.csv'
  JOIN task_groups g ON starts_with(l.TaakveldBalanspost, g.prefix)
  WHERE l.delivery_id IN (c.id, e.id) AND c.id IS DISTINCT FROM e.id AND NOT regexp_matches(l.TaakveldBalanspost, '^[AP]')
),
targets AS (
  SELECT s.*, COALESCE(b.target, s.source) AS target
  FROM sources s LEFT JOIN boundary_changes b ON b.source = s.source AND s.Jaar <= b.last_year
),
classed AS (
  SELECT t.*, c.Provincie, c.Grootteklasse
  FROM targets t LEFT JOIN (SELECT DISTINCT Gemeenten, Provincie, Grootteklasse FROM municipality_classes) c ON c.Gemeenten = t.target
),
feeding AS (
  SELECT 'municipality' AS level, target AS name, Jaar, Document, Taakveld, source, is_new FROM classed
  UNION SELECT 'country', 'Nederland', Jaar, Document, Taakveld, source, is_new FROM classed
  UNION SELECT 'province', Provincie, Jaar, Document, Taakveld, source, is_new FROM classed
  UNION SELECT 'size_class', Grootteklasse, Jaar, Document, Taakveld, source, is_new FROM classed
),
counts AS (
  SELECT level, name, CAST(Jaar AS VARCHAR) AS Jaar, Document, Taakveld, COUNT(*) FILTER (is_new) AS n_new, COUNT(*) FILTER (NOT is_new) AS n_redelivered
  FROM feeding GROUP BY ALL
)
SELECT {", ".join(f"f.{c}" for c in FIGURE_KEY)}, change, old_value, new_value, COALESCE(n_new, 0) AS n_new, COALESCE(n_redelivered, 0) AS n_redelivered
FROM figures f LEFT JOIN counts c ON c.level = f.level AND c.name = f.Gemeenten AND c.Jaar = f.Jaar AND c.Document = f.Document AND c.Taakveld = f.Taakveld
"""

RELEASE_SQL = {"comparison_release": COMPARISON_RELEASE_SQL, "publication_changes": PUBLICATION_CHANGES_SQL}
