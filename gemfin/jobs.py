"""One function per published query: ``job(spark, tables_folder) -> DataFrame``.

Each job reads the landed tables of ``tables_folder`` (``<name>.parquet``
each), runs the whole computation as one lazy plan and returns the result.
Jobs whose definition includes storing a table write it under the session's
shared work folder (``spark.checkpoint.dir``) and return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gemfin.functions import exact_sum, is_balance_sheet, safe_ratio
from gemfin.functions.frames import bounded_broadcast
from gemfin.operators import compare, coverage, estimates, mergers, norms, position, quality
from gemfin.operators.enrich import (
    PER_INHABITANT,
    TOTAL,
    attach_population,
    attach_snapshot,
    snapshot_gaps,
    with_bases,
)
from gemfin.operators.labels import EXACT, PREFIX, label_usage, prefix_overlaps
from gemfin.operators.measures import MEASURES, as_doubles, finish_measures, task_measures_exact, unpivot_measures, with_balance
from gemfin.operators.multiplier import gross_up_multipliers
from gemfin.operators import names as spelled_names
from gemfin.operators.names import candidate_names
from gemfin.operators.pivot import category_codes, category_pivot
from gemfin.operators.restatement import (
    APPORTION,
    conservation,
    contributions,
    kept_shares,
    restate,
    sequential_shortfall,
)
from gemfin.operators.rollup import (
    DETAIL_LEVELS,
    GROUPED_LEVELS,
    basis_summary,
    parallel_rollups,
    rollup_per_inhabitant,
)
from gemfin.operators.rollup import peer_group_means as rollup_means
from gemfin.operators.taxonomy import label_groups
from gemfin.operators.restatement import SEQUENTIAL
from gemfin.operators.taxonomy import group_totals_exact
from gemfin.plans import detail as detail_plan
from gemfin.plans import grouped as grouped_plan
from gemfin.plans import peers, release
from gemfin.plans.detail import DETAIL_COLUMNS
from gemfin.session import apply_settings, ensure_checkpoint_dir, work_path
from gemfin.sources import ledger as ledger_source
from gemfin.sources.classes import (
    STATIC_COLUMNS,
    YEARLY_COLUMNS,
    known_populations,
    static_classes,
    write_dimension,
    yearly_classes,
)
from gemfin.sources.rules import ordered_edges
from gemfin.plans.store import CurrentLedgerStore, upsert_in_arrival_order
from gemfin.sources.csv import read_csv_text, write_csv
from gemfin.streaming.ledger_stream import as_glob, maintain_current_ledger
from gemfin.sources.tables import LedgerTables

TASK_KEY = ["Jaar", "Document", "Gemeenten", "TaakveldBalanspost"]


def _tables(spark: SparkSession, folder: str) -> LedgerTables:
    apply_settings(spark)
    return LedgerTables(spark, folder)


def _current(t: LedgerTables, amounts: list[str] | None = None) -> DataFrame:
    return ledger_source.current_extract_rows(t.iv3_lines, t.document_types, amounts)


def _current_with_labels(t: LedgerTables) -> tuple[DataFrame, DataFrame]:
    """The current ledger with its default amount, and its task labels from a scan of two columns."""
    current = ledger_source.current_deliveries(t.iv3_lines, t.document_types)
    rows = ledger_source.current_extract_rows(t.iv3_lines, t.document_types, ["k_2ePlaatsing_2"], current=current)
    return rows, ledger_source.current_file_labels(t.iv3_lines, current)


def _task_measures_exact(t: LedgerTables, amount: str = "k_2ePlaatsing_2") -> DataFrame:
    return task_measures_exact(_current(t, [amount]), amount)


# --- current ledger -----------------------------------------------------------------------


def ingest_ledger_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw lines as the current-ledger table (partitioned by Jaar, Document)."""
    t = _tables(spark, folder)
    out = work_path(spark, "current_ledger")
    return ledger_source.ingest_ledger(t.iv3_lines, t.document_types, out, out + "_quarantine")


def task_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Income, expense and balance per municipality and task for every file."""
    t = _tables(spark, folder)
    return finish_measures(_task_measures_exact(t)).select(*TASK_KEY, "Baten", "Lasten", "Saldo")


def task_group_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Unrestated income, expense and balance per municipality and task group for every file."""
    t = _tables(spark, folder)
    groups = grouped_plan.group_measures_exact(t.iv3_lines, t.document_types, t.task_groups)
    return finish_measures(groups).select("Jaar", "Document", "Gemeenten", "Taakveld", "Baten", "Lasten", "Saldo")


# --- grouped dataset ----------------------------------------------------------------------


def grouped_year_document(spark: SparkSession, folder: str) -> DataFrame:
    """Restated task-group measures per extract, for every extract of the ledger."""
    t = _tables(spark, folder)
    return grouped_plan.grouped_year_document(t.iv3_lines, t.document_types, t.task_groups, t.boundary_changes)


def _grouped(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    t = _tables(spark, folder)
    classes = kwargs.pop("classes", None)
    return grouped_plan.grouped_dataset(
        t.iv3_lines,
        t.document_types,
        t.task_groups,
        t.boundary_changes,
        classes if classes is not None else t.municipality_classes,
        **kwargs,
    )


def grouped_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The grouped comparison dataset, 2017-2024, stored partitioned by Jaar and as CSV."""
    df = _grouped(spark, folder)
    out = work_path(spark, "grouped_dataset")
    grouped_plan.write_grouped_dataset(df, out, out + "_csv")
    return grouped_plan.read_grouped_table(spark, out)


def grouped_dataset_sequential(spark: SparkSession, folder: str) -> DataFrame:
    """The grouped dataset with mergers applied one by one, as first written."""
    return _grouped(spark, folder, mode=SEQUENTIAL)


def grouped_dataset_first_release(spark: SparkSession, folder: str) -> DataFrame:
    """The grouped dataset from first-release amounts."""
    return _grouped(spark, folder, amount="k_1ePlaatsing_1")


def grouped_dataset_no_population(spark: SparkSession, folder: str) -> DataFrame:
    """The grouped dataset from classes without a population column: totals only."""
    t = _tables(spark, folder)
    classes = t.municipality_classes
    return _grouped(spark, folder, classes=classes.drop(*[c for c in classes.columns if c == "Inwoners"]))



# --- detail dataset -----------------------------------------------------------------------


def _snapshots(t: LedgerTables) -> DataFrame:
    return yearly_classes(t.yearly_classes)


def ingest_yearly_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed yearly class snapshots, stored partitioned by Jaar."""
    t = _tables(spark, folder)
    out = work_path(spark, "yearly_classes")
    snapshots = _snapshots(t)
    write_dimension(snapshots, out, ["Jaar"])
    return spark.read.schema(snapshots.schema).parquet(out).select(*YEARLY_COLUMNS)


def ingest_static_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The static classes as a dimension of one row per name, stored as a table."""
    t = _tables(spark, folder)
    out = work_path(spark, "static_classes")
    write_dimension(static_classes(t.municipality_classes), out)
    return spark.read.parquet(out).select(*STATIC_COLUMNS)


def detail_year_document(spark: SparkSession, folder: str) -> DataFrame:
    """Per-label measures for every extract the detail dataset reads."""
    t = _tables(spark, folder)
    return detail_plan.detail_year_document(t.iv3_lines, t.document_types)


def _detail_exact(spark: SparkSession, folder: str, match: str = PREFIX) -> DataFrame:
    t = _tables(spark, folder)
    return detail_plan.detail_rows_exact(t.iv3_lines, t.document_types, _snapshots(t), match)


def detail_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The detail comparison dataset, stored partitioned by Jaar, recent years also as CSV."""
    out = work_path(spark, "detail_dataset")
    detail_plan.write_detail_dataset(_detail_exact(spark, folder), out, out + "_recent_csv")
    return detail_plan.read_detail_table(spark, out)


def detail_dataset_amount_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The detail dataset with first-release amounts for 2026, the year that has no second release yet."""
    t = _tables(spark, folder)
    out = work_path(spark, "detail_dataset_amount_by_year")
    rows = detail_plan.detail_rows_exact(t.iv3_lines, t.document_types, _snapshots(t), amounts={2026: "k_1ePlaatsing_1"})
    detail_plan.write_detail_dataset(rows, out)
    return detail_plan.read_detail_table(spark, out)


def detail_recent_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The recent years of the detail dataset written as CSV and read back."""
    out = work_path(spark, "detail_recent_csv")
    write_csv(detail_plan.recent_rows_as_text(_detail_exact(spark, folder)).select(*DETAIL_COLUMNS), out)
    return detail_plan.read_recent_csv(spark, out)


def detail_exact_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The detail dataset with every label summing only its own tasks."""
    return _detail_exact(spark, folder, EXACT).withColumn("Waarde", F.col("Waarde").cast("double"))


def task_label_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-label measures (a label absorbing longer ones) for every file, no availability limit."""
    t = _tables(spark, folder)
    labels = detail_plan.detail_labels_exact(t.iv3_lines, t.document_types, limit_to_available=False)
    return finish_measures(labels).select("Jaar", "Document", "Gemeenten", "Taakveld", "Baten", "Lasten", "Saldo")


def distinct_task_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The task labels of each extract with how many municipalities and rows use them."""
    t = _tables(spark, folder)
    usage = label_usage(_current(t, ["k_2ePlaatsing_2"]))
    return usage.select(
        "Jaar",
        "Document",
        "TaakveldBalanspost",
        F.col("n_municipalities").cast("bigint"),
        F.col("n_rows").cast("bigint"),
        is_balance_sheet().alias("balance_sheet"),
    )


def label_prefix_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of one extract that are prefixes of other labels there (double counted in detail)."""
    t = _tables(spark, folder)
    ledger = _current(t, ["k_2ePlaatsing_2"]).where(~is_balance_sheet())
    usage = label_usage(ledger).withColumnRenamed("n_municipalities", "n")
    return prefix_overlaps(usage).select(
        "Jaar", "Document", "short_label", "long_label",
        F.col("n_short").cast("bigint"), F.col("n_long").cast("bigint"),
    )


def _snapshot_measures(t: LedgerTables) -> DataFrame:
    snaps = _snapshots(t)
    measures = detail_plan.checked_snapshot_years(_task_measures_exact(t), snaps)
    return attach_snapshot(measures, snaps)


def snapshot_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Per-task measures with the class snapshot of their year; names not in it drop."""
    t = _tables(spark, folder)
    return finish_measures(_snapshot_measures(t)).select(
        *TASK_KEY, "Baten", "Lasten", "Saldo", "Provincie", "Gemeentegrootte", "Stedelijkheid", "Inwonertal"
    )


def four_level_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-task totals for the country, provinces, size classes and urbanisation classes."""
    t = _tables(spark, folder)
    rolled = parallel_rollups(
        _snapshot_measures(t),
        ["Jaar", "Document", "TaakveldBalanspost"],
        DETAIL_LEVELS,
        ["Baten", "Lasten"],
        population="Inwonertal",
    )
    return finish_measures(rolled).select(
        "level", "Gemeenten", "Jaar", "Document", "TaakveldBalanspost", "Baten", "Lasten", "Saldo", "Inwonertal"
    )


def snapshot_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality-files the detail dataset drops because the name is missing from the snapshot."""
    t = _tables(spark, folder)
    measures = detail_plan.detail_measures_exact(t.iv3_lines, t.document_types)
    gaps = snapshot_gaps(measures, _snapshots(t))
    return gaps.groupBy("Jaar", "Document", "Gemeenten").agg(
        F.count_distinct("TaakveldBalanspost").cast("bigint").alias("n_tasks"),
        F.sum("Lasten").cast("double").alias("lasten"),
    )


# --- restatement --------------------------------------------------------------------------

RESTATED_COLUMNS = [*TASK_KEY, "Baten", "Lasten", "Saldo"]


def _restated_tasks(t: LedgerTables, mode: str) -> DataFrame:
    measures = _task_measures_exact(t)
    return restate(measures, t.boundary_changes, ["Jaar", "Document", "TaakveldBalanspost"], ["Baten", "Lasten"], mode)


def validate_boundary_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The crosswalk's edges in application order; fails on a crosswalk restatement cannot apply."""
    t = _tables(spark, folder)
    return ordered_edges(t.boundary_changes)


def restatement_apportion(spark: SparkSession, folder: str) -> DataFrame:
    """Per-task measures restated onto later boundaries, weighted amounts moving to targets."""
    t = _tables(spark, folder)
    return finish_measures(_restated_tasks(t, APPORTION)).select(*RESTATED_COLUMNS)


def restatement_sequential(spark: SparkSession, folder: str) -> DataFrame:
    """Per-task measures restated with rules applied one by one, losses included."""
    t = _tables(spark, folder)
    return finish_measures(_restated_tasks(t, SEQUENTIAL)).select(*RESTATED_COLUMNS)


def restatement_conservation(spark: SparkSession, folder: str) -> DataFrame:
    """Income and expense per file and task before restatement and under both modes."""
    t = _tables(spark, folder)
    years = ledger_source.extract_files(t.iv3_lines, t.document_types).where("Jaar is not null").select("Jaar").distinct()
    return conservation(
        _task_measures_exact(t), kept_shares(years, t.boundary_changes), ["Jaar", "Document", "TaakveldBalanspost"], ["Baten", "Lasten"]
    )


def restatement_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """What each merged or split municipality moves to each target per file and task."""
    t = _tables(spark, folder)
    moved = contributions(_task_measures_exact(t), t.boundary_changes, ["Baten", "Lasten"])
    return moved.select(
        "Jaar",
        "Document",
        "TaakveldBalanspost",
        F.col("_rule_no").alias("rule_no"),
        F.col("_edge_no").alias("edge_no"),
        F.col("_source").alias("source"),
        F.col("_target").alias("target"),
        F.col("_weight").alias("weight"),
        F.col("_moved_Baten").cast("double").alias("baten"),
        F.col("_moved_Lasten").cast("double").alias("lasten"),
    )


def sequential_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts the one-by-one restatement drops compared with the intended one."""
    t = _tables(spark, folder)
    current = ledger_source.current_deliveries(t.iv3_lines, t.document_types)
    measures = task_measures_exact(ledger_source.current_extract_rows(t.iv3_lines, t.document_types, ["k_2ePlaatsing_2"], current=current))
    # The weights depend on name and year alone, so they come from the deliveries and not from the amounts.
    weights = sequential_shortfall(current.select("Jaar", "Gemeenten").distinct(), t.boundary_changes, ["Jaar"])
    lost = (F.col("active_weight") - F.col("effective_weight")).cast("decimal(9,4)")  # narrow, so that products keep seven decimals
    return (
        measures.join(weights, ["Jaar", "Gemeenten"])
        .where(F.col("active_weight") > F.col("effective_weight"))
        .select(
            *TASK_KEY,
            "active_weight",
            "effective_weight",
            (lost * F.col("Baten").cast("decimal(28,3)")).cast("double").alias("lost_baten"),
            (lost * F.col("Lasten").cast("decimal(28,3)")).cast("double").alias("lost_lasten"),
        )
    )


def split_weight_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sources split over several targets or moved with weights below one."""
    t = _tables(spark, folder)
    return quality.split_weight_totals(t.boundary_changes)


# --- grouped analyses ---------------------------------------------------------------------


def _entities(t: LedgerTables, **kwargs) -> DataFrame:
    return grouped_plan.enriched_entities(
        t.iv3_lines, t.document_types, t.task_groups, t.boundary_changes, t.municipality_classes, **kwargs
    )


def static_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Restated task-group rows with static classes and population; unmatched names kept."""
    t = _tables(spark, folder)
    return grouped_plan.static_enrichment_rows(_entities(t))


def population_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Restated task-group rows with the known population of their name."""
    t = _tables(spark, folder)
    rows = grouped_plan.grouped_rows_for_years(t.iv3_lines, t.document_types, t.task_groups, t.boundary_changes)
    return attach_population(rows, known_populations(t.municipality_classes))


def per_capita_values(spark: SparkSession, folder: str) -> DataFrame:
    """Restated municipality rows as totals and, where population is known, per inhabitant."""
    t = _tables(spark, folder)
    return _per_capita_rows(t).select(
        "Gemeenten", "Jaar", "Stand", "Taakveld", "Document", "Categorie", "Waarde"
    )


def _per_capita_rows(t: LedgerTables) -> DataFrame:
    rows = grouped_plan.static_enrichment_rows(_entities(t))
    return with_bases(rows, "Waarde", "Inwoners")


def _rollup_rows(t: LedgerTables) -> DataFrame:
    rolled = grouped_plan.grouped_rollups_exact(_entities(t))
    return unpivot_measures(
        with_balance(rolled), ["level", "Gemeenten", "Jaar", "Document", "Taakveld", "Inwoners"]
    ).withColumn("Jaar", F.col("Jaar").cast("string"))


def national_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Restated task-group measures summed over all municipalities."""
    t = _tables(spark, folder)
    return _rollup_rows(t).where(F.col("level") == "country").select(
        "Jaar", "Document", "Taakveld", "Categorie", F.col("Waarde").cast("double").alias("Waarde"), "Inwoners"
    )


def peer_group_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Restated task-group measures summed per province and per size class."""
    t = _tables(spark, folder)
    return _rollup_rows(t).where(F.col("level") != "country").select(
        "level",
        F.col("Gemeenten").alias("peer"),
        "Jaar",
        "Document",
        "Taakveld",
        "Categorie",
        F.col("Waarde").cast("double").alias("Waarde"),
        "Inwoners",
    )


def per_capita_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Per-inhabitant values of the country, provinces and size classes as ratios of sums."""
    t = _tables(spark, folder)
    return _rollup_rows(t).select(
        "level",
        "Gemeenten",
        "Jaar",
        "Document",
        "Taakveld",
        "Categorie",
        rollup_per_inhabitant("Waarde", "Inwoners").alias("Waarde"),
    )


def peer_group_means(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted peer-group means of per-inhabitant rows, the fallback without population."""
    t = _tables(spark, folder)
    rows = _per_capita_rows(t).select(
        "Gemeenten", "Jaar", "Stand", "Taakveld", "Document", "Categorie", "Waarde", "Provincie", "Grootteklasse"
    )
    levels = {k: v for k, v in GROUPED_LEVELS.items() if v}
    means = rollup_means(rows, ["Jaar", "Stand", "Document", "Taakveld", "Categorie"], levels)
    return means.select("level", "peer", "Jaar", "Stand", "Document", "Taakveld", "Categorie", "Waarde")


def basis_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the per-capita rows hold only totals or also per-inhabitant values."""
    t = _tables(spark, folder)
    return basis_summary(_per_capita_rows(t))


def unmatched_class_names(spark: SparkSession, folder: str) -> DataFrame:
    """Restated names without a static class row, with a likely intended spelling."""
    t = _tables(spark, folder)
    rows = grouped_plan.static_enrichment_rows(_entities(t)).where(F.col("Grootteklasse").isNull())
    per_name = rows.groupBy("Gemeenten").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.min(F.col("Jaar").cast("int")).alias("first_year"),
        F.max(F.col("Jaar").cast("int")).alias("last_year"),
    )
    candidates = candidate_names(per_name, t.municipality_classes.select("Gemeenten"))
    return per_name.join(candidates, "Gemeenten", "left").select(
        "Gemeenten", "n_rows", "first_year", "last_year", "candidate"
    )


def budget_vs_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Grouped budget figures beside annual-account figures, with difference and ratio."""
    rows = _grouped(spark, folder)
    return compare.budget_vs_accounts(rows, ["level", "Gemeenten", "Jaar", "Stand", "Taakveld", "Categorie"])


def budget_vs_accounts_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Detailed budget figures per task label beside annual-account figures."""
    t = _tables(spark, folder)
    levels = detail_plan.detail_levels_exact(detail_plan.detail_labels_exact(t.iv3_lines, t.document_types), _snapshots(t))
    rows = as_doubles(levels).withColumn("Jaar", F.col("Jaar").cast("bigint"))
    return compare.measures_budget_vs_accounts(rows, ["level", "Gemeenten", "Jaar", "Taakveld"], MEASURES)


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Every grouped figure with the previous year's value on the same boundaries."""
    rows = _grouped(spark, folder)
    return compare.year_over_year(rows, ["level", "Gemeenten", "Stand", "Taakveld", "Document", "Categorie"])


def peer_deviation_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Each municipality's per-inhabitant figures against its province and size class."""
    t = _tables(spark, folder)
    rows = _grouped(spark, folder).where(F.col("Stand") == PER_INHABITANT)
    key = ["Jaar", "Document", "Taakveld", "Categorie"]
    own = rows.where(F.col("level") == grouped_plan.ENTITY).join(
        static_classes(t.municipality_classes).select("Gemeenten", "Provincie", "Grootteklasse"), "Gemeenten", "left"
    )
    province = rows.where(F.col("level") == "province").select(
        *key, F.col("Gemeenten").alias("Provincie"), F.col("Waarde").alias("province_value")
    )
    size = rows.where(F.col("level") == "size_class").select(
        *key, F.col("Gemeenten").alias("Grootteklasse"), F.col("Waarde").alias("size_value")
    )
    joined = own.join(province, [*key, "Provincie"], "left").join(size, [*key, "Grootteklasse"], "left")
    return joined.select(
        "Gemeenten", "Jaar", "Taakveld", "Document", "Categorie", "Waarde", "Provincie", "Grootteklasse",
        "province_value", "size_value",
        (F.col("Waarde") - F.col("province_value")).alias("province_gap"),
        (F.col("Waarde") - F.col("size_value")).alias("size_gap"),
    )


def group_share_of_expense(spark: SparkSession, folder: str) -> DataFrame:
    """Each task group's share of total expense per entity, year and document."""
    rows = _grouped(spark, folder).where(
        (F.col("Stand") == TOTAL) & (F.col("Categorie") == "Lasten")
    )
    shared = compare.share_of_total(rows, ["level", "Gemeenten", "Jaar", "Document"], total="total_lasten")
    return shared.select("level", "Gemeenten", "Jaar", "Document", "Taakveld", "Waarde", "total_lasten", "share")


def category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Nationwide task-group amounts per economic category, with shares of the group's expense."""
    t = _tables(spark, folder)
    rows, labels = _current_with_labels(t)
    ledger = rows.where(~is_balance_sheet())
    mapping = bounded_broadcast(label_groups(labels, t.task_groups))
    per_cat = (
        ledger.join(mapping, "TaakveldBalanspost")
        .groupBy("Jaar", "Document", F.col("group_name").alias("Taakveld"), "Categorie")
        .agg(
            exact_sum("k_2ePlaatsing_2").alias("_amount"),
            F.count_distinct("Gemeenten").cast("bigint").alias("n_municipalities"),
        )
    )
    expense = F.col("Categorie").startswith("L")
    group_lasten = F.sum(F.when(expense, F.col("_amount"))).over(
        Window.partitionBy("Jaar", "Document", "Taakveld")
    )
    return per_cat.select(
        "Jaar",
        "Document",
        "Taakveld",
        "Categorie",
        F.col("_amount").cast("double").alias("amount"),
        "n_municipalities",
        F.when(expense, safe_ratio(F.col("_amount"), group_lasten)).alias("share_of_lasten"),
    )


def gross_up_multiplier(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and municipality, the gross-up factor with names matched by prefix."""
    t = _tables(spark, folder)
    return gross_up_multipliers(_current(t, ["k_2ePlaatsing_2"]), match="prefix")


def gross_up_multiplier_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and municipality, the gross-up factor counting only rows of exactly that name."""
    t = _tables(spark, folder)
    return gross_up_multipliers(_current(t, ["k_2ePlaatsing_2"]), match="exact")


def unmapped_task_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Non-balance-sheet tasks in no task group, which drop out of the grouped dataset."""
    t = _tables(spark, folder)
    rows, labels = _current_with_labels(t)
    measures = task_measures_exact(rows)
    mapped = bounded_broadcast(label_groups(labels, t.task_groups).select("TaakveldBalanspost").distinct())
    unmapped = measures.join(mapped, "TaakveldBalanspost", "left_anti")
    return unmapped.groupBy("TaakveldBalanspost").agg(
        F.count_distinct("Jaar", "Document").cast("bigint").alias("n_files"),
        F.count_distinct("Gemeenten").cast("bigint").alias("n_municipalities"),
        F.sum("Baten").cast("double").alias("baten"),
        F.sum("Lasten").cast("double").alias("lasten"),
    )


# --- ledger checks ------------------------------------------------------------------------


def ledger_file_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each extract of the current ledger summarised for reconciliation."""
    t = _tables(spark, folder)
    return quality.ledger_file_totals(_current(t, ["k_2ePlaatsing_2"]))


def release_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Where first- and second-release amounts differ, per municipality and file."""
    t = _tables(spark, folder)
    return quality.release_differences(_current(t))


def delivery_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that landed with repeated rows or conflicting keys."""
    t = _tables(spark, folder)
    return quality.delivery_duplicates(t.iv3_lines)


def delivery_history(spark: SparkSession, folder: str) -> DataFrame:
    """The deliveries of each municipality-file and which one is current."""
    t = _tables(spark, folder)
    return quality.delivery_history(t.iv3_lines)


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Line-by-line changes of each redelivery against the delivery it replaced."""
    t = _tables(spark, folder)
    return quality.redelivery_changes(t.iv3_lines)


def class_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Names occurring more than once in the static classes or in one yearly snapshot."""
    t = _tables(spark, folder)
    return quality.class_duplicates(t.municipality_classes, t.yearly_classes)


def population_parse_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows whose population text is missing or not plain digits."""
    t = _tables(spark, folder)
    return quality.population_parse_issues(t.yearly_classes)


def extract_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which municipality-files are present in the current ledger, against the snapshots."""
    t = _tables(spark, folder)
    return coverage.extract_coverage(_current(t, ["k_2ePlaatsing_2"]), _snapshots(t), t.document_types)


# --- exports, pivots and maintained tables -------------------------------------------------


def grouped_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The grouped dataset written as CSV with a header and read back as text, Waarde as double."""
    out = work_path(spark, "grouped_csv")
    write_csv(_grouped(spark, folder).select(*grouped_plan.GROUPED_COLUMNS), out)
    text = read_csv_text(spark, out, grouped_plan.GROUPED_COLUMNS)
    return text.withColumn("Waarde", F.col("Waarde").cast("double"))


def wide_category_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The current ledger with one row per municipality and task and one column per category code."""
    t = _tables(spark, folder)
    current = ledger_source.current_deliveries(t.iv3_lines, t.document_types)
    rows = ledger_source.current_extract_rows(t.iv3_lines, t.document_types, ["k_2ePlaatsing_2"], current=current)
    used = t.iv3_lines.select("delivery_id", "Categorie").distinct().join(current.select("delivery_id"), "delivery_id", "left_semi")
    return category_pivot(rows, codes=category_codes(used))


def upsert_ledger_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The current-ledger table built by merging the landed lines in arrival-year batches."""
    t = _tables(spark, folder)
    store = CurrentLedgerStore(spark, work_path(spark, "upserted_ledger"), t.document_types)
    return upsert_in_arrival_order(store, t.iv3_lines)


def stream_ledger_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The current-ledger table maintained by a stream over the landed lines, once caught up."""
    t = _tables(spark, folder)
    out = work_path(spark, "streamed_ledger")
    store = maintain_current_ledger(
        spark, as_glob(t.path("iv3_lines")), t.document_types, out, out + "_checkpoint"
    )
    return store.read()


def stream_group_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Unrestated task-group totals maintained by a stream over the landed lines, once caught up."""
    t = _tables(spark, folder)
    out = work_path(spark, "streamed_totals")
    store = maintain_current_ledger(
        spark, as_glob(t.path("iv3_lines")), t.document_types, out, out + "_checkpoint", task_groups=t.task_groups
    )
    return store.read("totals")


def comparison_release(spark: SparkSession, folder: str) -> DataFrame:
    """Both comparison datasets published as one release; returns its manifest."""
    t = _tables(spark, folder)
    tables = release.publish_release(
        spark, t.iv3_lines, t.document_types, t.task_groups, t.boundary_changes, t.municipality_classes, _snapshots(t), work_path(spark, "release")
    )
    return release.release_manifest(tables)


def publication_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of the grouped dataset that changed over the last year of deliveries, as a change note."""
    t = _tables(spark, folder)
    ensure_checkpoint_dir(spark)
    return release.publication_changes(
        release.received_before(t.iv3_lines), t.iv3_lines, t.document_types, t.task_groups, t.boundary_changes, t.municipality_classes
    )


def per_capita_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities ranked within their province by per-inhabitant value, per year, file, group and measure."""
    t = _tables(spark, folder)
    rows = (
        _grouped(spark, folder)
        .where((F.col("level") == grouped_plan.ENTITY) & (F.col("Stand") == PER_INHABITANT))
        .where(F.col("Waarde").isNotNull())
        .join(static_classes(t.municipality_classes).select("Gemeenten", "Provincie"), "Gemeenten")
        .where(F.col("Provincie").isNotNull())
    )
    ranked = compare.rank_within(rows, ["Provincie", "Jaar", "Document", "Taakveld", "Categorie"])
    return ranked.select(
        "Provincie", "Gemeenten", "Jaar", "Document", "Taakveld", "Categorie", "Waarde", "rank", "n_members"
    )


def multi_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per grouped total series, its first and last values over 2017-2024 and the yearly growth rate."""
    rows = _grouped(spark, folder).where(F.col("Stand") == TOTAL)
    series = ["level", "Gemeenten", "Taakveld", "Document", "Categorie"]
    return compare.series_change(rows, series).select(
        *series, "first_year", "last_year", "first_value", "last_value", "change", "yearly_growth"
    )


def boundary_change_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """For merged, split and new municipalities: the years they report against their rule years."""
    t = _tables(spark, folder)
    current = ledger_source.current_deliveries(t.iv3_lines, t.document_types)
    return coverage.boundary_change_timeline(current, t.boundary_changes)


def restated_population(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly snapshot populations restated onto later boundaries, for per-inhabitant series."""
    t = _tables(spark, folder)
    known = _snapshots(t).where(F.col("Inwonertal").isNotNull()).select("Jaar", "Gemeenten", "Inwonertal")
    restated = restate(known, t.boundary_changes, ["Jaar"], ["Inwonertal"], APPORTION)
    return restated.select("Jaar", "Gemeenten", F.col("Inwonertal").cast("double").alias("Inwonertal"))


# --- estimates and peers --------------------------------------------------------------------


def grossed_up_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Country and peer-group totals per file, completed for municipalities that have not delivered it."""
    t = _tables(spark, folder)
    current = ledger_source.current_deliveries(t.iv3_lines, t.document_types)
    ledger = ledger_source.current_extract_rows(t.iv3_lines, t.document_types, ["k_2ePlaatsing_2"], current=current)
    labels = ledger_source.current_file_labels(t.iv3_lines, current)
    groups = group_totals_exact(task_measures_exact(ledger), t.task_groups, labels=labels)
    return estimates.grossed_up_totals(groups, current, _snapshots(t))


def accounts_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Annual accounts not delivered yet, forecast from the budget and the outcomes of other years."""
    t = _tables(spark, folder)
    return estimates.accounts_forecast(
        grouped_plan.restated_groups_exact(t.iv3_lines, t.document_types, t.task_groups, t.boundary_changes)
    )


def ledger_as_received(spark: SparkSession, folder: str) -> DataFrame:
    """How complete each file was at the end of every month in which deliveries came in."""
    t = _tables(spark, folder)
    return estimates.ledger_as_received(t.iv3_lines, t.document_types)


def category_mix_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Per-inhabitant amounts by task group and economic category, for the country and its peer groups."""
    t = _tables(spark, folder)
    current = ledger_source.current_deliveries(t.iv3_lines, t.document_types)
    ledger = ledger_source.current_extract_rows(t.iv3_lines, t.document_types, ["k_2ePlaatsing_2"], current=current)
    mapping = label_groups(ledger_source.current_file_labels(t.iv3_lines, current), t.task_groups)
    return peers.category_mix_per_capita(ledger, bounded_broadcast(mapping), _snapshots(t))


def similar_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """For each municipality the ten of its size class that divide their spending most alike."""
    t = _tables(spark, folder)
    restated = grouped_plan.restated_groups_exact(
        t.iv3_lines, t.document_types, t.task_groups, t.boundary_changes, years=grouped_plan.GROUPED_YEARS
    )
    groups = sorted(r[0] for r in t.task_groups.select("group_name").distinct().collect())
    accounts = restated.where(F.col("Document") == estimates.ACCOUNTS)
    return peers.similar_municipalities(accounts, static_classes(t.municipality_classes), groups)


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How well the accounts forecast would have predicted delivered accounts, against taking the budget."""
    t = _tables(spark, folder)
    return estimates.forecast_accuracy(
        grouped_plan.restated_groups_exact(t.iv3_lines, t.document_types, t.task_groups, t.boundary_changes)
    )


# --- position, norms and mergers ------------------------------------------------------------


def financial_position(spark: SparkSession, folder: str) -> DataFrame:
    """Assets, equity, debt, solvency and debt against income of each municipality's annual accounts."""
    t = _tables(spark, folder)
    accounts = ledger_source.current_deliveries(t.iv3_lines, t.document_types).where(F.col("Document") == estimates.ACCOUNTS)
    rows = ledger_source.current_extract_rows(t.iv3_lines, t.document_types, ["k_2ePlaatsing_2"], current=accounts)
    return position.financial_position(rows)


def expected_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Spending per inhabitant beside what a municipality's population and urbanisation lead one to expect."""
    t = _tables(spark, folder)
    return norms.expected_spending(grouped_plan.group_measures_exact(t.iv3_lines, t.document_types, t.task_groups), _snapshots(t))


def suspect_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Figures far outside those of similar municipalities and of other years, to check before publication."""
    t = _tables(spark, folder)
    return norms.suspect_figures(grouped_plan.group_measures_exact(t.iv3_lines, t.document_types, t.task_groups), _snapshots(t))


def merger_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How spending developed after each merger, against municipalities of the same size that never merged."""
    t = _tables(spark, folder)
    is_accounts = F.col("Document") == estimates.ACCOUNTS
    restated = grouped_plan.restated_groups_exact(
        t.iv3_lines, t.document_types, t.task_groups, t.boundary_changes, years=grouped_plan.GROUPED_YEARS
    )
    expense = restated.where(is_accounts).select("Gemeenten", "Jaar", "Taakveld", "Lasten")
    ensure_checkpoint_dir(spark)
    delivered = ledger_source.current_deliveries(t.iv3_lines, t.document_types).where(is_accounts).select("Gemeenten", "Jaar").distinct()
    # The comparison reads the restated rows four times; they are few and worked out once.
    return mergers.merger_effects(expense.checkpoint(), delivered, t.boundary_changes, static_classes(t.municipality_classes))


def municipality_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a municipality's name in the ledger, classes and crosswalk, under one name."""
    t = _tables(spark, folder)
    return spelled_names.municipality_names(t.iv3_lines, t.yearly_classes, t.municipality_classes, t.boundary_changes)
