"""Restate amounts onto later municipal boundaries.

For a fact of year ``Y`` the *active* edges are those with ``Y <= last_year``.

``apportion`` (the intended semantics): a name that is the source of at least
one active edge gives ``weight * amount`` to the target of each of its active
edges and keeps nothing itself unless it is its own target; any other name
keeps its amounts. Covers mergers, absorptions and splits alike.

``sequential`` (the semantics of applying rules one by one and deleting each
source after use): only *effective* edges move amounts (see
``sources.rules.sequential_edges``); names that are the source of no active
edge keep their amounts; everything else is lost.

Both are one left join of the facts to the crosswalk on the name plus a year
bound, then one hash aggregation on the restated name. The crosswalk is tiny
next to the facts; adaptive execution broadcasts it after measuring it, and a
sort-merge join with skew splitting takes over otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gemfin.sources.rules import sequential_edges, validated_edges

APPORTION = "apportion"
SEQUENTIAL = "sequential"
MODES = (APPORTION, SEQUENTIAL)

# Amounts are summed with scale 3; casting to this type before weighting keeps
# weight * amount exact (scale 3 + 4) and leaves room for the sum.
_AMOUNT_TYPE = "decimal(30,3)"


def prepared_edges(boundary_changes: DataFrame, validate: bool = True) -> DataFrame:
    """Validated edges with the columns both restatement modes need."""
    edges = validated_edges(boundary_changes, validate)
    return sequential_edges(edges).select(
        F.col("source").alias("_source"),
        F.col("target").alias("_target"),
        F.col("last_year").alias("_last_year"),
        F.col("weight").alias("_weight"),
        F.col("rule_no").alias("_rule_no"),
        F.col("edge_no").alias("_edge_no"),
        (~F.col("killed")).alias("_usable"),
        F.col("after_year").alias("_after_year"),
    )


def with_active_edges(
    facts: DataFrame, edges: DataFrame, entity: str = "Gemeenten", year: str = "Jaar", how: str = "left"
) -> DataFrame:
    """Join each fact to every active edge of its name; ``_effective`` marks sequential use."""
    joined = facts.join(
        edges,
        (F.col(entity) == F.col("_source")) & (F.col(year) <= F.col("_last_year")),
        how,
    )
    effective = F.col("_usable") & (
        F.col("_after_year").isNull() | (F.col(year) > F.col("_after_year"))
    )
    return joined.withColumn("_effective", F.coalesce(effective, F.lit(False)))


def restate(
    facts: DataFrame,
    boundary_changes: DataFrame,
    keys: list[str],
    measures: list[str],
    mode: str = APPORTION,
    entity: str = "Gemeenten",
    year: str = "Jaar",
    validate: bool = True,
) -> DataFrame:
    """Restate exact ``measures`` of ``facts`` (unique per ``keys`` + entity) onto later boundaries.

    ``keys`` are the grouping columns besides the entity; they must include ``year``.
    Returns one row per key and restated entity that received at least one contribution.
    """
    if mode not in MODES:
        raise ValueError(f"unknown restatement mode {mode!r}; use one of {MODES}")
    edges = prepared_edges(boundary_changes, validate)
    joined = with_active_edges(facts, edges, entity, year)
    if mode == SEQUENTIAL:
        joined = joined.where(F.col("_source").isNull() | F.col("_effective"))
    weight = F.coalesce(F.col("_weight"), F.lit(1).cast("decimal(5,4)"))
    return joined.groupBy(*keys, F.coalesce(F.col("_target"), F.col(entity)).alias(entity)).agg(
        *[F.sum(F.col(m).cast(_AMOUNT_TYPE) * weight).alias(m) for m in measures]
    )


def kept_shares(years: DataFrame, boundary_changes: DataFrame) -> DataFrame:
    """What each source keeps of its amounts in each of ``years`` (Jaar), over all targets, under either mode.

    Columns: Jaar, Gemeenten, ``apportion`` and ``sequential``. Names without a row keep everything.
    One row per name and year means that facts can carry both modes through a single join.
    """
    share = "decimal(7,4)"
    active = with_active_edges(years.join(prepared_edges(boundary_changes).select("_source").distinct().toDF("Gemeenten")), prepared_edges(boundary_changes), how="inner")
    return active.groupBy("Jaar", "Gemeenten").agg(
        F.sum("_weight").cast(share).alias(APPORTION),
        F.sum(F.when(F.col("_effective"), F.col("_weight")).otherwise(F.lit(0).cast("decimal(5,4)"))).cast(share).alias(SEQUENTIAL),
    )


def conservation(measures: DataFrame, shares: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Exact sums per ``keys`` before restatement and under both modes, from one pass over ``measures``."""
    joined = measures.join(shares, ["Jaar", "Gemeenten"], "left")
    out = []
    for measure in sums:
        amount = F.col(measure).cast(_AMOUNT_TYPE)
        kept = [(mode, amount * F.coalesce(F.col(mode), F.lit(1).cast("decimal(7,4)"))) for mode in MODES]
        out += [F.sum(column).cast("double").alias(f"{measure.lower()}_{name}") for name, column in [("before", amount), *kept]]
    return joined.groupBy(*keys).agg(*out)


def contributions(
    facts: DataFrame,
    boundary_changes: DataFrame,
    measures: list[str],
    entity: str = "Gemeenten",
    year: str = "Jaar",
) -> DataFrame:
    """One row per fact and active edge of its name, with the weighted amounts it moves."""
    edges = prepared_edges(boundary_changes)
    joined = with_active_edges(facts, edges, entity, year, how="inner")
    return joined.select(
        "*",
        *[(F.col(m).cast(_AMOUNT_TYPE) * F.col("_weight")).alias(f"_moved_{m}") for m in measures],
    )


def sequential_shortfall(
    facts: DataFrame,
    boundary_changes: DataFrame,
    keys: list[str],
    entity: str = "Gemeenten",
    year: str = "Jaar",
) -> DataFrame:
    """Per fact: the summed weights of its active edges and of its effective (sequential) edges.

    Facts whose name is the source of no active edge get no row.
    """
    edges = prepared_edges(boundary_changes)
    joined = with_active_edges(facts, edges, entity, year, how="inner")
    zero = F.lit(0).cast("decimal(5,4)")
    return joined.groupBy(*keys, entity).agg(
        F.sum("_weight").cast("decimal(15,4)").alias("active_weight"),
        F.coalesce(F.sum(F.when(F.col("_effective"), F.col("_weight"))), zero)
        .cast("decimal(15,4)")
        .alias("effective_weight"),
    )


def restated_cte(name: str, facts: str, key: str, mode: str = APPORTION) -> str:
    """Reference SQL (DuckDB) CTE ``name`` restating exact Baten/Lasten of CTE ``facts``.

    ``key`` is the fact's grouping column besides year, document and name. In sequential
    mode each fact keeps only its first active edge, and only if the target has no
    self-edge at or after that edge.
    """
    if mode == APPORTION:
        return f"""
{name} AS (
  SELECT f.Jaar, f.Document, f.{key}, COALESCE(e.target, f.Gemeenten) AS Gemeenten,
         SUM(CAST(f.Baten AS DECIMAL(30,3)) * COALESCE(e.weight, 1)) AS Baten,
         SUM(CAST(f.Lasten AS DECIMAL(30,3)) * COALESCE(e.weight, 1)) AS Lasten
  FROM {facts} f
  LEFT JOIN (SELECT DISTINCT * FROM boundary_changes) e
    ON e.source = f.Gemeenten AND f.Jaar <= e.last_year
  GROUP BY ALL
)
"""
    return f"""
{name}_joined AS (
  SELECT f.*, e.target, e.weight, e.rule_no, e.edge_no,
         row_number() OVER (PARTITION BY f.Jaar, f.Document, f.{key}, f.Gemeenten
                            ORDER BY e.rule_no, e.edge_no) AS edge_rank,
         EXISTS (SELECT 1 FROM boundary_changes s
                 WHERE s.source = s.target AND s.target = e.target
                   AND (s.rule_no > e.rule_no OR (s.rule_no = e.rule_no AND s.edge_no >= e.edge_no))
                ) AS target_deleted
  FROM {facts} f
  LEFT JOIN (SELECT DISTINCT * FROM boundary_changes) e
    ON e.source = f.Gemeenten AND f.Jaar <= e.last_year
),
{name} AS (
  SELECT Jaar, Document, {key}, COALESCE(target, Gemeenten) AS Gemeenten,
         SUM(CAST(Baten AS DECIMAL(30,3)) * COALESCE(weight, 1)) AS Baten,
         SUM(CAST(Lasten AS DECIMAL(30,3)) * COALESCE(weight, 1)) AS Lasten
  FROM {name}_joined
  WHERE target IS NULL OR (edge_rank = 1 AND NOT target_deleted)
  GROUP BY ALL
)
"""


def _restatement_sql() -> dict[str, str]:
    from gemfin.operators.measures import TASK_MEASURES_CTE
    from gemfin.sql_parts import with_ctes
    from gemfin.sources.ledger import CURRENT_LEDGER_CTE

    base = [CURRENT_LEDGER_CTE, TASK_MEASURES_CTE]
    out = {}
    for mode in MODES:
        out[mode] = with_ctes(*base, restated_cte("restated", "task_measures", "TaakveldBalanspost", mode)) + """
SELECT Jaar, Document, Gemeenten, TaakveldBalanspost, CAST(Baten AS DOUBLE) AS Baten,
       CAST(Lasten AS DOUBLE) AS Lasten, CAST(Baten - Lasten AS DOUBLE) AS Saldo FROM restated"""
    out["conservation"] = with_ctes(
        *base,
        restated_cte("apportioned", "task_measures", "TaakveldBalanspost", APPORTION),
        restated_cte("sequenced", "task_measures", "TaakveldBalanspost", SEQUENTIAL),
    ) + """
SELECT b.Jaar, b.Document, b.TaakveldBalanspost,
       CAST(b.baten AS DOUBLE) AS baten_before, CAST(COALESCE(a.baten, 0) AS DOUBLE) AS baten_apportion,
       CAST(COALESCE(s.baten, 0) AS DOUBLE) AS baten_sequential,
       CAST(b.lasten AS DOUBLE) AS lasten_before, CAST(COALESCE(a.lasten, 0) AS DOUBLE) AS lasten_apportion,
       CAST(COALESCE(s.lasten, 0) AS DOUBLE) AS lasten_sequential
FROM (SELECT Jaar, Document, TaakveldBalanspost, SUM(Baten) baten, SUM(Lasten) lasten
      FROM task_measures GROUP BY ALL) b
LEFT JOIN (SELECT Jaar, Document, TaakveldBalanspost, SUM(Baten) baten, SUM(Lasten) lasten
           FROM apportioned GROUP BY ALL) a USING (Jaar, Document, TaakveldBalanspost)
LEFT JOIN (SELECT Jaar, Document, TaakveldBalanspost, SUM(Baten) baten, SUM(Lasten) lasten
           FROM sequenced GROUP BY ALL) s USING (Jaar, Document, TaakveldBalanspost)"""
    out["contributions"] = with_ctes(*base) + """
SELECT m.Jaar, m.Document, m.TaakveldBalanspost, e.rule_no, e.edge_no, e.source, e.target, e.weight,
       CAST(CAST(m.Baten AS DECIMAL(30,3)) * e.weight AS DOUBLE) AS baten,
       CAST(CAST(m.Lasten AS DECIMAL(30,3)) * e.weight AS DOUBLE) AS lasten
FROM task_measures m JOIN boundary_changes e ON e.source = m.Gemeenten AND m.Jaar <= e.last_year"""
    out["losses"] = with_ctes(
        *base,
        """
active AS (
  SELECT m.Jaar, m.Document, m.Gemeenten, m.TaakveldBalanspost, m.Baten, m.Lasten, e.weight,
         row_number() OVER (PARTITION BY m.Jaar, m.Document, m.Gemeenten, m.TaakveldBalanspost
                            ORDER BY e.rule_no, e.edge_no) AS edge_rank,
         EXISTS (SELECT 1 FROM boundary_changes s
                 WHERE s.source = s.target AND s.target = e.target
                   AND (s.rule_no > e.rule_no OR (s.rule_no = e.rule_no AND s.edge_no >= e.edge_no))
                ) AS target_deleted
  FROM task_measures m JOIN boundary_changes e ON e.source = m.Gemeenten AND m.Jaar <= e.last_year
)""",
    ) + """
SELECT Jaar, Document, Gemeenten, TaakveldBalanspost, active_weight, effective_weight,
       CAST((active_weight - effective_weight) * Baten AS DOUBLE) AS lost_baten,
       CAST((active_weight - effective_weight) * Lasten AS DOUBLE) AS lost_lasten
FROM (
  SELECT Jaar, Document, Gemeenten, TaakveldBalanspost, Baten, Lasten,
         CAST(SUM(weight) AS DECIMAL(15,4)) AS active_weight,
         CAST(COALESCE(SUM(CASE WHEN edge_rank = 1 AND NOT target_deleted THEN weight END), 0)
              AS DECIMAL(15,4)) AS effective_weight
  FROM active GROUP BY Jaar, Document, Gemeenten, TaakveldBalanspost, Baten, Lasten
) WHERE active_weight > effective_weight"""
    return out


_SQL = _restatement_sql()
# Reference SQL (DuckDB) for the restatement jobs over the landed tables.
RESTATEMENT_APPORTION_SQL = _SQL[APPORTION]
RESTATEMENT_SEQUENTIAL_SQL = _SQL[SEQUENTIAL]
RESTATEMENT_CONSERVATION_SQL = _SQL["conservation"]
RESTATEMENT_CONTRIBUTIONS_SQL = _SQL["contributions"]
SEQUENTIAL_LOSSES_SQL = _SQL["losses"]


# Reference SQL (DuckDB): yearly snapshot populations restated onto later boundaries.
RESTATED_POPULATION_SQL = """
WITH snap AS (
  SELECT DISTINCT CAST(substr(source_file, 1, 4) AS INTEGER) AS Jaar, Gemeenten,
         CASE WHEN regexp_full_match(Inwonertal, '[0-9]+(,[0-9]+)?')
              THEN CAST(CAST(replace(Inwonertal, ',', '.') AS DECIMAL(38,6)) AS BIGINT) END AS Inwonertal
  FROM yearly_classes
)
SELECT f.Jaar, COALESCE(e.target, f.Gemeenten) AS Gemeenten,
       CAST(SUM(CAST(f.Inwonertal AS DECIMAL(30,3)) * COALESCE(e.weight, 1)) AS DOUBLE) AS Inwonertal
FROM (SELECT * FROM snap WHERE Inwonertal IS NOT NULL) f
LEFT JOIN (SELECT DISTINCT * FROM boundary_changes) e ON e.source = f.Gemeenten AND f.Jaar <= e.last_year
GROUP BY ALL
"""
