"""What a municipality could be expected to report, given others like it and its own other years.

Both reports work on task-group totals per inhabitant. Their windows run over the municipalities of one
year, file and task group, or over the years of one municipality, and never over a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gemfin.functions import per_inhabitant, safe_ratio
from gemfin.operators.enrich import attach_snapshot
from gemfin.operators.estimates import PEERS_CTE
from gemfin.operators.measures import task_measures_cte, unpivot_measures
from gemfin.operators.position import positive_ratio
from gemfin.operators.taxonomy import TASK_GROUP_TOTALS_CTE
from gemfin.sources.ledger import CURRENT_LEDGER_CTE
from gemfin.sql_parts import with_ctes

#: A normal range reaches so many times the distance between the quartiles beyond them.
REACH = 1.5


def expected_spending(groups: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Spending per inhabitant beside what population and urbanisation lead one to expect.

    ``groups`` holds exact Lasten per (Jaar, Document, Gemeenten, Taakveld). For every year, file and task
    group, a least-squares line through the logarithm of the population has its own level in each
    urbanisation class. The slope follows from deviations from the class means, so sums are enough.
    Rows without urbanisation or population take no part.
    """
    regression = ["Jaar", "Document", "Taakveld"]
    known = attach_snapshot(groups, snapshots).where(F.col("Stedelijkheid").isNotNull() & (F.col("Inwonertal") > 0))
    rows = known.select(
        *regression, "Gemeenten", "Stedelijkheid", per_inhabitant(F.col("Lasten"), F.col("Inwonertal")).alias("per_inwoner"), F.log("Inwonertal").alias("size")
    ).repartition(*regression)  # serves both windows
    alike, whole = Window.partitionBy(*regression, "Stedelijkheid"), Window.partitionBy(*regression)
    # Counted from the smallest one, equal populations deviate by exactly 0.
    rows = rows.withColumn("above", F.col("size") - F.min("size").over(alike)).withColumns(
        {"deviation": F.col("above") - F.avg("above").over(alike), "level": F.avg("per_inwoner").over(alike)}
    )
    deviation, level = F.col("deviation"), F.col("level")
    slope = safe_ratio(F.sum(deviation * (F.col("per_inwoner") - level)).over(whole), F.sum(deviation * deviation).over(whole))
    fitted = rows.withColumns({"expected": F.round(level + F.coalesce(slope, F.lit(0.0)) * deviation, 2), "n_municipalities": F.count(F.lit(1)).over(whole)})
    return fitted.select(
        "Jaar", "Document", "Gemeenten", "Taakveld", "per_inwoner", "expected",
        positive_ratio(F.col("per_inwoner"), F.col("expected")).alias("ratio"), "n_municipalities",
    )


def suspect_figures(groups: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Income and expense per inhabitant far outside what similar municipalities and other years show.

    ``groups`` holds exact Baten and Lasten per (Jaar, Document, Gemeenten, Taakveld). A figure is reported
    when it lies outside the normal range of its size class in that year and also outside that of the
    municipality's own years. Rows without a known population take no part.
    """
    series = ["Document", "Taakveld", "Categorie"]
    known = attach_snapshot(groups, snapshots).where(F.col("Inwonertal") > 0)
    rows = unpivot_measures(known, ["Jaar", "Document", "Gemeenten", "Taakveld", "Gemeentegrootte", "Inwonertal"], ["Baten", "Lasten"])
    rows = rows.withColumn("per_inwoner", per_inhabitant(F.col("Waarde"), F.col("Inwonertal")))

    def bounds(name: str, others: list[str]) -> dict[str, Column]:
        quartiles = F.percentile("per_inwoner", [0.25, 0.75]).over(Window.partitionBy(*others, *series))
        reach = REACH * (quartiles[1] - quartiles[0])
        return {f"{name}_low": quartiles[0] - reach, f"{name}_high": quartiles[1] + reach}

    ranged = rows.withColumns(bounds("peer", ["Gemeentegrootte", "Jaar"]) | bounds("own", ["Gemeenten"]))
    outside = [~F.col("per_inwoner").between(F.col(f"{name}_low"), F.col(f"{name}_high")) for name in ("peer", "own")]
    return ranged.where(outside[0] & outside[1]).select(
        "Jaar", "Document", "Gemeenten", "Taakveld", "Categorie", "per_inwoner", "peer_low", "peer_high", "own_low", "own_high"
    )


_GROUPS_WITH_SNAPSHOT = with_ctes(CURRENT_LEDGER_CTE, task_measures_cte(), TASK_GROUP_TOTALS_CTE, PEERS_CTE) + """,
known AS (
  SELECT g.*, s.Gemeentegrootte, s.Stedelijkheid, s.Inwonertal
  FROM group_totals g JOIN snap s ON s.Gemeenten = g.Gemeenten AND s.snap_year = CASE WHEN g.Jaar = 2026 THEN 2025 ELSE g.Jaar END
  WHERE s.Inwonertal > 0)"""

# Reference SQL (DuckDB): the slope comes from the engine's own regression over deviations from class means.
EXPECTED_SPENDING_SQL = _GROUPS_WITH_SNAPSHOT + """,
points AS (
  SELECT Jaar, Document, Taakveld, Gemeenten, Stedelijkheid,
         1000 * CAST(Lasten AS DOUBLE) / Inwonertal AS y, ln(Inwonertal) AS x
  FROM known WHERE Stedelijkheid IS NOT NULL),
centred AS (
  SELECT *, x - AVG(x) OVER c AS dx, AVG(y) OVER c AS my, MAX(x) OVER c > MIN(x) OVER c AS varied
  FROM points WINDOW c AS (PARTITION BY Jaar, Document, Taakveld, Stedelijkheid)),
lines AS (
  SELECT Jaar, Document, Taakveld, COUNT(*) AS n_municipalities, CASE WHEN bool_or(varied) THEN regr_slope(y - my, dx) ELSE 0 END AS slope
  FROM centred GROUP BY ALL),
fitted AS (SELECT *, round(my + slope * dx, 2) AS expected FROM centred JOIN lines USING (Jaar, Document, Taakveld))
SELECT Jaar, Document, Gemeenten, Taakveld, y AS per_inwoner, expected, CASE WHEN expected > 0 THEN y / expected END AS ratio, n_municipalities
FROM fitted"""

# Reference SQL (DuckDB): figures outside the quartile ranges of their size class and of their own years.
SUSPECT_FIGURES_SQL = _GROUPS_WITH_SNAPSHOT + """,
figures AS (
  SELECT Jaar, Document, Gemeenten, Taakveld, Categorie, Gemeentegrootte, 1000 * CAST(amount AS DOUBLE) / Inwonertal AS per_inwoner
  FROM known, LATERAL (VALUES ('Baten', Baten), ('Lasten', Lasten)) m(Categorie, amount)),
peer AS (
  SELECT Jaar, Document, Taakveld, Categorie, Gemeentegrootte,
         quantile_cont(per_inwoner, 0.25) AS p1, quantile_cont(per_inwoner, 0.75) AS p3 FROM figures GROUP BY ALL),
own AS (
  SELECT Gemeenten, Document, Taakveld, Categorie,
         quantile_cont(per_inwoner, 0.25) AS o1, quantile_cont(per_inwoner, 0.75) AS o3 FROM figures GROUP BY ALL),
ranged AS (
  SELECT *, p1 - 1.5 * (p3 - p1) AS peer_low, p3 + 1.5 * (p3 - p1) AS peer_high, o1 - 1.5 * (o3 - o1) AS own_low, o3 + 1.5 * (o3 - o1) AS own_high
  FROM figures JOIN peer USING (Jaar, Document, Taakveld, Categorie, Gemeentegrootte) JOIN own USING (Gemeenten, Document, Taakveld, Categorie))
SELECT Jaar, Document, Gemeenten, Taakveld, Categorie, per_inwoner, peer_low, peer_high, own_low, own_high
FROM ranged WHERE (per_inwoner < peer_low OR per_inwoner > peer_high) AND (per_inwoner < own_low OR per_inwoner > own_high)"""

NORMS_SQL = {"expected_spending": EXPECTED_SPENDING_SQL, "suspect_figures": SUSPECT_FIGURES_SQL}
