"""Estimates for extracts that are missing or incomplete, and how complete a file was over time.

All of them work on aggregated rows: deliveries, task-group totals or restated totals. Their windows
run over one municipality, one peer group or one file at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gemfin.functions import conditional_sum, is_balance_sheet, safe_ratio
from gemfin.functions.columns import EXPENSE_PREFIX, INCOME_PREFIX
from gemfin.operators.enrich import attach_snapshot
from gemfin.operators.measures import task_measures_cte
from gemfin.operators.restatement import restated_cte
from gemfin.operators.rollup import DETAIL_LEVELS, parallel_rollups
from gemfin.operators.taxonomy import TASK_GROUP_TOTALS_CTE
from gemfin.sources.ledger import CURRENT_LEDGER_CTE, extract_files
from gemfin.sql_parts import with_ctes

BUDGET, ACCOUNTS = "Begroting", "Jaarrekening"


def grossed_up_totals(groups: DataFrame, deliveries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Country and peer-group totals per file and task group, completed for missing municipalities.

    ``groups`` holds exact Baten and Lasten per (Jaar, Document, Gemeenten, Taakveld) and ``deliveries``
    one row per (Jaar, Document, Gemeenten) received. A municipality that only delivered the year's
    other document is missing here; its share in that document grosses up this one.
    """
    per_place = Window.partitionBy("Jaar", "Gemeenten")
    received = deliveries.select("Jaar", "Document", "Gemeenten").withColumn(
        "alone", (F.count(F.lit(1)).over(per_place) == 1).cast("bigint")
    )
    counted = parallel_rollups(attach_snapshot(received, snapshots), ["Jaar", "Document"], DETAIL_LEVELS, ["alone"])
    in_all_files = F.sum("alone").over(Window.partitionBy("level", "Gemeenten", "Jaar"))
    missing = counted.select("level", "Gemeenten", "Jaar", "Document", (in_all_files - F.col("alone")).alias("n_missing"))

    parts = groups.join(received, ["Jaar", "Document", "Gemeenten"]).withColumns(
        {f"part_{m}": F.when(F.col("alone") == 1, F.col(m)).otherwise(F.lit(0).cast("decimal(1,0)")) for m in ("Baten", "Lasten")}
    )
    totals = parallel_rollups(
        attach_snapshot(parts, snapshots), ["Jaar", "Document", "Taakveld"], DETAIL_LEVELS, ["Baten", "Lasten", "part_Baten", "part_Lasten"]
    )
    both_files = Window.partitionBy("level", "Gemeenten", "Jaar", "Taakveld").orderBy("Document")

    def of_other_file(name: str) -> Column:
        return F.coalesce(F.lag(name).over(both_files), F.lead(name).over(both_files))

    def multiplier(measure: str) -> Column:
        total, part = F.col(f"other_{measure}"), F.col(f"other_part_{measure}")
        return F.when(part == 0, F.lit(1.0)).when(
            (total != 0) & (part != total), 1 / (1 - safe_ratio(part, total))
        )

    names = ["Baten", "Lasten", "part_Baten", "part_Lasten"]
    estimated = (
        totals.withColumns({f"other_{c}": of_other_file(c) for c in names})
        .join(missing, ["level", "Gemeenten", "Jaar", "Document"])
        .withColumns({"baten_multiplier": multiplier("Baten"), "lasten_multiplier": multiplier("Lasten")})
        .withColumn("baten_estimate", F.col("Baten").cast("double") * F.col("baten_multiplier"))
        .withColumn("lasten_estimate", F.col("Lasten").cast("double") * F.col("lasten_multiplier"))
    )
    return estimated.select(
        "level", F.col("Gemeenten").alias("peer"), "Jaar", "Document", "Taakveld", "n_missing",
        F.col("Baten").cast("double").alias("baten"), F.col("Lasten").cast("double").alias("lasten"),
        "baten_multiplier", "lasten_multiplier", "baten_estimate", "lasten_estimate",
        (F.col("baten_estimate") - F.col("lasten_estimate")).alias("saldo_estimate"),
    )


def budgets_beside_accounts(restated: DataFrame) -> DataFrame:
    """One row per (Gemeenten, Jaar, Taakveld) with the figures of both documents and which of them exist."""
    budget, accounts = F.col("Document") == BUDGET, F.col("Document") == ACCOUNTS
    figures = {f"{kind}_{m}": F.sum(F.when(rows, F.col(m))) for kind, rows in (("budget", budget), ("accounts", accounts)) for m in ("Baten", "Lasten")}
    return restated.groupBy("Gemeenten", "Jaar", "Taakveld").agg(
        *[c.alias(n) for n, c in figures.items()], F.max(budget).alias("budgeted"), F.max(accounts).alias("accounted")
    )


def accounts_forecast(restated: DataFrame) -> DataFrame:
    """Annual accounts not delivered yet, forecast from the budget and from how earlier and later ones turned out.

    ``restated`` holds exact Baten and Lasten per (Jaar, Document, Gemeenten, Taakveld). A municipality's
    budget is scaled, per task group, by its accounts over its budgets in the years that have both.
    """
    years = budgets_beside_accounts(restated).repartition("Gemeenten")  # serves both windows
    both = F.col("budgeted") & F.col("accounted")
    series = Window.partitionBy("Gemeenten", "Taakveld")
    rated = years.withColumn("any_accounts", F.max("accounted").over(Window.partitionBy("Gemeenten", "Jaar"))).withColumns(
        {"n_years": F.count(F.when(both, 1)).over(series)}
        | {
            f"{m.lower()}_ratio": safe_ratio(F.sum(F.when(both, F.col(f"accounts_{m}"))).over(series), F.sum(F.when(both, F.col(f"budget_{m}"))).over(series))
            for m in ("Baten", "Lasten")
        }
    )
    forecast = rated.where(F.col("budgeted") & ~F.col("any_accounts")).withColumns(
        {m.lower() + "_forecast": F.col(f"budget_{m}").cast("double") * F.col(f"{m.lower()}_ratio") for m in ("Baten", "Lasten")}
    )
    return forecast.select(
        "Gemeenten", F.col("Jaar").cast("string").alias("Jaar"), "Taakveld", "n_years", "baten_ratio", "lasten_ratio",
        F.col("baten_forecast").alias("baten"), F.col("lasten_forecast").alias("lasten"),
        (F.col("baten_forecast") - F.col("lasten_forecast")).alias("saldo"),
    )


def forecast_accuracy(restated: DataFrame) -> DataFrame:
    """How far ``accounts_forecast`` would have missed accounts that were delivered, beside the budget's own miss.

    Each delivered year is forecast from the municipality's other years only. Errors are summed per year,
    task group and measure and divided by the sum of the delivered amounts, all without their signs.
    """
    years = budgets_beside_accounts(restated).where(F.col("budgeted") & F.col("accounted"))
    series = Window.partitionBy("Gemeenten", "Taakveld")

    def case(measure: str) -> Column:
        def in_other_years(kind: str) -> Column:
            exact = "decimal(34,7)"  # subtracting wider decimals would round
            return F.sum(f"{kind}_{measure}").over(series).cast(exact) - F.col(f"{kind}_{measure}").cast(exact)

        budget = F.col(f"budget_{measure}").cast("double")
        return F.struct(
            F.lit(measure).alias("Categorie"), budget.alias("budget"), F.col(f"accounts_{measure}").cast("double").alias("actual"),
            (budget * safe_ratio(in_other_years("accounts"), in_other_years("budget"))).alias("forecast"),
        )

    cases = years.select("Jaar", "Taakveld", F.array(case("Baten"), case("Lasten")).alias("cases")).select("Jaar", "Taakveld", F.inline("cases"))
    actual = F.col("actual")
    return (
        cases.where(F.col("forecast").isNotNull())
        .groupBy(F.col("Jaar").cast("string").alias("Jaar"), "Taakveld", "Categorie")
        .agg(
            F.count(F.lit(1)).alias("n_cases"),
            *[safe_ratio(F.sum(F.abs(F.col(c) - actual)), F.sum(F.abs(actual))).alias(f"{c}_error") for c in ("forecast", "budget")],
        )
    )


def ledger_as_received(lines: DataFrame, document_types: DataFrame, amount: str = "k_2ePlaatsing_2") -> DataFrame:
    """Per file and month of receipt: deliveries received, and municipalities and totals at the month's end.

    Each delivery is totalled once. What a month changes is the difference between the deliveries that
    were current at its end and those they replaced, so the running sum gives every month's state.
    """
    delivery = ["delivery_id", "source_file", "Gemeenten", "loaded_at"]
    rows = lines.groupBy(*delivery, "TaakveldBalanspost", "Categorie").agg(F.max(amount).alias("amount"))
    counts = ~is_balance_sheet()
    totals = rows.groupBy(*delivery).agg(
        conditional_sum("amount", counts & F.col("Categorie").startswith(INCOME_PREFIX)).alias("baten"),
        conditional_sum("amount", counts & F.col("Categorie").startswith(EXPENSE_PREFIX)).alias("lasten"),
    )
    months = (
        totals.withColumn("month", F.trunc(F.col("loaded_at").cast("date"), "month"))
        .groupBy("source_file", "Gemeenten", "month")
        .agg(F.count(F.lit(1)).alias("n_deliveries"), F.max(F.struct("loaded_at", "delivery_id", "baten", "lasten")).alias("last"))
    )
    before = F.lag("last").over(Window.partitionBy("source_file", "Gemeenten").orderBy("month"))
    zero = F.lit(0).cast("decimal(1,0)")
    changes = months.withColumn("before", before).groupBy("source_file", "month").agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        F.count(F.when(F.col("before").isNull(), 1)).alias("n_new"),
        *[F.sum(F.col(f"last.{m}") - F.coalesce(F.col(f"before.{m}"), zero)).alias(m) for m in ("baten", "lasten")],
    )
    files = extract_files(lines, document_types).where(F.col("Document").isNotNull())
    so_far = Window.partitionBy("Jaar", "Document").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("Jaar", "Document")
    return changes.join(files, "source_file").select(
        "Jaar", "Document", "month", "n_deliveries",
        F.sum("n_new").over(so_far).alias("n_municipalities"),
        F.sum("baten").over(so_far).cast("double").alias("baten"),
        F.sum("lasten").over(so_far).cast("double").alias("lasten"),
        safe_ratio(F.sum("lasten").over(so_far), F.sum("lasten").over(whole)).alias("lasten_share"),
    )


# Reference SQL (DuckDB): class snapshots per ledger year, and rows once per level and peer group.
PEERS_CTE = r"""
snap AS (
  SELECT DISTINCT CAST(substr(source_file, 1, 4) AS INTEGER) AS snap_year, Gemeenten, Provincie, Gemeentegrootte,
         CAST(Stedelijkheid AS VARCHAR) AS Stedelijkheid,
         CASE WHEN regexp_full_match(Inwonertal, '[0-9]+(,[0-9]+)?')
              THEN CAST(CAST(replace(Inwonertal, ',', '.') AS DECIMAL(38,6)) AS BIGINT) END AS Inwonertal
  FROM yearly_classes),
years AS (SELECT DISTINCT Jaar FROM current_ledger),
peers AS (
  SELECT y.Jaar, s.Gemeenten, s.Inwonertal, p.level, p.peer
  FROM years y JOIN snap s ON s.snap_year = CASE WHEN y.Jaar = 2026 THEN 2025 ELSE y.Jaar END,
  LATERAL (VALUES ('country', 'Nederland'), ('province', s.Provincie), ('size_class', s.Gemeentegrootte),
                  ('urbanisation', s.Stedelijkheid)) p(level, peer)
  WHERE p.peer IS NOT NULL)"""

GROSSED_UP_TOTALS_SQL = with_ctes(CURRENT_LEDGER_CTE, task_measures_cte(), TASK_GROUP_TOTALS_CTE, PEERS_CTE) + """,
present AS (SELECT DISTINCT Jaar, Document, Gemeenten FROM current_ledger),
absent AS (
  SELECT o.Jaar, d.Document, o.Gemeenten FROM present o JOIN document_types d ON d.Document <> o.Document
  WHERE NOT EXISTS (SELECT 1 FROM present h WHERE h.Jaar = o.Jaar AND h.Gemeenten = o.Gemeenten AND h.Document = d.Document)),
totals AS (
  SELECT level, peer, Jaar, Document, Taakveld, SUM(Baten) AS b, SUM(Lasten) AS l
  FROM group_totals JOIN peers USING (Jaar, Gemeenten) GROUP BY ALL),
parts AS (
  SELECT p.level, p.peer, a.Jaar, a.Document, g.Taakveld, SUM(g.Baten) AS b, SUM(g.Lasten) AS l
  FROM absent a JOIN peers p USING (Jaar, Gemeenten)
  JOIN group_totals g ON g.Jaar = a.Jaar AND g.Gemeenten = a.Gemeenten AND g.Document <> a.Document GROUP BY ALL),
n AS (SELECT level, peer, Jaar, Document, COUNT(*) AS n FROM absent JOIN peers USING (Jaar, Gemeenten) GROUP BY ALL),
rated AS (
  SELECT t.level, t.peer, t.Jaar, t.Document, t.Taakveld, COALESCE(n.n, 0) AS n_missing,
         CAST(t.b AS DOUBLE) AS baten, CAST(t.l AS DOUBLE) AS lasten,
         CASE WHEN o.b IS NULL THEN NULL WHEN COALESCE(p.b, 0) = 0 THEN 1.0 WHEN o.b = 0 OR o.b = p.b THEN NULL
              ELSE 1 / (1 - CAST(p.b AS DOUBLE) / CAST(o.b AS DOUBLE)) END AS baten_multiplier,
         CASE WHEN o.l IS NULL THEN NULL WHEN COALESCE(p.l, 0) = 0 THEN 1.0 WHEN o.l = 0 OR o.l = p.l THEN NULL
              ELSE 1 / (1 - CAST(p.l AS DOUBLE) / CAST(o.l AS DOUBLE)) END AS lasten_multiplier
  FROM totals t
  LEFT JOIN totals o ON o.level = t.level AND o.peer = t.peer AND o.Jaar = t.Jaar AND o.Taakveld = t.Taakveld
                    AND o.Document <> t.Document
  LEFT JOIN parts p ON p.level = t.level AND p.peer = t.peer AND p.Jaar = t.Jaar AND p.Taakveld = t.Taakveld
                   AND p.Document = t.Document
  LEFT JOIN n ON n.level = t.level AND n.peer = t.peer AND n.Jaar = t.Jaar AND n.Document = t.Document)
SELECT *, baten * baten_multiplier AS baten_estimate, lasten * lasten_multiplier AS lasten_estimate,
       baten * baten_multiplier - lasten * lasten_multiplier AS saldo_estimate
FROM rated"""

ACCOUNTS_FORECAST_SQL = with_ctes(
    CURRENT_LEDGER_CTE, task_measures_cte(), TASK_GROUP_TOTALS_CTE, restated_cte("restated", "group_totals", "Taakveld", "apportion")
) + """,
b AS (SELECT * FROM restated WHERE Document = 'Begroting'),
a AS (SELECT * FROM restated WHERE Document = 'Jaarrekening'),
ratios AS (
  SELECT Gemeenten, Taakveld, COUNT(*) AS n_years,
         CASE WHEN SUM(b.Baten) <> 0 THEN CAST(SUM(a.Baten) AS DOUBLE) / CAST(SUM(b.Baten) AS DOUBLE) END AS baten_ratio,
         CASE WHEN SUM(b.Lasten) <> 0 THEN CAST(SUM(a.Lasten) AS DOUBLE) / CAST(SUM(b.Lasten) AS DOUBLE) END AS lasten_ratio
  FROM b JOIN a USING (Gemeenten, Jaar, Taakveld) GROUP BY ALL)
SELECT b.Gemeenten, CAST(b.Jaar AS VARCHAR) AS Jaar, b.Taakveld, COALESCE(n_years, 0) AS n_years, baten_ratio, lasten_ratio,
       CAST(b.Baten AS DOUBLE) * baten_ratio AS baten, CAST(b.Lasten AS DOUBLE) * lasten_ratio AS lasten,
       CAST(b.Baten AS DOUBLE) * baten_ratio - CAST(b.Lasten AS DOUBLE) * lasten_ratio AS saldo
FROM b LEFT JOIN ratios r ON r.Gemeenten = b.Gemeenten AND r.Taakveld = b.Taakveld
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.Gemeenten = b.Gemeenten AND a.Jaar = b.Jaar)"""

# Every delivered year is left out in turn, and the ratios come from a join with the other years.
FORECAST_ACCURACY_SQL = with_ctes(
    CURRENT_LEDGER_CTE, task_measures_cte(), TASK_GROUP_TOTALS_CTE, restated_cte("restated", "group_totals", "Taakveld", "apportion")
) + """,
pairs AS (
  SELECT b.Gemeenten, b.Jaar, b.Taakveld, m.Categorie, m.budget, m.actual
  FROM restated b JOIN restated a USING (Gemeenten, Jaar, Taakveld),
  LATERAL (VALUES ('Baten', b.Baten, a.Baten), ('Lasten', b.Lasten, a.Lasten)) m(Categorie, budget, actual)
  WHERE b.Document = 'Begroting' AND a.Document = 'Jaarrekening'),
others AS (
  SELECT p.Gemeenten, p.Jaar, p.Taakveld, p.Categorie, CAST(SUM(o.actual) AS DOUBLE) / CAST(SUM(o.budget) AS DOUBLE) AS ratio
  FROM pairs p JOIN pairs o ON o.Gemeenten = p.Gemeenten AND o.Taakveld = p.Taakveld AND o.Categorie = p.Categorie AND o.Jaar <> p.Jaar
  GROUP BY ALL HAVING SUM(o.budget) <> 0),
cases AS (
  SELECT Jaar, Taakveld, Categorie, CAST(budget AS DOUBLE) AS budget, CAST(actual AS DOUBLE) AS actual, CAST(budget AS DOUBLE) * ratio AS forecast
  FROM pairs JOIN others USING (Gemeenten, Jaar, Taakveld, Categorie))
SELECT CAST(Jaar AS VARCHAR) AS Jaar, Taakveld, Categorie, COUNT(*) AS n_cases,
       SUM(abs(forecast - actual)) / NULLIF(SUM(abs(actual)), 0) AS forecast_error,
       SUM(abs(budget - actual)) / NULLIF(SUM(abs(actual)), 0) AS budget_error
FROM cases GROUP BY ALL"""

# Every month's state is worked out afresh from the deliveries received by then.
LEDGER_AS_RECEIVED_SQL = r"""
WITH d AS (
  SELECT DISTINCT CAST(substr(source_file, 1, 4) AS INTEGER) AS Jaar, t.Document, Gemeenten, delivery_id, loaded_at,
         CAST(date_trunc('month', loaded_at) AS DATE) AS month
  FROM iv3_lines JOIN document_types t ON t.code = substr(source_file, 5, 3)
  WHERE regexp_full_match(source_file, '[0-9]{7}\.csv')),
totals AS (
  SELECT delivery_id,
         COALESCE(SUM(CASE WHEN starts_with(Categorie, 'B') THEN k_2ePlaatsing_2 END), 0) AS b,
         COALESCE(SUM(CASE WHEN starts_with(Categorie, 'L') THEN k_2ePlaatsing_2 END), 0) AS l
  FROM (SELECT DISTINCT * FROM iv3_lines)
  WHERE NOT (starts_with(TaakveldBalanspost, 'A') OR starts_with(TaakveldBalanspost, 'P')) GROUP BY 1),
months AS (SELECT Jaar, Document, month, COUNT(DISTINCT delivery_id) AS n_deliveries FROM d GROUP BY ALL),
state AS (
  SELECT m.Jaar, m.Document, m.month, m.n_deliveries, d.Gemeenten, arg_max(d.delivery_id, (d.loaded_at, d.delivery_id)) AS delivery_id
  FROM months m JOIN d ON d.Jaar = m.Jaar AND d.Document = m.Document AND d.month <= m.month GROUP BY ALL),
summed AS (
  SELECT Jaar, Document, month, n_deliveries, COUNT(*) AS n_municipalities,
         CAST(COALESCE(SUM(b), 0) AS DOUBLE) AS baten, CAST(COALESCE(SUM(l), 0) AS DOUBLE) AS lasten
  FROM state LEFT JOIN totals USING (delivery_id) GROUP BY ALL)
SELECT *, lasten / NULLIF(last_value(lasten) OVER (PARTITION BY Jaar, Document ORDER BY month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS lasten_share
FROM summed"""

ESTIMATES_SQL = {
    "grossed_up_totals": GROSSED_UP_TOTALS_SQL,
    "accounts_forecast": ACCOUNTS_FORECAST_SQL,
    "forecast_accuracy": FORECAST_ACCURACY_SQL,
    "ledger_as_received": LEDGER_AS_RECEIVED_SQL,
}
