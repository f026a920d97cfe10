"""How spending developed after mergers, compared with municipalities that never merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gemfin.functions.frames import bounded_broadcast
from gemfin.operators.measures import task_measures_cte
from gemfin.operators.position import positive_ratio
from gemfin.operators.restatement import restated_cte
from gemfin.operators.taxonomy import TASK_GROUP_TOTALS_CTE
from gemfin.sources.ledger import CURRENT_LEDGER_CTE
from gemfin.sql_parts import with_ctes


def comparable_years(expense: DataFrame, deliveries: DataFrame, boundary_changes: DataFrame) -> DataFrame:
    """``expense`` rows of merger targets, with the rule, in years that can be compared.

    Up to a rule's last year the target is made up of its sources. A year in which one of them delivered
    nothing, though it did in others, would look like a drop in spending and is left out.
    """
    edges = boundary_changes.select("rule_no", "target", "last_year", "source").distinct()
    received = edges.join(deliveries, (F.col("source") == F.col("Gemeenten")) & (F.col("Jaar") <= F.col("last_year")))
    sources = received.groupBy("rule_no").agg(F.count_distinct("source").alias("n_sources"))
    present = received.groupBy("rule_no", "Jaar").agg(F.count_distinct("source").alias("n_present"))
    rules = edges.select("rule_no", F.col("target").alias("Gemeenten"), "last_year").distinct()
    rows = expense.join(rules, "Gemeenten").join(sources, "rule_no", "left").join(present, ["rule_no", "Jaar"], "left")
    whole = F.coalesce("n_present", F.lit(0)) == F.coalesce("n_sources", F.lit(0))
    return rows.where((F.col("Jaar") > F.col("last_year")) | whole).drop("n_sources", "n_present")


def merger_effects(expense: DataFrame, deliveries: DataFrame, boundary_changes: DataFrame, classes: DataFrame) -> DataFrame:
    """Per merger and task group: mean expense before and after, its growth, and that of unmerged municipalities.

    ``expense`` holds restated Lasten per (Gemeenten, Jaar, Taakveld) and ``deliveries`` the (Gemeenten, Jaar)
    that delivered accounts. Controls are of the target's size class, occur in no merger and have a row in
    every compared year. An effect above 1 says that the merged municipality's spending grew more.
    """
    expense = expense.withColumn("Lasten", F.col("Lasten").cast("double"))
    sized = classes.select("Gemeenten", "Grootteklasse")
    later = F.col("Jaar") > F.col("last_year")
    means = [F.avg(F.when(~later, F.col("Lasten"))).alias("before"), F.avg(F.when(later, F.col("Lasten"))).alias("after")]

    years = comparable_years(expense, deliveries, boundary_changes)
    merged = (
        years.groupBy("rule_no", F.col("Gemeenten").alias("target"), "last_year", "Taakveld")
        .agg(F.count_if(~later).alias("n_before"), F.count_if(later).alias("n_after"), F.sort_array(F.collect_set("Jaar")).alias("years"), *means)
        .where((F.col("n_before") > 0) & (F.col("n_after") > 0))
    )
    # Mergers of one size class that compare the same years have the same controls. There are few such
    # spans however many municipalities merge, so each control is compared with spans and not with mergers.
    span = ["Grootteklasse", "Taakveld", "last_year", "years"]
    merged = merged.join(sized.withColumnRenamed("Gemeenten", "target"), "target", "left")
    spans = bounded_broadcast(merged.select(*span).distinct())
    names = boundary_changes.select(F.explode(F.array("source", "target")).alias("Gemeenten")).distinct()
    unmerged = expense.join(names, "Gemeenten", "left_anti").join(sized, "Gemeenten")
    series = unmerged.groupBy("Gemeenten", "Grootteklasse", "Taakveld").agg(
        F.map_from_entries(F.collect_list(F.struct("Jaar", "Lasten"))).alias("by_year")
    )

    def mean(chosen):
        values = F.array_compact(F.transform(F.filter("years", chosen), lambda year: F.col("by_year")[year]))
        return F.try_divide(F.aggregate(values, F.lit(0.0), lambda total, value: total + value), F.size(values))

    controls = (
        series.join(spans, ["Grootteklasse", "Taakveld"])
        .where(F.forall("years", lambda year: F.map_contains_key("by_year", year)))
        .select(*span, mean(lambda year: year <= F.col("last_year")).alias("before"), mean(lambda year: year > F.col("last_year")).alias("after"))
        .groupBy(*span)
        .agg(F.count(F.lit(1)).alias("n_controls"), F.sum("before").alias("controls_before"), F.sum("after").alias("controls_after"))
    )

    def grown(after: str, before: str):
        return F.when(F.col(after) > 0, positive_ratio(F.col(after), F.col(before)))

    result = merged.join(controls, span, "left").withColumns(
        {"growth": grown("after", "before"), "control_growth": grown("controls_after", "controls_before")}
    )
    return result.select(
        "rule_no", "target", F.col("last_year").cast("int").alias("last_year"), "Taakveld", "n_before", "n_after", "before", "after", "growth",
        F.coalesce("n_controls", F.lit(0).cast("bigint")).alias("n_controls"), "control_growth",
        positive_ratio(F.col("growth"), F.col("control_growth")).alias("effect"),
    )


# Reference SQL (DuckDB): years and controls are tested one by one with NOT EXISTS instead of counted.
MERGER_EFFECTS_SQL = with_ctes(
    CURRENT_LEDGER_CTE, task_measures_cte(), TASK_GROUP_TOTALS_CTE, restated_cte("restated", "group_totals", "Taakveld", "apportion")
) + """,
expense AS (
  SELECT Gemeenten, Jaar, Taakveld, CAST(Lasten AS DOUBLE) AS v FROM restated WHERE Document = 'Jaarrekening' AND Jaar BETWEEN 2017 AND 2024),
delivered AS (SELECT DISTINCT Gemeenten, Jaar FROM current_ledger WHERE Document = 'Jaarrekening'),
edges AS (SELECT DISTINCT rule_no, target, last_year, source FROM boundary_changes),
counted AS (
  SELECT r.rule_no, r.target, r.last_year, e.Taakveld, e.Jaar, e.v, e.Jaar > r.last_year AS later
  FROM (SELECT DISTINCT rule_no, target, last_year FROM edges) r JOIN expense e ON e.Gemeenten = r.target
  WHERE e.Jaar > r.last_year OR (r.rule_no, e.Jaar) NOT IN (
    SELECT (s.rule_no, y.Jaar) FROM edges s JOIN (SELECT DISTINCT Jaar FROM expense) y ON y.Jaar <= s.last_year
    WHERE EXISTS (SELECT 1 FROM delivered d WHERE d.Gemeenten = s.source AND d.Jaar <= s.last_year)
      AND NOT EXISTS (SELECT 1 FROM delivered d WHERE d.Gemeenten = s.source AND d.Jaar = y.Jaar))),
merged AS (
  SELECT rule_no, target, last_year, Taakveld, COUNT(*) FILTER (NOT later) AS n_before, COUNT(*) FILTER (later) AS n_after,
         AVG(v) FILTER (NOT later) AS before, AVG(v) FILTER (later) AS after
  FROM counted GROUP BY ALL HAVING n_before > 0 AND n_after > 0),
classes AS (SELECT DISTINCT Gemeenten, Grootteklasse FROM municipality_classes),
controls AS (
  SELECT rule_no, Taakveld, COUNT(*) AS n_controls, SUM(b) AS b, SUM(a) AS a
  FROM (
    SELECT c.rule_no, c.Taakveld, k.Gemeenten, AVG(e.v) FILTER (NOT c.later) AS b, AVG(e.v) FILTER (c.later) AS a
    FROM counted c JOIN merged m USING (rule_no, Taakveld)
    JOIN classes t ON t.Gemeenten = c.target JOIN classes k ON k.Grootteklasse = t.Grootteklasse
    LEFT JOIN expense e ON e.Gemeenten = k.Gemeenten AND e.Taakveld = c.Taakveld AND e.Jaar = c.Jaar
    WHERE k.Gemeenten NOT IN (SELECT source FROM edges UNION SELECT target FROM edges)
    GROUP BY ALL HAVING COUNT(*) = COUNT(e.v))
  GROUP BY ALL),
rated AS (
  SELECT m.*, CASE WHEN before > 0 AND after > 0 THEN after / before END AS growth, COALESCE(n_controls, 0) AS n_controls,
         CASE WHEN b > 0 AND a > 0 THEN a / b END AS control_growth
  FROM merged m LEFT JOIN controls USING (rule_no, Taakveld))
SELECT *, growth / control_growth AS effect FROM rated"""
