"""Gross-up multipliers: scale a file total up for a municipality whose amounts are left out.

``multiplier = 1 / (1 - part / total)`` where ``total`` sums the file's amounts
and ``part`` sums those of the municipality. With ``match="prefix"`` a name
also takes in longer names that start with it (``Haarlem`` includes
``Haarlemmermeer``); with ``match="exact"`` only rows of exactly that name.

Amounts are first summed per (file, name) with partial aggregation; the prefix
relation is then found on the distinct names of each file by expanding every
name into its prefixes and equi-joining, so no pairwise comparison of names or
rows is ever made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

PREFIX = "prefix"
EXACT = "exact"
FILE_KEY = ["Jaar", "Document"]


def gross_up_multipliers(ledger: DataFrame, amount: str = "k_2ePlaatsing_2", match: str = PREFIX) -> DataFrame:
    """Per (Jaar, Document, Gemeenten): part, total and multiplier, all double."""
    zero = F.lit(0).cast("decimal(1,0)")
    names = ledger.groupBy(*FILE_KEY, "Gemeenten").agg(F.coalesce(F.sum(amount), zero).alias("_name_total"))
    if match == EXACT:
        parts = names.select(*FILE_KEY, "Gemeenten", F.col("_name_total").alias("part"))
    elif match == PREFIX:
        prefixes = names.select(
            *FILE_KEY,
            F.col("Gemeenten").alias("_longer"),
            "_name_total",
            F.explode(F.sequence(F.lit(0), F.length("Gemeenten"))).alias("_len"),
        ).select(*FILE_KEY, "_name_total", F.substring(F.col("_longer"), 1, F.col("_len")).alias("Gemeenten"))
        parts = (
            prefixes.join(names.select(*FILE_KEY, "Gemeenten"), [*FILE_KEY, "Gemeenten"])
            .groupBy(*FILE_KEY, "Gemeenten")
            .agg(F.sum("_name_total").alias("part"))
        )
    else:
        raise ValueError(f"unknown name match {match!r}")
    totals = names.groupBy(*FILE_KEY).agg(F.sum("_name_total").alias("total"))
    joined = parts.join(totals, FILE_KEY)
    part = F.col("part").cast("double")
    total = F.col("total").cast("double")
    undefined = (F.col("total") == 0) | (F.col("part") == F.col("total"))
    multiplier = F.when(~undefined, F.lit(1.0) / (F.lit(1.0) - part / total))
    return joined.select(*FILE_KEY, "Gemeenten", part.alias("part"), total.alias("total"), multiplier.alias("multiplier"))



def gross_up_sql(match: str = PREFIX) -> str:
    """Reference SQL (DuckDB): gross-up multipliers per file and name, names compared pairwise."""
    from gemfin.sources.ledger import CURRENT_LEDGER_CTE
    from gemfin.sql_parts import with_ctes

    cond = "starts_with(o.Gemeenten, n.Gemeenten)" if match == PREFIX else "o.Gemeenten = n.Gemeenten"
    return with_ctes(CURRENT_LEDGER_CTE) + f""",
names AS (SELECT Jaar, Document, Gemeenten, COALESCE(SUM(k_2ePlaatsing_2), 0) AS t FROM current_ledger GROUP BY ALL),
totals AS (SELECT Jaar, Document, SUM(t) AS total FROM names GROUP BY ALL),
parts AS (
  SELECT n.Jaar, n.Document, n.Gemeenten, SUM(o.t) AS part FROM names n JOIN names o
    ON o.Jaar = n.Jaar AND o.Document = n.Document AND {cond}
  GROUP BY ALL)
SELECT p.Jaar, p.Document, p.Gemeenten, CAST(p.part AS DOUBLE) AS part, CAST(t.total AS DOUBLE) AS total,
       CASE WHEN t.total = 0 OR p.part = t.total THEN NULL
            ELSE 1.0 / (1.0 - CAST(p.part AS DOUBLE) / CAST(t.total AS DOUBLE)) END AS multiplier
FROM parts p JOIN totals t USING (Jaar, Document)"""


GROSS_UP_MULTIPLIER_SQL = gross_up_sql(PREFIX)
GROSS_UP_MULTIPLIER_EXACT_SQL = gross_up_sql(EXACT)
