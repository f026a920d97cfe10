"""Reports that set a municipality beside its peers: spending per inhabitant by category, and its nearest partners."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from gemfin.functions import exact_sum, is_balance_sheet, per_inhabitant
from gemfin.operators.enrich import attach_snapshot
from gemfin.operators.estimates import PEERS_CTE
from gemfin.operators.rollup import DETAIL_LEVELS, parallel_rollups
from gemfin.plans.grouped import GROUPED_DATASET_SQL
from gemfin.sources.ledger import CURRENT_LEDGER_CTE
from gemfin.sql_parts import with_ctes


def category_mix_per_capita(ledger: DataFrame, mapping: DataFrame, snapshots: DataFrame, amount: str = "k_2ePlaatsing_2") -> DataFrame:
    """Amounts per inhabitant by task group and economic category, for the country and its peer groups.

    ``mapping`` gives the groups (group_name) of each task label. Every municipality with a task in the
    group counts with its whole population, whichever categories it uses.
    """
    amounts = (
        ledger.where(~is_balance_sheet())
        .join(mapping, "TaakveldBalanspost")
        .groupBy("Jaar", "Document", "Gemeenten", F.col("group_name").alias("Taakveld"), "Categorie")
        .agg(exact_sum(amount).alias("amount"))
    )
    # One row of each municipality and group carries the population, so that it is added once.
    categories = Window.partitionBy("Jaar", "Document", "Gemeenten", "Taakveld").orderBy("Categorie")
    placed = attach_snapshot(amounts.withColumn("nth", F.row_number().over(categories)), snapshots)
    placed = placed.withColumn("inwoners", F.when(F.col("nth") == 1, F.col("Inwonertal")))
    rolled = parallel_rollups(placed, ["Jaar", "Document", "Taakveld", "Categorie"], DETAIL_LEVELS, ["amount"], population="inwoners")
    group = Window.partitionBy("level", "Gemeenten", "Jaar", "Document", "Taakveld")
    return rolled.withColumn("inwoners", F.sum("inwoners").over(group)).select(
        "level", F.col("Gemeenten").alias("peer"), "Jaar", "Document", "Taakveld", "Categorie",
        F.col("amount").cast("double").alias("amount"), "inwoners",
        per_inhabitant(F.col("amount"), F.col("inwoners")).alias("per_inwoner"),
    )


def similar_municipalities(expense: DataFrame, classes: DataFrame, groups: list[str], partners: int = 10, block_rows: int = 2000) -> DataFrame:
    """The ``partners`` municipalities of the same size class whose spending is divided most alike.

    ``expense`` holds Lasten per Gemeenten and Taakveld, in any number of rows, and ``groups`` names the
    task groups of a profile. Each class is dealt into blocks of about ``block_rows`` names. A task
    compares two blocks and keeps only the nearest of each name, so no class has to fit in one task.
    """
    total = F.sum("Lasten")
    shares = [F.coalesce(F.sum(F.when(F.col("Taakveld") == g, F.col("Lasten"))), F.lit(0)).cast("double") / total.cast("double") for g in groups]
    profiles = (
        expense.groupBy("Gemeenten")
        .agg(total.alias("total"), F.when(total > 0, F.array(*shares)).alias("profile"))
        .where("total > 0")
        .join(classes.select("Gemeenten", "Grootteklasse").where("Grootteklasse is not null"), "Gemeenten")
    )
    blocks = profiles.groupBy("Grootteklasse").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
    dealt = profiles.join(blocks, "Grootteklasse").select(
        "Grootteklasse", "Gemeenten", "profile", F.pmod(F.xxhash64("Gemeenten"), "blocks").alias("own"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"),
    )

    def nearest(names: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if names.empty or candidates.empty:
            return pd.DataFrame({"Gemeenten": [], "peer": [], "Grootteklasse": [], "distance": []})
        candidates = candidates.sort_values("peer")  # a stable sort by distance then leaves ties in this order
        a, b = np.stack(names.profile), np.stack(candidates.peer_profile)
        distance = np.sqrt(sum((a[:, k, None] - b[None, :, k]) ** 2 for k in range(a.shape[1])))
        peers = candidates.peer.to_numpy()
        distance[names.Gemeenten.to_numpy()[:, None] == peers[None, :]] = np.inf
        order = np.argsort(distance, axis=1, kind="stable")[:, :partners]
        found = pd.DataFrame({
            "Gemeenten": np.repeat(names.Gemeenten.to_numpy(), order.shape[1]), "peer": peers[order.ravel()],
            "Grootteklasse": names.Grootteklasse.iloc[0], "distance": np.take_along_axis(distance, order, axis=1).ravel(),
        })
        return found[np.isfinite(found.distance)]

    candidates = dealt.select(
        F.col("Grootteklasse").alias("size_class"), F.col("other").alias("facing"), F.col("own").alias("block"),
        F.col("Gemeenten").alias("peer"), F.col("profile").alias("peer_profile"),
    )
    found = (
        dealt.groupBy("Grootteklasse", "own", "other")
        .cogroup(candidates.groupBy("size_class", "facing", "block"))
        .applyInPandas(nearest, "Gemeenten string, peer string, Grootteklasse string, distance double")
    )
    rank = F.row_number().over(Window.partitionBy("Gemeenten").orderBy("distance", "peer"))
    return found.withColumn("rank", rank).where(F.col("rank") <= partners).select("Gemeenten", "peer", "Grootteklasse", "rank", "distance")


# Reference SQL (DuckDB) for both reports.
CATEGORY_MIX_PER_CAPITA_SQL = with_ctes(CURRENT_LEDGER_CTE, PEERS_CTE) + """,
used AS (
  SELECT DISTINCT c.*, g.group_name AS Taakveld
  FROM current_ledger c JOIN task_groups g ON starts_with(c.TaakveldBalanspost, g.prefix)
  WHERE NOT (starts_with(c.TaakveldBalanspost, 'A') OR starts_with(c.TaakveldBalanspost, 'P'))),
amounts AS (
  SELECT level, peer, Jaar, Document, Taakveld, Categorie, COALESCE(SUM(k_2ePlaatsing_2), 0) AS amount
  FROM used JOIN peers USING (Jaar, Gemeenten) GROUP BY ALL),
people AS (
  SELECT level, peer, Jaar, Document, Taakveld, CAST(COALESCE(SUM(Inwonertal), 0) AS BIGINT) AS inwoners
  FROM (SELECT DISTINCT Jaar, Document, Gemeenten, Taakveld FROM used) JOIN peers USING (Jaar, Gemeenten) GROUP BY ALL)
SELECT level, peer, Jaar, Document, Taakveld, Categorie, CAST(amount AS DOUBLE) AS amount, inwoners,
       CASE WHEN inwoners <> 0 THEN 1000 * CAST(amount AS DOUBLE) / inwoners END AS per_inwoner
FROM amounts JOIN people USING (level, peer, Jaar, Document, Taakveld)"""

SIMILAR_MUNICIPALITIES_SQL = f"""
WITH spent AS (
  SELECT Gemeenten, Taakveld, SUM(Waarde) AS w FROM ({GROUPED_DATASET_SQL})
  WHERE level = 'municipality' AND Stand = 'Totaal' AND Document = 'Jaarrekening' AND Categorie = 'Lasten' GROUP BY ALL),
totals AS (SELECT Gemeenten, SUM(w) AS total FROM spent GROUP BY ALL HAVING SUM(w) > 0),
profiles AS (
  SELECT t.Gemeenten, c.Grootteklasse, n.Taakveld, COALESCE(s.w, 0) / t.total AS share
  FROM totals t JOIN (SELECT DISTINCT Gemeenten, Grootteklasse FROM municipality_classes) c ON c.Gemeenten = t.Gemeenten
  CROSS JOIN (SELECT DISTINCT group_name AS Taakveld FROM task_groups) n
  LEFT JOIN spent s ON s.Gemeenten = t.Gemeenten AND s.Taakveld = n.Taakveld),
distances AS (
  SELECT a.Gemeenten, b.Gemeenten AS peer, a.Grootteklasse, sqrt(SUM((a.share - b.share) ** 2)) AS distance
  FROM profiles a JOIN profiles b
    ON a.Grootteklasse = b.Grootteklasse AND a.Taakveld = b.Taakveld AND a.Gemeenten <> b.Gemeenten GROUP BY ALL)
SELECT Gemeenten, peer, Grootteklasse, CAST(row_number() OVER (PARTITION BY Gemeenten ORDER BY distance, peer) AS INTEGER) AS rank, distance
FROM distances QUALIFY rank <= 10"""

PEERS_SQL = {"category_mix_per_capita": CATEGORY_MIX_PER_CAPITA_SQL, "similar_municipalities": SIMILAR_MUNICIPALITIES_SQL}
