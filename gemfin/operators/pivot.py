"""The wide ledger: one row per municipality and task, one amount column per category code.

Within a current extract a (task, category) holds one row, so each cell is that
row's amount; absent cells are null. The category codes are discovered with
one small distinct (partially aggregated, a few dozen values). Each becomes a
conditional value of one aggregation: ``pivot`` would first group by category too
and so move every ledger row once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

WIDE_KEY = ["Jaar", "Document", "Gemeenten", "TaakveldBalanspost"]


def category_codes(ledger: DataFrame) -> list[str]:
    """The distinct category codes, sorted."""
    return sorted(r[0] for r in ledger.select("Categorie").distinct().collect())


def category_pivot(ledger: DataFrame, amount: str = "k_2ePlaatsing_2", codes: list[str] | None = None) -> DataFrame:
    """Pivot ``amount`` on ``Categorie`` per (Jaar, Document, Gemeenten, TaakveldBalanspost)."""
    values = codes if codes is not None else category_codes(ledger)
    cells = [F.max(F.when(F.col("Categorie") == code, F.col(amount))).alias(code) for code in values]
    return ledger.groupBy(*WIDE_KEY).agg(*cells)
