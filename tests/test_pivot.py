"""The wide category ledger melts back to exactly the current ledger's (task, category, amount) rows."""

from pyspark.sql import functions as F

from gemfin import jobs
from gemfin.operators.pivot import WIDE_KEY, category_pivot
from gemfin.sources.ledger import current_ledger
from tests import builders as b


def melt(wide):
    codes = [c for c in wide.columns if c not in WIDE_KEY]
    # Category codes contain dots, so they are quoted to be read as plain column names.
    return wide.unpivot(WIDE_KEY, [F.col(f"`{c}`").alias(c) for c in codes], "Categorie", "amount")


def test_round_trip_on_built_rows(spark):
    lines = b.lines(
        spark,
        [
            ("2023000.csv", "Aa", "0.1 Bestuur", "B1.1", 10),
            ("2023000.csv", "Aa", "0.1 Bestuur", "L1.1", None),
            ("2023000.csv", "Aa", "A111 Activa", "L1.1", -5),
            ("2023000.csv", "Bb", "0.1 Bestuur", "X1", 3),
        ],
    )
    ledger = current_ledger(lines, b.document_types(spark))
    wide = category_pivot(ledger)
    assert sorted(c for c in wide.columns if c not in WIDE_KEY) == ["B1.1", "L1.1", "X1"]
    assert wide.count() == 3
    cell = wide.where((F.col("Gemeenten") == "Aa") & (F.col("TaakveldBalanspost") == "0.1 Bestuur")).first()
    assert float(cell["B1.1"]) == 10.0 and cell["L1.1"] is None and cell["X1"] is None


def test_round_trip_on_landed_tables(spark, odd):
    wide = jobs.wide_category_ledger(spark, odd)
    present = jobs._current(jobs._tables(spark, odd), ["k_2ePlaatsing_2"]).where(F.col("k_2ePlaatsing_2").isNotNull())
    melted = melt(wide).where(F.col("amount").isNotNull())
    key = [*WIDE_KEY, "Categorie"]
    a = melted.select(*key, F.col("amount").cast("decimal(18,3)").alias("v"))
    e = present.select(*key, F.col("k_2ePlaatsing_2").alias("v"))
    assert a.exceptAll(e).count() == 0 and e.exceptAll(a).count() == 0
    # One wide row per (file, municipality, task) of the current ledger.
    assert wide.count() == jobs._current(jobs._tables(spark, odd), ["k_2ePlaatsing_2"]).select(*WIDE_KEY).distinct().count()
