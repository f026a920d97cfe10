"""Laws the jobs must keep on the landed tables, and the shape of their physical plans."""

import pytest
from pyspark.sql import functions as F

from gemfin import jobs


def test_balance_is_income_minus_expense(spark, odd):
    df = jobs.task_measures(spark, odd)
    assert df.where(F.abs(F.col("Saldo") - (F.col("Baten") - F.col("Lasten"))) > 1e-6).count() == 0


def test_country_equals_sum_of_entities(spark, tiny):
    df = jobs.grouped_dataset(spark, tiny).where(F.col("Stand") == "Totaal")
    key = ["Jaar", "Document", "Taakveld", "Categorie"]
    entities = df.where(F.col("level") == "municipality").groupBy(*key).agg(F.sum("Waarde").alias("s"))
    country = df.where(F.col("level") == "country").select(*key, "Waarde")
    joined = country.join(entities, key, "full_outer")
    assert joined.where(F.col("s").isNull() | F.col("Waarde").isNull()).count() == 0
    assert joined.where(F.abs(F.col("s") - F.col("Waarde")) > 1e-6 * (1 + F.abs(F.col("Waarde")))).count() == 0


def test_exact_labels_sum_to_the_entity_total(spark, tiny):
    labels = jobs.detail_exact_labels(spark, tiny).where(F.col("level") == "municipality")
    per_entity = labels.groupBy("Gemeenten", "Jaar", "Document", "Categorie").agg(F.sum("Waarde").alias("w"))
    snap = jobs.snapshot_enrichment(spark, tiny).where(
        F.col("Jaar") >= 2017
    ).where(
        ((F.col("Document") == "Begroting") & (F.col("Jaar") <= 2026))
        | ((F.col("Document") == "Jaarrekening") & (F.col("Jaar") <= 2024))
    )
    totals = snap.groupBy("Gemeenten", "Jaar", "Document").agg(F.sum("Lasten").alias("l"))
    joined = per_entity.where(F.col("Categorie") == "Lasten").join(
        totals.withColumn("Jaar", F.col("Jaar").cast("bigint")), ["Gemeenten", "Jaar", "Document"]
    )
    assert joined.count() > 0
    assert joined.where(F.abs(F.col("w") - F.col("l")) > 1e-6 * (1 + F.abs(F.col("l")))).count() == 0


def test_gross_up_parts_add_up_to_the_total(spark, tiny):
    df = jobs.gross_up_multiplier_exact(spark, tiny)
    sums = df.groupBy("Jaar", "Document").agg(F.sum("part").alias("p"), F.first("total").alias("t"))
    assert sums.where(F.abs(F.col("p") - F.col("t")) > 1e-6 * (1 + F.abs(F.col("t")))).count() == 0


def test_results_do_not_depend_on_partitioning(spark, tiny):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(jobs.restatement_sequential(spark, tiny).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = sorted(jobs.restatement_sequential(spark, tiny).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


@pytest.mark.parametrize("name", ["grouped_dataset_sequential", "detail_exact_labels", "task_label_totals"])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, tiny, name):
    plan = getattr(jobs, name)(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_filters_and_columns_reach_the_ledger_scan(spark, tiny):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = jobs.grouped_dataset_first_release(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "StringStartsWith(TaakveldBalanspost,A)" in plan
    assert "GreaterThanOrEqual(source_file,2017)" in plan
    assert "k_2ePlaatsing_2" not in plan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["grouped_dataset_sequential", "detail_exact_labels"])
def test_amounts_are_read_from_the_ledger_once(spark, tiny, name):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = getattr(jobs, name)(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert sum("k_2ePlaatsing_2" in s for s in schemas) == 1
