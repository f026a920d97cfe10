"""How often the ledger is read, how files are scanned, and that both ways to join give equal results."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gemfin import jobs
from gemfin.functions import frames
from gemfin.functions.frames import bounded_broadcast
from gemfin.operators import mergers
from gemfin.plans import detail, grouped, release
from gemfin.sources.csv import read_ledger_extracts
from gemfin.sources.ledger import current_extract_rows, current_ledger
from gemfin.sources.stored import StoredTables
from tests import builders as b


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def amount_scans(df):
    """Scans of the ledger lines that read an amount, in the final plan before any is reused."""
    return sum("FileScan" in line and "ReadSchema" in line and "k_2ePlaatsing_2" in line.split("ReadSchema")[1] for line in plan_of(df).splitlines())


@pytest.mark.parametrize("job", ["restatement_conservation", "task_group_totals", "category_mix", "unmapped_task_codes", "wide_category_ledger", "sequential_losses"])
def test_amounts_are_read_once(spark, tiny, job):
    assert amount_scans(getattr(jobs, job)(spark, tiny)) == 1


@pytest.mark.parametrize("job", ["task_group_totals", "detail_exact_labels", "wide_category_ledger", "ledger_by_file", "budget_vs_accounts_detail"])
def test_lines_travel_once(spark, tiny, job):
    """Lines are dealt out by delivery; no later exchange is keyed by category and so moves them all again."""
    if job == "ledger_by_file":
        t = jobs._tables(spark, tiny)
        result = current_ledger(t.iv3_lines, t.document_types, by_file=True)
    else:
        result = getattr(jobs, job)(spark, tiny)
    exchanges = [line for line in plan_of(result).splitlines() if "Exchange " in line]
    assert sum("REPARTITION_BY_COL" in line for line in exchanges) == 1
    assert not [line for line in exchanges if "Categorie" in line]


@pytest.mark.parametrize("job", ["grouped_year_document", "detail_exact_labels", "accounts_forecast", "forecast_accuracy", "suspect_figures"])
def test_task_sums_stay_with_their_delivery(spark, tiny, job):
    """Sums per task are grouped on where the lines were put together; only totals per group or label travel."""
    exchanges = [line for line in plan_of(getattr(jobs, job)(spark, tiny)).splitlines() if "Exchange " in line]
    assert exchanges and not [line for line in exchanges if "Gemeenten" in line and "TaakveldBalanspost" in line]


def test_repeated_lines_are_counted_where_their_delivery_is(spark, tiny):
    assert sum("Exchange " in line for line in plan_of(jobs.delivery_duplicates(spark, tiny)).splitlines()) == 1


def test_a_release_puts_the_lines_together_once(spark, tiny, monkeypatch):
    """Both datasets of a release start from the same sums per task."""
    calls = []

    def counted(*args, **kwargs):
        calls.append(args)
        return current_extract_rows(*args, **kwargs)

    for plan in (grouped, detail, release):
        monkeypatch.setattr(plan, "current_extract_rows", counted, raising=False)
    assert jobs.comparison_release(spark, tiny).count() > 0
    assert len(calls) == 1


def test_detail_rows_are_arranged_by_year_once(spark, tiny, monkeypatch):
    """With a CSV beside it, the stored table is written from rows that already lie together by year."""
    arranged = []
    stage = StoredTables.stage

    def noted(self, rows, partition_by, arranged_before=False, **options):
        arranged.append(options.get("arranged", arranged_before))
        return stage(self, rows, partition_by, arranged[-1])

    monkeypatch.setattr(StoredTables, "stage", noted)
    assert jobs.detail_dataset(spark, tiny).count() > 0
    assert arranged == [False, True]


def test_mergers_over_the_same_years_share_their_controls(spark, monkeypatch):
    """Five mergers double their spending while two others of their size spend the same: one comparison serves all."""
    compared = []
    monkeypatch.setattr(mergers, "bounded_broadcast", lambda df: compared.append(df) or bounded_broadcast(df))
    rules = b.crosswalk(spark, [(k, f"T{k}", 2018, k, f"S{k}", 1.0) for k in range(5)])
    figures = [(f"T{k}", year, "Roads", amount) for k in range(5) for year, amount in ((2018, 10), (2019, 20))]
    figures += [(name, year, "Roads", 5) for name in ("C1", "C2") for year in (2018, 2019)] + [("C3", 2018, "Roads", 9)]
    expense = spark.createDataFrame(figures, "Gemeenten string, Jaar int, Taakveld string, Lasten int")
    delivered = spark.createDataFrame([(f"S{k}", 2018) for k in range(5)], "Gemeenten string, Jaar int")
    classes = spark.createDataFrame([(name, "small") for name in ("T0", "T1", "T2", "T3", "T4", "C1", "C2", "C3")], "Gemeenten string, Grootteklasse string")
    got = mergers.merger_effects(expense, delivered, rules, classes).select("target", "growth", "n_controls", "control_growth", "effect").collect()
    assert sorted(map(tuple, got)) == [(f"T{k}", 2.0, 2, 1.0, 2.0) for k in range(5)]
    assert compared[0].count() == 1


def test_restatement_modes_worked_by_hand(spark):
    """Aa gives 0.7 to Cc and 0.2 to Dd up to 2022: the split keeps 0.9 of it, or its first edge alone."""
    from gemfin.operators.restatement import conservation, kept_shares

    rules = b.crosswalk(spark, [(1, "Cc", 2022, 1, "Aa", 0.7), (2, "Dd", 2022, 1, "Aa", 0.2)])
    facts = spark.createDataFrame(
        [(2022, "Begroting", "0.1 X", "Aa", b.dec(100), b.dec(10)), (2022, "Begroting", "0.1 X", "Bb", b.dec(5), None), (2023, "Begroting", "0.1 X", "Aa", b.dec(100), b.dec(10))],
        "Jaar int, Document string, TaakveldBalanspost string, Gemeenten string, Baten decimal(28,3), Lasten decimal(28,3)",
    )
    got = conservation(facts, kept_shares(facts.select("Jaar").distinct(), rules), ["Jaar"], ["Baten", "Lasten"])
    assert {tuple(r) for r in got.collect()} == {(2022, 105.0, 95.0, 75.0, 10.0, 9.0, 7.0), (2023, 100.0, 100.0, 100.0, 10.0, 10.0, 10.0)}


def test_broadcasts_are_bounded_by_bytes(spark, tiny, monkeypatch):
    small = spark.createDataFrame([("x" * 1000, 1)] * 10, "name string, n int")
    assert "ResolvedHint" in bounded_broadcast(small, 11_000)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in bounded_broadcast(small, 10_000)._jdf.queryExecution().analyzed().toString()
    for job in (jobs.task_group_totals, jobs.detail_exact_labels):
        broadcast = sorted(map(str, job(spark, tiny).collect()))
        with monkeypatch.context() as none:
            none.setattr(frames, "MAX_BROADCAST_BYTES", -1)
            assert sorted(map(str, job(spark, tiny).collect())) == broadcast


@pytest.fixture()
def extracts():
    """Three extracts: two layouts, and one field with a line end."""
    folder = tempfile.mkdtemp(prefix="gemfin-extracts-")
    first = "Gemeenten,TaakveldBalanspost,Categorie,k_1ePlaatsing_1,k_2ePlaatsing_2\n"
    texts = {
        "2018000.csv": first + "".join(f'"A, {k}",0.1 X,B1,1,{k}\n' for k in range(4000)),
        "2019000.csv": first + "Aa,0.1 X,B1,1,2\n",
        "2020000.csv": "Categorie,Gemeenten,TaakveldBalanspost,k_2ePlaatsing_2,k_1ePlaatsing_1\nB1,Aa,0.1 X,2,1\n",
        "2021000.csv": first + 'Aa,"0.1 X\nand ""Y""",B1,1,2\n',
    }
    paths = []
    for name, text in texts.items():
        paths.append(os.path.join(folder, name))
        with open(paths[-1], "w", encoding="utf-8") as file:
            file.write(text)
    return paths


def test_files_of_one_layout_share_a_scan_and_are_split(spark, extracts):
    one = read_ledger_extracts(spark, extracts[:2])
    assert plan_of(one).count("FileScan csv") == 1
    assert plan_of(read_ledger_extracts(spark, extracts)).count("FileScan csv") == 3
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        split = read_ledger_extracts(spark, extracts)
        assert read_ledger_extracts(spark, extracts[:1]).rdd.getNumPartitions() > 3
        assert split.where("source_file = '2018000.csv'").agg(F.count("*"), F.sum("k_2ePlaatsing_2").cast("int")).first()[:] == (4000, 7998000)
        others = split.where("source_file <> '2018000.csv'").select("source_file", "Gemeenten", "TaakveldBalanspost", "k_2ePlaatsing_2").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r[0], r[1], r[2], int(r[3])) for r in others) == [
        ("2019000.csv", "Aa", "0.1 X", 2), ("2020000.csv", "Aa", "0.1 X", 2), ("2021000.csv", "Aa", '0.1 X\nand "Y"', 2),
    ]
