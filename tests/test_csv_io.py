"""CSV sources and sinks: exact text round trips and the reading traps of class and extract files."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gemfin.plans import detail
from gemfin.sources.classes import static_classes, yearly_classes
from gemfin.sources.csv import (
    read_csv_text,
    read_ledger_extracts,
    read_static_classes_csv,
    read_yearly_classes_csv,
    write_csv,
)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="gemfin-csv-")


def test_text_round_trips_exactly(spark, folder):
    values = [
        ("0.1 ", " lead", 'say "hi"', "a,b", "Súdwest", "'s-Hertog", 1.5),
        ("", None, "x", "y", "z", "w", None),
    ]
    cols = ["a", "b", "c", "d", "e", "f"]
    df = spark.createDataFrame(values, ", ".join(f"{c} string" for c in cols) + ", v double")
    write_csv(df, folder)
    back = read_csv_text(spark, folder, [*cols, "v"]).withColumn("v", F.col("v").cast("double"))
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_ledger_extracts_bind_columns_by_header(spark, folder):
    with open(os.path.join(folder, "2023000.csv"), "w", encoding="utf-8") as f:
        f.write("Gemeenten,TaakveldBalanspost,Categorie,k_2ePlaatsing_2\nAa,0.1 Bestuur,B1.1,10\nAa,0.2 Zaken,L1.1,\n")
    with open(os.path.join(folder, "2023005.csv"), "w", encoding="utf-8") as f:
        f.write("k_2ePlaatsing_2,Categorie,Gemeenten,TaakveldBalanspost,extra\n7,L1.1,Bb,0.1 Bestuur,x\n")
    with open(os.path.join(folder, "2024000.csv"), "w", encoding="utf-8") as f:
        f.write("Gemeenten,TaakveldBalanspost,Categorie,k_2ePlaatsing_2\n")
    paths = [os.path.join(folder, n) for n in ("2023000.csv", "2023005.csv", "2024000.csv")]
    rows = read_ledger_extracts(spark, paths).collect()
    got = sorted((r["source_file"], r["Gemeenten"], r["Categorie"], r["k_2ePlaatsing_2"]) for r in rows)
    assert [(g[0], g[1], g[2], None if g[3] is None else float(g[3])) for g in got] == [
        ("2023000.csv", "Aa", "B1.1", 10.0),
        ("2023000.csv", "Aa", "L1.1", None),
        ("2023005.csv", "Bb", "L1.1", 7.0),
    ]
    assert {r["code"] for r in rows} == {"000", "005"}


def test_missing_extract_raises(spark, folder):
    with pytest.raises(AnalysisException):
        read_ledger_extracts(spark, [os.path.join(folder, "2030000.csv")]).collect()


def test_static_class_file_with_trailing_comma_and_short_row(spark, folder):
    path = os.path.join(folder, "classes.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('Gemeenten,Provincie,Grootteklasse,\r\nAa,P1,"10.000 tot 20.000 inwoners",\r\n"Bb, Cc",P2,klein\r\n')
    raw = read_static_classes_csv(spark, path)
    assert raw.columns == ["Gemeenten", "Provincie", "Grootteklasse"]
    rows = {r["Gemeenten"]: r for r in static_classes(raw).collect()}
    assert rows["Bb, Cc"]["Grootteklasse"] == "klein" and rows["Aa"]["Inwoners"] is None


def test_semicolon_class_file_with_population_is_detected(spark, folder):
    path = os.path.join(folder, "classes.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Gemeenten;Provincie;Grootteklasse;Inwonertal\nAa;P1;klein;12345,0\n")
    rows = static_classes(read_static_classes_csv(spark, path)).collect()
    assert rows[0]["Inwoners"] == 12345


def test_yearly_snapshots_read_decimal_commas(spark, folder):
    path = os.path.join(folder, "2021.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Gemeenten;Provincie;Gemeentegrootte;Stedelijkheid;Inwonertal\nAa;P1;klein;2;12345,0\nBb;P1;klein;;\n")
    rows = {r["Gemeenten"]: r for r in yearly_classes(read_yearly_classes_csv(spark, [path])).collect()}
    assert rows["Aa"]["Jaar"] == 2021 and rows["Aa"]["Inwonertal"] == 12345 and rows["Aa"]["Stedelijkheid"] == 2
    assert rows["Bb"]["Inwonertal"] is None and rows["Bb"]["Stedelijkheid"] is None


def test_recent_csv_prints_exactly_four_decimals(spark, folder):
    from decimal import Decimal

    rows = spark.createDataFrame(
        [("municipality", "Aa", 2024, "Begroting", "0.1 ", "Baten", Decimal("-0.031"), None),
         ("municipality", "Aa", 2023, "Begroting", "0.1 ", "Baten", Decimal("1"), 5)],
        "level string, Gemeenten string, Jaar bigint, Document string, Taakveld string, Categorie string, "
        "Waarde decimal(38,3), Inwonertal bigint",
    )
    write_csv(detail.recent_rows_as_text(rows).select(*detail.DETAIL_COLUMNS), folder)
    back = detail.read_recent_csv(spark, folder).collect()
    assert [(r["Waarde"], r["Taakveld"], r["Inwonertal"]) for r in back] == [("-0.0310", "0.1 ", None)]


def test_grouped_dataset_from_csv_folders(spark, folder):
    from tests import builders as b
    from gemfin.plans.files import build_grouped_from_csv

    extracts = os.path.join(folder, "extracts")
    os.makedirs(extracts)
    for year in range(2017, 2025):
        for code in ("000", "005"):
            with open(os.path.join(extracts, f"{year}{code}.csv"), "w", encoding="utf-8") as f:
                f.write("Gemeenten,TaakveldBalanspost,Categorie,k_2ePlaatsing_2\n")
                f.write(f"Aa,0.1 Bestuur,L1.1,{year - 2000}\n")
    classes = os.path.join(folder, "classes.csv")
    with open(classes, "w", encoding="utf-8") as f:
        f.write("Gemeenten,Provincie,Grootteklasse,Inwoners\nAa,P1,klein,2000\n")
    groups = b.task_groups(spark, [("Bestuur", "0.1 ")])
    out = build_grouped_from_csv(
        spark, extracts, classes, groups, b.no_crosswalk(spark), b.document_types(spark), os.path.join(folder, "out")
    )
    per = out.where("level = 'country' AND Stand = 'Per inwoner' AND Categorie = 'Lasten' AND Jaar = '2020'")
    assert [r["Waarde"] for r in per.collect()] == [10.0, 10.0]
    assert os.path.isdir(os.path.join(folder, "out", "csv"))


def test_missing_extract_in_a_run_raises(spark, folder):
    from tests import builders as b
    from gemfin.plans.files import build_grouped_from_csv

    with pytest.raises(AnalysisException):
        build_grouped_from_csv(
            spark, folder, os.path.join(folder, "none.csv"), b.task_groups(spark, [("x", "0")]),
            b.no_crosswalk(spark), b.document_types(spark), os.path.join(folder, "out"),
        ).collect()
