"""Hand-computed results of the grouped and detail datasets on one small extract."""

import pytest

from gemfin.plans import detail, grouped
from gemfin.sources.classes import yearly_classes as typed_snapshots
from tests import builders as b

GROUP = "Bestuur en burgerzaken"
FILE = "2023000.csv"


@pytest.fixture(scope="module")
def inputs(spark):
    ledger = b.lines(
        spark,
        [
            (FILE, "Aa", "0.1 Bestuur", "B1.1", 10),
            (FILE, "Aa", "0.1 Bestuur", "L1.1", 30),
            (FILE, "Aa", "0.2 Burgerzaken", "L1.1", 10),
            (FILE, "Aa", "0.2 Burgerzaken", "B1.1", None),
            (FILE, "Aa", "0.10 Reserves", "B1.1", 500),
            (FILE, "Aa", "A111 Activa", "L1.1", 900),
            (FILE, "Bb", "0.1 Bestuur", "B1.1", 20),
            (FILE, "Bb", "0.1 Bestuur", "L1.1", 60),
            (FILE, "Bb", "0.1 Bestuur", "Primo", 700),
            (FILE, "Cc", "0.1 Bestuur", "L1.1", 5),
        ],
    )
    groups = b.task_groups(spark, [(GROUP, "0.1 "), (GROUP, "0.2")])
    classes = b.static_classes(spark, [("Aa", "P1", "klein", 1000), ("Bb", "P1", "groot", 4000)])
    return ledger, b.document_types(spark), groups, b.no_crosswalk(spark), classes


def test_grouped_dataset_golden_case(inputs):
    df = grouped.grouped_dataset(*inputs)
    rows = df.collect()
    assert len(rows) == 39
    assert {r["Taakveld"] for r in rows} == {GROUP}
    got = {(r["Gemeenten"], r["Stand"], r["Categorie"]): r["Waarde"] for r in rows}
    expected = {
        "Aa": ((10, 40, -30), (10, 40, -30)),
        "Bb": ((20, 60, -40), (5, 15, -10)),
        "Cc": ((0, 5, -5), None),
        "P1": ((30, 100, -70), (6, 20, -14)),
        "klein": ((10, 40, -30), (10, 40, -30)),
        "groot": ((20, 60, -40), (5, 15, -10)),
        "Nederland": ((30, 105, -75), (6, 21, -15)),
    }
    for name, (total, per) in expected.items():
        for measure, value in zip(("Baten", "Lasten", "Saldo"), total):
            assert got[(name, "Totaal", measure)] == pytest.approx(value)
        if per is None:
            assert (name, "Per inwoner", "Baten") not in got
        else:
            for measure, value in zip(("Baten", "Lasten", "Saldo"), per):
                assert got[(name, "Per inwoner", measure)] == pytest.approx(value)


def test_grouped_levels_keep_same_names_apart(inputs, spark):
    ledger, docs, groups, cw, _ = inputs
    # A province that shares its name with a municipality stays a separate row.
    classes = b.static_classes(spark, [("Aa", "Bb", "klein", 1000), ("Bb", "P1", "groot", 4000)])
    df = grouped.grouped_dataset(ledger, docs, groups, cw, classes)
    levels = {r["level"] for r in df.where("Gemeenten = 'Bb' AND Stand = 'Totaal' AND Categorie = 'Baten'").collect()}
    assert levels == {"municipality", "province"}


def test_grouped_without_population_or_classes(inputs, spark):
    ledger, docs, groups, cw, _ = inputs
    no_pop = b.static_classes(spark, [("Aa", "P1", "klein"), ("Bb", "P1", "groot")], with_population=False)
    df = grouped.grouped_dataset(ledger, docs, groups, cw, no_pop)
    assert {r["Stand"] for r in df.collect()} == {"Totaal"}
    assert df.count() == 7 * 3
    only_size = no_pop.drop("Provincie")
    df = grouped.grouped_dataset(ledger, docs, groups, cw, only_size)
    assert {r["level"] for r in df.collect()} == {"municipality"}


def test_detail_dataset_golden_case(inputs, spark):
    ledger, docs, _, _, _ = inputs
    snaps = typed_snapshots(
        b.yearly_classes(
            spark,
            [
                ("2023.csv", "Aa", "P1", "klein", 1, "1000"),
                ("2023.csv", "Bb", "P1", "groot", 2, "4000,0"),
            ],
        )
    )
    df = detail.detail_dataset(ledger, docs, snaps)
    rows = df.collect()
    assert "Cc" not in {r["Gemeenten"] for r in rows}
    nl = {(r["Taakveld"], r["Categorie"]): (r["Waarde"], r["Inwonertal"]) for r in rows if r["level"] == "country"}
    assert nl[("0.1 Bestuur", "Lasten")] == (90.0, 5000)
    assert nl[("0.2 Burgerzaken", "Lasten")] == (10.0, 1000)
    assert nl[("0.10 Reserves", "Baten")] == (500.0, 1000)
    assert ("A111 Activa", "Lasten") not in nl


def test_detail_label_absorbs_longer_labels(spark):
    f = "2024000.csv"
    ledger = b.lines(
        spark,
        [
            (f, "Aa", "2.1 Roads", "L1.1", 7),
            (f, "Aa", "2.1 Roads and bridges", "L1.1", 3),
            (f, "Bb", "2.1 Roads and bridges", "L1.1", 4),
        ],
    )
    rows = detail.detail_year_document(ledger, b.document_types(spark)).where("Categorie = 'Lasten'").collect()
    got = {(r["Gemeenten"], r["Taakveld"]): r["Waarde"] for r in rows}
    # Every label of the file counts for every municipality with a task starting with it.
    assert got == {
        ("Aa", "2.1 Roads"): 10.0,
        ("Aa", "2.1 Roads and bridges"): 3.0,
        ("Bb", "2.1 Roads"): 4.0,
        ("Bb", "2.1 Roads and bridges"): 4.0,
    }
    exact = detail.detail_year_document(ledger, b.document_types(spark), match="exact").where("Categorie = 'Lasten'")
    assert {(r["Gemeenten"], r["Taakveld"]): r["Waarde"] for r in exact.collect()}[("Aa", "2.1 Roads")] == 7.0


def test_detail_availability(spark):
    ledger = b.lines(
        spark,
        [
            ("2025005.csv", "Aa", "0.1 Bestuur", "L1.1", 1),
            ("2027000.csv", "Aa", "0.1 Bestuur", "L1.1", 1),
            ("2026000.csv", "Aa", "0.1 Bestuur", "L1.1", 1),
            ("2024005.csv", "Aa", "0.1 Bestuur", "L1.1", 1),
        ],
    )
    files = {(r["Jaar"], r["Document"]) for r in detail.detail_year_document(ledger, b.document_types(spark)).collect()}
    assert files == {(2026, "Begroting"), (2024, "Jaarrekening")}
