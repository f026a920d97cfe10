"""Hand-worked cases of the position, forecast, norm, merger and name reports. All names and amounts are made up."""

import numpy as np
import pytest

from gemfin.operators import estimates, mergers, names, norms, position
from tests.builders import crosswalk, dec, lines, static_classes, yearly_classes

GROUPS = "Jaar int, Document string, Gemeenten string, Taakveld string, Baten decimal(28,3), Lasten decimal(28,3)"
SNAPSHOTS = "Jaar int, Gemeenten string, Provincie string, Gemeentegrootte string, Stedelijkheid int, Inwonertal bigint"


def groups(spark, rows):
    return spark.createDataFrame([(*r[:4], dec(r[4]), dec(r[5])) for r in rows], GROUPS)


def test_financial_position(spark):
    rows = [
        ("Aa", 2022, "A1 Grond", "Ultimo", 100),
        ("Aa", 2023, "A1 Grond", "Primo", 90),
        ("Aa", 2023, "A1 Grond", "Ultimo", 120),
        ("Aa", 2023, "A1 Grond", "M2.1", 999),
        ("Aa", 2023, "P1 Eigen vermogen", "Ultimo", 40),
        ("Aa", 2023, "P10 Overig", "Ultimo", 10),
        ("Aa", 2023, "P3 Lang", "Ultimo", 50),
        ("Aa", 2023, "P4 Kort", "Ultimo", 20),
        ("Aa", 2023, "P5 Overlopend", "Ultimo", None),
        ("Aa", 2023, "0.1 Bestuur", "B1.1", 140),
        ("Aa", 2023, "0.1 Bestuur", "Ultimo", 5),
        ("Bb", 2023, "0.1 Bestuur", "B1.1", 140),
        ("Cc", 2021, "A1 Grond", "Ultimo", 7),
        ("Cc", 2023, "A1 Grond", "Primo", 7),
    ]
    schema = "Gemeenten string, Jaar int, TaakveldBalanspost string, Categorie string, k_2ePlaatsing_2 decimal(18,3)"
    accounts = spark.createDataFrame([(*r[:4], dec(r[4])) for r in rows], schema)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in position.financial_position(accounts).collect()}
    assert got == {
        ("Aa", 2022): (0, 100, 0, None, None, None, None, 100, None),
        ("Aa", 2023): (90, 120, 120, 40, 70, pytest.approx(1 / 3), 0.5, 0, -10),
        ("Cc", 2021): (0, 7, 0, None, None, None, None, 7, None),
        ("Cc", 2023): (7, 0, 0, None, None, None, None, 0, None),
    }


def test_forecast_accuracy_leaves_the_forecast_year_out(spark):
    restated = groups(
        spark,
        [
            (2020, "Begroting", "Aa", "G", 0, 100), (2020, "Jaarrekening", "Aa", "G", 9, 110),
            (2021, "Begroting", "Aa", "G", 0, 100), (2021, "Jaarrekening", "Aa", "G", 9, 120),
            (2021, "Begroting", "Bb", "G", 1, 100), (2021, "Jaarrekening", "Bb", "G", 1, 500),
            (2022, "Begroting", "Aa", "G", 0, 100),
        ],
    )
    got = {r["Jaar"]: (r["Categorie"], r["n_cases"], r["forecast_error"], r["budget_error"]) for r in estimates.forecast_accuracy(restated).collect()}
    assert got == {
        "2020": ("Lasten", 1, pytest.approx(10 / 110), pytest.approx(10 / 110)),
        "2021": ("Lasten", 1, pytest.approx(10 / 120), pytest.approx(20 / 120)),
    }


def test_expected_spending_is_the_least_squares_fit(spark):
    rng = np.random.default_rng(5)
    urban = [1, 1, 1, 1, 2, 2, 2, 3, 4, 4]
    people = [900, 4000, 25_000, 70_000, 1200, 1200, 30_000, 5000, 800, 800]
    spent = rng.integers(100, 9000, 10).tolist()
    names_ = [f"G{i}" for i in range(10)]
    rows = groups(spark, [(2023, "Begroting", n, "G", 0, s) for n, s in zip([*names_, "Zonder", "Leeg"], [*spent, 5, 5])])
    snaps = [(2023, n, "P", "K", u, p) for n, u, p in zip([*names_, "Zonder", "Leeg"], [*urban, None, 1], [*people, 100, 0])]
    got = {r["Gemeenten"]: r for r in norms.expected_spending(rows, spark.createDataFrame(snaps, SNAPSHOTS)).collect()}
    y = 1000 * np.array(spent) / np.array(people)
    x = np.column_stack([np.ones(10), np.log(people), *[np.array(urban) == u for u in (1, 2, 3, 4)]]).astype(float)
    fitted = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    assert set(got) == set(names_)
    for name, actual, value in zip(names_, y, fitted):
        row = got[name]
        assert row["n_municipalities"] == 10 and row["per_inwoner"] == pytest.approx(actual)
        assert row["expected"] == pytest.approx(value, abs=0.006)
        assert row["ratio"] == (pytest.approx(row["per_inwoner"] / row["expected"]) if row["expected"] > 0 else None)


@pytest.mark.parametrize("times", [1, 3])
def test_suspect_figures_lie_outside_both_ranges(spark, times):
    years = [(year, "Begroting", "Ee", "G", 0, 12 * times) for year in range(2019, 2023)]
    peers = [(2023, "Begroting", n, "G", 0, v * times) for n, v in zip(("Aa", "Bb", "Cc", "Dd", "Ee"), (10, 11, 12, 13, 100))]
    # Far outside its peers, yet as in its own other years.
    steady = [(year, "Begroting", "Ff", "H", 0, 500 * times) for year in (2022, 2023)]
    others = [(2023, "Begroting", n, "H", 0, times) for n in ("Aa", "Bb", "Cc", "Dd", "Ee")]
    snaps = [(year, n, "P", "K", 1, 1000) for year in range(2019, 2024) for n in ("Aa", "Bb", "Cc", "Dd", "Ee", "Ff")]
    found = norms.suspect_figures(groups(spark, years + peers + steady + others), spark.createDataFrame(snaps, SNAPSHOTS)).collect()
    assert [tuple(r) for r in found] == [(2023, "Begroting", "Ee", "G", "Lasten", *(pytest.approx(v * times) for v in (100, 8, 16, 12, 12)))]


def test_merger_effects(spark):
    rules = crosswalk(spark, [(1, "T", 2019, 1, "T", 1), (1, "T", 2019, 2, "S", 1)])
    spent = {
        "T": {2018: 100, 2019: 60, 2020: 130, 2021: 150},
        "C": {2018: 10, 2020: 10, 2021: 12},
        "Gap": {2018: 10, 2020: 50},
        "Small": {2018: 1, 2020: 9, 2021: 9},
    }
    expense = spark.createDataFrame([(n, y, "G", dec(v)) for n, of in spent.items() for y, v in of.items()], "Gemeenten string, Jaar int, Taakveld string, Lasten decimal(28,3)")
    # S delivered nothing in 2019, so T's 2019 is not whole.
    delivered = spark.createDataFrame([("T", 2018), ("T", 2019), ("S", 2018), ("T", 2020)], "Gemeenten string, Jaar int")
    classes = static_classes(spark, [("T", "P", "groot", 1), ("C", "P", "groot", 1), ("Gap", "P", "groot", 1), ("Small", "P", "klein", 1)])
    (row,) = mergers.merger_effects(expense, delivered, rules, classes).collect()
    assert tuple(row) == (1, "T", 2019, "G", 1, 2, 100, 140, pytest.approx(1.4), 1, pytest.approx(1.1), pytest.approx(1.4 / 1.1))


def test_municipality_names(spark):
    composed, decomposed, plain = "S\u00fbd", "Su\u0302d", "SUD"
    ledger = lines(spark, [(f, n, "0.1 Bestuur", "L1.1", 1) for f, n in (
        ("2017000.csv", composed), ("2018000.csv", decomposed), ("2019000.csv", plain), ("2019000.csv", "Berg"), ("2019000.csv", "Bërg"),
    )])
    snapshots = yearly_classes(spark, [(f"{y}.csv", n, "P", "K", 1, "1") for y, n in ((2018, plain), (2020, decomposed), (2020, "Berg"))])
    classes = static_classes(spark, [("berg", "P", "K", 1)])
    rules = crosswalk(spark, [(1, "Oud", 2019, 1, "Berg", 1)])
    got = {r["spelling"]: tuple(r)[1:] for r in names.municipality_names(ledger, snapshots, classes, rules).collect()}
    assert got == {
        composed: (composed, 3, True, False, False, False),
        decomposed: (composed, 3, True, True, False, False),
        plain: (composed, 3, True, True, False, False),
        # One file has both, so they are two municipalities, and other capitals make a third.
        "Berg": ("Berg", 1, True, True, False, True),
        "Bërg": ("Bërg", 1, True, False, False, False),
        "berg": ("berg", 1, False, False, True, False),
        "Oud": ("Oud", 1, False, False, False, True),
    }
