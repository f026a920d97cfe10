"""Reports over one small ledger, with results worked out by hand. All names and amounts are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from gemfin import jobs
from gemfin.plans.detail import detail_dataset
from gemfin.sources.classes import yearly_classes
from gemfin.sources.tables import LedgerTables
from tests import builders as b

JAN, FEB = dt.datetime(2020, 1, 5), dt.datetime(2020, 2, 5)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Aa delivers a budget twice, accounts, and next year's budget; Bb, split afterwards, one budget."""
    path = tmp_path_factory.mktemp("ledger")
    tables = {
        "iv3_lines": b.lines(spark, [
            ("2020000.csv", "Aa", "0.1 Bestuur", "L1.1", 100, 1, JAN),
            ("2020000.csv", "Aa", "0.1 Bestuur", "B1.1", 40, 1, JAN),
            ("2020000.csv", "Aa", "0.1 Bestuur", "L1.1", 120, 2, FEB),
            ("2020000.csv", "Aa", "0.1 Bestuur", "L1.1", 120, 2, FEB),
            ("2020000.csv", "Aa", "9.9 Overig", "L1.1", 5, 2, FEB, 4),
            ("2020005.csv", "Aa", "0.1 Bestuur", "L1.1", 150, 3, FEB),
            ("2021000.csv", "Aa", "0.1 Bestuur", "L1.1", 110, 4, FEB),
            ("2020000.csv", "Bb", "0.1 Bestuur", "L1.1", 200, 5, FEB),
        ]),
        "document_types": b.document_types(spark),
        "task_groups": b.task_groups(spark, [("G", "0.1")]),
        "boundary_changes": b.crosswalk(spark, [(1, "Cc", 2020, 1, "Bb", 0.4), (2, "Dd", 2020, 1, "Bb", 0.6)]),
        "municipality_classes": b.static_classes(spark, [("Aa", "P1", "klein", 1000), ("Aa", "P1", "klein", 1000), ("cc", "P1", "klein", 10)]),
        "yearly_classes": b.yearly_classes(spark, [
            ("2020.csv", "Aa", "P1", "klein", 1, "1000"), ("2020.csv", "Bb", "P1", "klein", 1, "2000,0"), ("2020.csv", "Ee", "P1", "klein", 1, "ca. 30"),
            ("2021.csv", "Aa", "P1", "klein", 1, "1000"), ("2021.csv", "Bb", "P1", "klein", 1, None),
        ]),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{path}/{name}.parquet")
    return str(path)


BUDGET, ACCOUNTS, TASK = "Begroting", "Jaarrekening", "0.1 Bestuur"

#: By report: which of its rows, the columns looked at, and their values.
EXPECTED = {
    "delivery_history": ("Gemeenten = 'Aa' and source_file = '2020000.csv'", "n_deliveries current_delivery_id current_rows landed_twice", [(2, 2, 2, True)]),
    "delivery_duplicates": ("true", "delivery_id n_rows n_distinct n_conflict_keys", [(2, 3, 2, 0)]),
    "redelivery_changes": ("true", "TaakveldBalanspost Categorie change old_amount new_amount", [
        (TASK, "B1.1", "removed", 40, None), (TASK, "L1.1", "revised", 100, 120), ("9.9 Overig", "L1.1", "added", None, 5),
    ]),
    "release_differences": ("true", "Jaar Document Gemeenten n_changed first_total second_total", [(2020, BUDGET, "Aa", 1, 124, 125)]),
    "ledger_file_totals": ("Jaar = 2020", "Document n_municipalities n_rows n_null baten lasten", [(BUDGET, 2, 3, 0, 0, 325), (ACCOUNTS, 1, 1, 0, 0, 150)]),
    "class_duplicates": ("true", "origin Gemeenten n_rows n_distinct", [("static", "Aa", 2, 1)]),
    "population_parse_issues": ("true", "Jaar Gemeenten issue parsed", [(2020, "Ee", "invalid", None), (2020, "Bb", "decimal_comma", 2000), (2021, "Bb", "missing", None)]),
    "split_weight_totals": ("true", "source n_targets weight_total", [("Bb", 2, 1)]),
    # The first rule moves 0.4 of Bb; one by one, nothing is left for the second.
    "sequential_losses": ("true", "Gemeenten active_weight effective_weight lost_baten lost_lasten", [("Bb", 1, pytest.approx(0.4), 0, 120)]),
    "restatement_contributions": ("true", "source target baten lasten", [("Bb", "Cc", 0, 80), ("Bb", "Dd", 0, 120)]),
    "unmapped_task_codes": ("true", "TaakveldBalanspost n_files n_municipalities baten lasten", [("9.9 Overig", 1, 1, 0, 5)]),
    # Aa's accounts of 2020 were 150 / 120 of the budget.
    "accounts_forecast": ("true", "Gemeenten Jaar n_years baten_ratio lasten_ratio lasten saldo", [
        ("Aa", "2021", 1, None, 1.25, 137.5, None), ("Cc", "2020", 0, None, None, None, None), ("Dd", "2020", 0, None, None, None, None),
    ]),
    "unmatched_class_names": ("true", "Gemeenten n_rows candidate", [("Cc", 3, "cc"), ("Dd", 3, None)]),
    "budget_vs_accounts": ("Categorie = 'Lasten' and Stand = 'Totaal' and level = 'municipality'", "Gemeenten Jaar begroting jaarrekening difference ratio", [
        ("Aa", "2020", 120, 150, 30, 1.25), ("Aa", "2021", 110, None, None, None), ("Cc", "2020", 80, None, None, None), ("Dd", "2020", 120, None, None, None),
    ]),
    "year_over_year_change": ("Categorie = 'Lasten' and Stand = 'Totaal' and level = 'country' and Document = 'Begroting'", "Jaar Waarde previous change", [
        ("2020", 320, None, None), ("2021", 110, 320, -210),
    ]),
    # Bb, 200 of the budgets' 320, has no accounts yet: 150 / (1 - 200 / 320).
    "grossed_up_totals": ("level = 'country' and Jaar = 2020", "Document n_missing lasten lasten_estimate", [(BUDGET, 0, 320, 320), (ACCOUNTS, 1, 150, pytest.approx(400))]),
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(spark, folder, name):
    condition, columns, rows = EXPECTED[name]
    got = [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in getattr(jobs, name)(spark, folder).where(condition).select(*columns.split()).collect()]
    assert len(got) == len(rows)
    assert all(row in got for row in rows)


def test_missing_class_snapshot_fails(spark, folder):
    """The detail dataset stops when a year has no snapshot at all, and doesn't drop that year's rows."""
    t = LedgerTables(spark, folder)
    only_2020 = yearly_classes(t.yearly_classes).where("Jaar = 2020")
    with pytest.raises(Exception, match="snapshot"):
        detail_dataset(t.iv3_lines, t.document_types, only_2020).collect()
