"""Income, expense and balance per municipality and task.

``Baten`` (income) sums the amounts of categories starting with ``B`` and
``Lasten`` (expense) those starting with ``L``; other categories add nothing,
but a task that only has them still yields a row of zeros. ``Saldo`` (balance)
is ``Baten - Lasten``. Sums stay exact decimals until the caller asks for
doubles, so every later rollup is exact too.

This is a conditional sum in one hash aggregation rather than a pivot on the
category followed by row sums: no job is needed to discover the category
values, and partial aggregation keeps a hot municipality or task spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gemfin.functions import EXPENSE_PREFIX, INCOME_PREFIX, conditional_sum, is_balance_sheet

MEASURES = ["Baten", "Lasten", "Saldo"]
DEFAULT_AMOUNT = "k_2ePlaatsing_2"
FILE_KEY = ["Jaar", "Document"]
# Current rows lie together by delivery. Summed per task with the delivery among the keys, they stay there.
DELIVERY_TASK_KEY = ("delivery_id", "Jaar", "Document", "Gemeenten", "TaakveldBalanspost")


def task_measures_exact(
    ledger: DataFrame,
    amount: str | Column = DEFAULT_AMOUNT,
    keys: tuple[str, ...] = ("Jaar", "Document", "Gemeenten", "TaakveldBalanspost"),
) -> DataFrame:
    """Exact Baten and Lasten per ``keys`` over non-balance-sheet tasks.

    ``ledger`` holds current-ledger rows (one per task and category). Balance-sheet
    tasks (codes starting ``A`` or ``P``) are filtered before aggregating, so the
    filter runs next to the scan.
    """
    rows = ledger.where(~is_balance_sheet("TaakveldBalanspost"))
    return rows.groupBy(*keys).agg(
        conditional_sum(amount, F.col("Categorie").startswith(INCOME_PREFIX)).alias("Baten"),
        conditional_sum(amount, F.col("Categorie").startswith(EXPENSE_PREFIX)).alias("Lasten"),
    )


def with_balance(df: DataFrame) -> DataFrame:
    """Add ``Saldo = Baten - Lasten``, exact to the seven decimals of weighted amounts."""
    exact = "decimal(34,7)"  # subtracting wider decimals would round
    return df.withColumn("Saldo", F.col("Baten").cast(exact) - F.col("Lasten").cast(exact))


def as_doubles(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cast the given exact measure columns to double, as the published tables carry them."""
    cols = columns or MEASURES
    return df.withColumns({c: F.col(c).cast("double") for c in cols})


def finish_measures(df: DataFrame) -> DataFrame:
    """Exact Baten/Lasten in, double Baten/Lasten/Saldo out."""
    return as_doubles(with_balance(df))


def unpivot_measures(
    df: DataFrame, ids: list[str], measures: list[str] | None = None
) -> DataFrame:
    """Turn measure columns into (Categorie, Waarde) rows."""
    return df.unpivot(ids, measures or MEASURES, "Categorie", "Waarde")


def task_measures_cte(amount: str = DEFAULT_AMOUNT) -> str:
    """Reference SQL (DuckDB) CTE ``task_measures`` over ``current_ledger``, exact decimals."""
    return f"""
task_measures AS (
  SELECT Jaar, Document, Gemeenten, TaakveldBalanspost,
         COALESCE(SUM(CASE WHEN starts_with(Categorie, 'B') THEN {amount} END), 0) AS Baten,
         COALESCE(SUM(CASE WHEN starts_with(Categorie, 'L') THEN {amount} END), 0) AS Lasten
  FROM current_ledger
  WHERE NOT (starts_with(TaakveldBalanspost, 'A') OR starts_with(TaakveldBalanspost, 'P'))
  GROUP BY Jaar, Document, Gemeenten, TaakveldBalanspost
)
"""


TASK_MEASURES_CTE = task_measures_cte()


def _task_measures_sql() -> str:
    from gemfin.sources.ledger import CURRENT_LEDGER_CTE

    return (
        "WITH " + CURRENT_LEDGER_CTE + "," + TASK_MEASURES_CTE
        + """SELECT Jaar, Document, Gemeenten, TaakveldBalanspost, CAST(Baten AS DOUBLE) AS Baten,
       CAST(Lasten AS DOUBLE) AS Lasten, CAST(Baten - Lasten AS DOUBLE) AS Saldo FROM task_measures"""
    )


# Reference SQL (DuckDB): income, expense and balance per municipality, task and file.
TASK_MEASURES_SQL = _task_measures_sql()


def amount_for_years(default: str = DEFAULT_AMOUNT, overrides: dict[int, str] | None = None, year: str = "Jaar"):
    """The amount column per ledger year: ``default`` except where ``overrides`` names another one.

    Returns ``(column, names)``: the amount as a Column and the stored columns it reads.
    """
    amount = F.col(default)
    names = {default}
    for y, other in (overrides or {}).items():
        amount = F.when(F.col(year) == y, F.col(other)).otherwise(amount)
        names.add(other)
    return amount, sorted(names)
