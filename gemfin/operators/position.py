"""The balance-sheet position of municipalities, from the opening and closing balances in their accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gemfin.functions import INCOME_PREFIX, conditional_sum, is_balance_sheet, starts_with_any
from gemfin.operators.measures import DEFAULT_AMOUNT, task_measures_cte
from gemfin.sources.ledger import CURRENT_LEDGER_CTE
from gemfin.sql_parts import with_ctes

OPENING, CLOSING = "Primo", "Ultimo"
ASSETS, LIABILITIES = "A", "P"
# Tasks of equity, and those of long-term debt, short-term debt and accrued liabilities.
EQUITY_PREFIXES = ("P1 ",)
DEBT_PREFIXES = ("P3 ", "P4 ", "P5 ")
_MONEY = "decimal(28,3)"


def positive_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when either is null or the denominator is not above 0."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def financial_position(accounts: DataFrame, amount: str = DEFAULT_AMOUNT) -> DataFrame:
    """Assets, equity, debt, solvency and debt against income per municipality and year, with two checks.

    ``accounts`` holds current-ledger rows of annual accounts. ``balance_gap`` is what assets and
    liabilities differ by, ``opening_gap`` what the opening assets differ by from the closing ones a year
    earlier. Equity and debt are null where no such balance was delivered; other sums are then 0.
    """
    task, category = F.col("TaakveldBalanspost"), F.col("Categorie")
    balance = is_balance_sheet(task) & category.isin(OPENING, CLOSING)
    income = ~is_balance_sheet(task) & category.startswith(INCOME_PREFIX)
    closing = category == CLOSING

    def closing_balance(prefixes: tuple[str, ...]) -> Column:
        return F.sum(F.when(closing & starts_with_any(task, prefixes), F.coalesce(F.col(amount), F.lit(0).cast("decimal(1,0)"))))

    sums = {
        "opening_assets": conditional_sum(amount, (category == OPENING) & task.startswith(ASSETS)),
        "closing_assets": conditional_sum(amount, closing & task.startswith(ASSETS)),
        "closing_liabilities": conditional_sum(amount, closing & task.startswith(LIABILITIES)),
        "equity": closing_balance(EQUITY_PREFIXES),
        "debt": closing_balance(DEBT_PREFIXES),
        "income": conditional_sum(amount, income),
    }
    years = (
        accounts.where(balance | income)
        .groupBy("Gemeenten", "Jaar")
        .agg(F.max(balance).alias("has_balance"), *[c.cast(_MONEY).alias(name) for name, c in sums.items()])
        .where("has_balance")
    )
    series = Window.partitionBy("Gemeenten").orderBy("Jaar")
    year_before = F.when(F.lag("Jaar").over(series) == F.col("Jaar") - 1, F.lag("closing_assets").over(series))
    return years.select(
        "Gemeenten", "Jaar", "opening_assets", "closing_assets", "closing_liabilities", "equity", "debt",
        positive_ratio(F.col("equity"), F.col("closing_liabilities")).alias("solvency"),
        positive_ratio(F.col("debt"), F.col("income")).alias("debt_to_income"),
        (F.col("closing_assets") - F.col("closing_liabilities")).cast(_MONEY).alias("balance_gap"),
        (F.col("opening_assets") - year_before).cast(_MONEY).alias("opening_gap"),
    )


# Reference SQL (DuckDB): opening and closing balances of annual accounts, with solvency and debt ratios.
FINANCIAL_POSITION_SQL = with_ctes(CURRENT_LEDGER_CTE, task_measures_cte()) + """,
balances AS (
  SELECT Gemeenten, Jaar, TaakveldBalanspost AS task, Categorie = 'Ultimo' AS closing, COALESCE(k_2ePlaatsing_2, 0) AS v
  FROM current_ledger
  WHERE Document = 'Jaarrekening' AND left(TaakveldBalanspost, 1) IN ('A', 'P') AND Categorie IN ('Primo', 'Ultimo')),
years AS (
  SELECT Gemeenten, Jaar,
         COALESCE(SUM(v) FILTER (NOT closing AND task LIKE 'A%'), 0) AS opening_assets,
         COALESCE(SUM(v) FILTER (closing AND task LIKE 'A%'), 0) AS closing_assets,
         COALESCE(SUM(v) FILTER (closing AND task LIKE 'P%'), 0) AS closing_liabilities,
         SUM(v) FILTER (closing AND task LIKE 'P1 %') AS equity,
         SUM(v) FILTER (closing AND left(task, 3) IN ('P3 ', 'P4 ', 'P5 ')) AS debt
  FROM balances GROUP BY ALL),
income AS (SELECT Gemeenten, Jaar, SUM(Baten) AS income FROM task_measures WHERE Document = 'Jaarrekening' GROUP BY ALL)
SELECT y.*,
       CASE WHEN y.closing_liabilities > 0 THEN CAST(y.equity AS DOUBLE) / CAST(y.closing_liabilities AS DOUBLE) END AS solvency,
       CASE WHEN income > 0 THEN CAST(y.debt AS DOUBLE) / CAST(income AS DOUBLE) END AS debt_to_income,
       y.closing_assets - y.closing_liabilities AS balance_gap, y.opening_assets - b.closing_assets AS opening_gap
FROM years y LEFT JOIN income USING (Gemeenten, Jaar)
LEFT JOIN years b ON b.Gemeenten = y.Gemeenten AND b.Jaar = y.Jaar - 1"""
