"""Column expressions shared by the ledger operators.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F

# Income categories start with this letter, expense categories with the other.
INCOME_PREFIX = "B"
EXPENSE_PREFIX = "L"
# Task codes starting with these letters are balance-sheet items (assets, liabilities).
BALANCE_SHEET_PREFIXES = ("A", "P")

# A ledger extract file is named <year><document code>.csv, e.g. 2017000.csv.
EXTRACT_FILE_PATTERN = r"^([0-9]{4})([0-9]{3})\.csv\z"
# A yearly class snapshot file is named <year>.csv.
SNAPSHOT_FILE_PATTERN = r"^([0-9]{4})\.csv\z"


def _zero() -> Column:
    """A decimal zero that widens to the type of the sum it stands in for."""
    return F.lit(0).cast("decimal(1,0)")


def col_of(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def starts_with_any(c: str | Column, prefixes: tuple[str, ...]) -> Column:
    """Literal, case-sensitive prefix test against several prefixes."""
    c = col_of(c)
    return reduce(lambda a, b: a | b, [c.startswith(p) for p in prefixes])


def is_balance_sheet(task: str | Column = "TaakveldBalanspost") -> Column:
    return starts_with_any(task, BALANCE_SHEET_PREFIXES)


def exact_sum(c: str | Column) -> Column:
    """Sum that treats nulls as 0 and gives 0, not null, for an empty or all-null group."""
    return F.coalesce(F.sum(col_of(c)), _zero())


def conditional_sum(amount: str | Column, condition: Column) -> Column:
    """Exact sum of ``amount`` over rows meeting ``condition``; 0 when there are none."""
    return F.coalesce(F.sum(F.when(condition, col_of(amount))), _zero())


def to_double(c: str | Column) -> Column:
    return col_of(c).cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when either is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))


def per_inhabitant(total: Column, population: Column) -> Column:
    """Amount in EUR 1,000 turned into euros per inhabitant; the total is made double first."""
    return safe_ratio(F.lit(1000.0) * total.cast("double"), population)


def year_of_extract(source_file: str | Column = "source_file") -> Column:
    """Year of a ledger extract file name, or null when the name is malformed."""
    return F.regexp_extract(col_of(source_file), EXTRACT_FILE_PATTERN, 1).try_cast("int")


def code_of_extract(source_file: str | Column = "source_file") -> Column:
    """Document code (000, 005) of a ledger extract file name, or null when malformed."""
    code = F.regexp_extract(col_of(source_file), EXTRACT_FILE_PATTERN, 2)
    return F.when(code != "", code)


def year_of_snapshot(source_file: str | Column = "source_file") -> Column:
    return F.regexp_extract(col_of(source_file), SNAPSHOT_FILE_PATTERN, 1).try_cast("int")


def parse_decimal_comma_integer(text: str | Column) -> Column:
    """Population text with an optional decimal comma (``12345`` or ``12345,0``) as bigint.

    Null, empty or any other text gives null.
    """
    t = col_of(text)
    valid = t.rlike(r"^[0-9]+(,[0-9]+)?\z")
    as_decimal = F.regexp_replace(t, ",", ".").try_cast("decimal(38,6)")
    return F.when(valid, as_decimal.try_cast("bigint"))


def fail_when(condition: Column, message: str) -> Column:
    """A filter predicate that is always true but raises when ``condition`` holds.

    Used inside ``where`` so the check runs as part of the plan and cannot be
    pruned away the way an unused projected column can.
    """
    return F.coalesce(F.when(condition, F.raise_error(F.lit(message))).cast("boolean"), F.lit(True))


def null_safe_differs(a: str | Column, b: str | Column) -> Column:
    """True when two values differ, a null differing from a number and two nulls being equal."""
    return ~col_of(a).eqNullSafe(col_of(b))

