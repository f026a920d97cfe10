"""Column-level helpers: prefix tests, exact sums, safe ratios and file-name parsing."""

from gemfin.functions.columns import (
    BALANCE_SHEET_PREFIXES,
    EXPENSE_PREFIX,
    INCOME_PREFIX,
    code_of_extract,
    conditional_sum,
    exact_sum,
    fail_when,
    is_balance_sheet,
    null_safe_differs,
    parse_decimal_comma_integer,
    per_inhabitant,
    safe_ratio,
    starts_with_any,
    to_double,
    year_of_extract,
    year_of_snapshot,
)

__all__ = [
    "BALANCE_SHEET_PREFIXES",
    "EXPENSE_PREFIX",
    "INCOME_PREFIX",
    "code_of_extract",
    "conditional_sum",
    "exact_sum",
    "fail_when",
    "is_balance_sheet",
    "null_safe_differs",
    "parse_decimal_comma_integer",
    "per_inhabitant",
    "safe_ratio",
    "starts_with_any",
    "to_double",
    "year_of_extract",
    "year_of_snapshot",
]
