"""Small hand-built inputs in the landed-table layout."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from gemfin.sources.tables import (
    BOUNDARY_CHANGES_SCHEMA,
    DOCUMENT_TYPES_SCHEMA,
    LEDGER_LINES_SCHEMA,
    TASK_GROUPS_SCHEMA,
    YEARLY_CLASSES_SCHEMA,
)

T0 = dt.datetime(2023, 1, 10, 9, 0, 0)


def dec(v):
    return None if v is None else Decimal(str(v))


def lines(spark, rows):
    """rows: (source_file, Gemeenten, task, category, amount[, delivery_id[, loaded_at[, first_release]]])."""
    out = []
    for r in rows:
        source_file, name, task, cat, amount = r[:5]
        delivery = r[5] if len(r) > 5 else hash((source_file, name)) % 10**9
        loaded = r[6] if len(r) > 6 else T0
        first = r[7] if len(r) > 7 else amount
        out.append((source_file, name, task, cat, dec(first), dec(amount), delivery, loaded))
    return spark.createDataFrame(out, LEDGER_LINES_SCHEMA)


def document_types(spark):
    return spark.createDataFrame([("000", "Begroting"), ("005", "Jaarrekening")], DOCUMENT_TYPES_SCHEMA)


def task_groups(spark, rows):
    return spark.createDataFrame(rows, TASK_GROUPS_SCHEMA)


def crosswalk(spark, rows):
    """rows: (rule_no, target, last_year, edge_no, source, weight)."""
    return spark.createDataFrame([(a, b, c, d, e, dec(f)) for a, b, c, d, e, f in rows], BOUNDARY_CHANGES_SCHEMA)


def no_crosswalk(spark):
    return spark.createDataFrame([], BOUNDARY_CHANGES_SCHEMA)


def static_classes(spark, rows, with_population=True):
    if with_population:
        return spark.createDataFrame(rows, "Gemeenten string, Provincie string, Grootteklasse string, Inwoners bigint")
    return spark.createDataFrame(rows, "Gemeenten string, Provincie string, Grootteklasse string")


def yearly_classes(spark, rows):
    return spark.createDataFrame(rows, YEARLY_CLASSES_SCHEMA)


def collect_map(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}
