"""Which rows a model learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

FOLDS = 5


def held_out(id_col: Column) -> Column:
    """True for the fifth of the documents that no model may learn from: crc32 of the id, modulo five, is zero."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def bounded_sample(rows: DataFrame, per_label: int, label: str = "label", key: str = "doc_id", max_labels: int = 10_000) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer.

    A row is taken by a hash of its key, against a share that follows from the label's count, so
    the choice is repeatable, needs no sort, and no label passes through one task. More than
    ``max_labels`` different labels are an error: such a column holds something else.
    """
    counts = rows.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_n_label"))
    few = counts.limit(max_labels + 1).collect()
    if len(few) > max_labels:
        raise ValueError(f"{label} has more than {max_labels} different values")
    known = rows.sparkSession.createDataFrame(few, counts.schema)
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return rows.join(F.broadcast(known), F.col(label) == F.col("_label")).where(draw * F.col("_n_label") < per_label).drop("_label", "_n_label")
