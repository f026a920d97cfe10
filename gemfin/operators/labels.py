"""Task labels within one extract: prefix absorption, label totals, overlaps and counts.

In the detail dataset a task label ``L`` of a file sums every task of that
file whose label starts with ``L`` (itself included), so ``2.1 Roads`` also
absorbs ``2.1 Roads and bridges``, which keeps its own row too. With
``match="exact"`` a label sums only its own tasks.

The prefix relation is found on the distinct labels of each file: every label
is expanded into its own prefixes and equi-joined with the file's labels. No
nested-loop or self-join over fact rows is needed, and the fact rows join the
resulting small map on an equality key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gemfin.functions.frames import bounded_broadcast

FILE_KEY = ["Jaar", "Document"]
PREFIX = "prefix"
EXACT = "exact"


def file_labels(rows: DataFrame, label: str = "TaakveldBalanspost") -> DataFrame:
    """Distinct (Jaar, Document, label) of the given rows."""
    return rows.select(*FILE_KEY, label).distinct()


def label_prefix_map(labels: DataFrame, match: str = PREFIX, label: str = "TaakveldBalanspost") -> DataFrame:
    """(Jaar, Document, label, Taakveld) where Taakveld is a label of the same file that ``label`` starts with."""
    if match == EXACT:
        return labels.withColumn("Taakveld", F.col(label))
    if match != PREFIX:
        raise ValueError(f"unknown label match {match!r}")
    candidates = labels.select(
        *FILE_KEY,
        label,
        F.explode(F.sequence(F.lit(0), F.length(label))).alias("_len"),
    ).select(*FILE_KEY, label, F.substring(F.col(label), 1, F.col("_len")).alias("Taakveld"))
    return candidates.join(labels.select(*FILE_KEY, F.col(label).alias("Taakveld")), [*FILE_KEY, "Taakveld"])


def label_totals_exact(measures: DataFrame, match: str = PREFIX, labels: DataFrame | None = None) -> DataFrame:
    """Exact Baten and Lasten per (Jaar, Document, Gemeenten, Taakveld = label).

    ``labels`` lists the (Jaar, Document, TaakveldBalanspost) of each file; by default those of
    the measures themselves.
    """
    mapping = bounded_broadcast(label_prefix_map(file_labels(measures) if labels is None else labels, match))
    return (
        measures.join(mapping, [*FILE_KEY, "TaakveldBalanspost"])
        .groupBy(*FILE_KEY, "Gemeenten", "Taakveld")
        .agg(F.sum("Baten").alias("Baten"), F.sum("Lasten").alias("Lasten"))
    )


def label_usage(ledger: DataFrame) -> DataFrame:
    """Per (Jaar, Document, label): distinct municipalities and distinct rows in the current extract."""
    return ledger.groupBy(*FILE_KEY, "TaakveldBalanspost").agg(
        F.count_distinct("Gemeenten").alias("n_municipalities"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def prefix_overlaps(labels_with_counts: DataFrame) -> DataFrame:
    """Pairs of distinct labels of one file where the long one starts with the short one.

    Input: (Jaar, Document, TaakveldBalanspost, n) rows; output carries both labels' counts.
    """
    labels = labels_with_counts.select(*FILE_KEY, "TaakveldBalanspost")
    mapping = label_prefix_map(labels).where(F.col("Taakveld") != F.col("TaakveldBalanspost"))
    counts = labels_with_counts.select(*FILE_KEY, "TaakveldBalanspost", "n")
    return (
        mapping.select(*FILE_KEY, F.col("Taakveld").alias("short_label"), F.col("TaakveldBalanspost").alias("long_label"))
        .join(counts.withColumnsRenamed({"TaakveldBalanspost": "short_label", "n": "n_short"}), [*FILE_KEY, "short_label"])
        .join(counts.withColumnsRenamed({"TaakveldBalanspost": "long_label", "n": "n_long"}), [*FILE_KEY, "long_label"])
    )
