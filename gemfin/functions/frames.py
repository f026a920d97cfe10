"""DataFrame-level helpers: a size-checked broadcast and dense row positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gemfin.session import ensure_checkpoint_dir

# Lookup tables derived from the ledger (label maps, delivery lists) are broadcast up to
# this size; larger ones are joined by shuffle.
MAX_BROADCAST_BYTES = 128 << 20


def bounded_broadcast(small: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """``small`` marked for broadcast when its values take at most ``max_bytes``, else unchanged.

    Text counts with its length, so long labels can't make a broadcast large unnoticed. The table
    is checkpointed to the session's shared checkpoint folder first, so its size is measured once
    and the join reads the stored rows instead of recomputing them.
    """
    ensure_checkpoint_dir(small.sparkSession)
    stored = small.checkpoint(eager=True)
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in small.schema if f.dataType.simpleString() == "string"]
    size = stored.agg(F.sum(sum(texts, F.lit(8 * (len(small.columns) + 1))))).first()[0] or 0
    return F.broadcast(stored) if size <= (MAX_BROADCAST_BYTES if max_bytes is None else max_bytes) else stored


def with_row_position(
    df: DataFrame, order_cols: list[str], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """``df`` with a dense 1-based position in ``order_cols`` order, computed without one big task.

    Rows are range-partitioned and sorted on ``order_cols`` and stored once (``checkpoint``),
    so the partitioning is fixed; each partition's row count (one row per partition) gives its
    offset, and the position is that offset plus the row number inside the partition. Only the
    per-partition counts, bounded by the number of partitions, pass through a single task.
    ``order_cols`` must identify rows uniquely for the positions to be deterministic.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(*order_cols)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.row_number().over(inside)).cast("bigint"))
        .drop("_part", "_offset")
    )
