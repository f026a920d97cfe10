"""A fixed-size bit filter that lets Python tasks skip rows before a join.

It has one bit for every value of a hash's leading bits. A set bit may stand for other hashes too,
so what passes is still joined; with more keys more rows pass, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

FILTER_BITS = 26
BLOCK_BYTES = 1 << 14


def build_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """The filter of a column of 64-bit hashes.

    Bits are gathered in words of 64, so at most 16 MB reach the Spark driver, however many hashes
    there are.
    """
    bits = hashes.select(F.shiftrightunsigned(column, 64 - FILTER_BITS).alias("bit"))
    value = F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))"))
    filled = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(value.alias("value")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), "<i8")
    out[filled["word"].to_numpy()] = filled["value"].to_numpy()
    return out.view(np.uint8)


def passes(bit_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit hashes may be in the filter."""
    bits = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bit_filter[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1


def build_repeat_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """The filter of all hashes that occur at least twice in a column of arrays of 64-bit hashes.

    Each task marks what it has seen once and twice. The marks are merged block by block, so no row
    is made for a hash, and at most the filter's 8 MB reach the Spark driver.
    """

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = np.zeros((2, 1 << (FILTER_BITS - 3)), np.uint8)
        for batch in batches:
            values = np.concatenate([np.zeros(0, np.int64), *batch[column]]).view(np.uint64)
            bits, times = np.unique(values >> np.uint64(64 - FILTER_BITS), return_counts=True)
            new = np.zeros_like(once)
            for target, chosen in ((new, bits), (twice, bits[times > 1])):
                np.bitwise_or.at(target, (chosen >> np.uint64(3)).astype(np.int64), np.uint8(1) << (chosen & np.uint64(7)).astype(np.uint8))
            twice |= once & new
            once |= new
        blocks = np.flatnonzero(once.reshape(-1, BLOCK_BYTES).any(axis=1))
        parts = [[x.reshape(-1, BLOCK_BYTES)[b].tobytes() for b in blocks] for x in (once, twice)]
        yield pd.DataFrame({"block": blocks, "once": parts[0], "twice": parts[1]})

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        once, twice = np.zeros((2, BLOCK_BYTES), np.uint8)
        for new, repeated in zip(group.once, group.twice):
            new = np.frombuffer(new, np.uint8)
            twice |= np.frombuffer(repeated, np.uint8) | (once & new)
            once |= new
        return pd.DataFrame({"block": group.block[:1], "bits": [twice.tobytes()]})

    marked = hashes.select(column).mapInPandas(marks, "block long, once binary, twice binary")
    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8).reshape(-1, BLOCK_BYTES)
    for row in marked.groupBy("block").applyInPandas(merge, "block long, bits binary").collect():
        out[row.block] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)
