"""Near-duplicate documents by SetSketch registers over word shingles.

A register keeps, for one hash function, the smallest hash value of a document's shingles on an
exponential scale. Registers of merged sets are the larger ones of both, and similar sets agree in
many of them. Bands of registers gather candidates. The likelihood of how two documents' registers
compare estimates their similarity where many candidates meet, and exact shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from gemfin.llm.bitfilter import build_filter, passes
from gemfin.llm.linking import bands, linked_components, minima
from gemfin.llm.textcodes import TextCodes, mixed, slices, window_hashes
from gemfin.session import ensure_checkpoint_dir

#: With five rows a band, 30 bands miss fewer than one in 100,000 pairs at a similarity of 0.8.
BAND_ROWS = 5
BANDS = 30
BASE = 1.02
#: Pairs are checked on full sets unless the estimate lies this far below the threshold, five standard errors.
MARGIN = 0.17


def shingle_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``size``-word shingles of each text, in ascending order, and their number.

    Words are runs without white space, A-Z lower-cased. A text with fewer words is one shingle.
    """
    batch = TextCodes(texts, lower_ascii=True)
    starts, ends = batch.words()
    owners, hashes = batch.text_of(starts), batch.span_hashes(starts, ends)
    n_words = np.bincount(owners, minlength=len(texts))
    windows = window_hashes(hashes, size)
    inside = np.flatnonzero(owners[: len(windows)] == owners[size - 1 :]) if len(windows) else np.zeros(0, np.int64)
    parts, part_owners = [windows[inside]], [owners[inside]]
    begins = np.cumsum(n_words) - n_words
    for n in range(1, size):
        short = np.flatnonzero(n_words == n)
        whole = window_hashes(hashes, n)
        parts.append(whole[begins[short]])
        part_owners.append(short)
    values, whose = np.concatenate(parts), np.concatenate(part_owners)
    order = np.lexsort((values, whose))
    values, whose = values[order], whose[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (whose[1:] != whose[:-1])
    return values[new], np.bincount(whose[new], minlength=len(texts))


def registers(smallest: np.ndarray) -> np.ndarray:
    """The exponential scale of minimum hashes: equal hashes and those close in ratio share a value."""
    uniform = (smallest >> np.uint64(11)).astype(np.float64) / 2.0**53
    waiting = -np.log1p(-np.minimum(uniform, 1 - 2.0**-53))
    return np.clip(1 - np.log(np.maximum(waiting, 2.0**-60)) / np.log(BASE) + 500, 0, 32_000).astype(np.int16)


def estimated_similarity(first: np.ndarray, second: np.ndarray, n_first: np.ndarray, n_second: np.ndarray) -> np.ndarray:
    """The Jaccard similarity under which the registers of two sets of known size compare as they do, most likely."""
    m = first.shape[1]
    above, below = (first > second).sum(axis=1)[:, None], (first < second).sum(axis=1)[:, None]
    u = (n_first / (n_first + n_second))[:, None]
    v = 1 - u
    tried = np.linspace(0, 1, 101) * np.minimum(u / v, v / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    more, less = chance(u - v * tried), chance(v - u * tried)
    tiny = 1e-12
    fit = above * np.log(more + tiny) + below * np.log(less + tiny) + (m - above - below) * np.log(np.maximum(1 - more - less, 0) + tiny)
    return tried[np.arange(len(tried)), fit.argmax(axis=1)]


def sketch_documents(docs: DataFrame, size: int) -> DataFrame:
    """Per document: id, n_shingles, two hashes of the whole set, its registers and their bands."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch.text.tolist(), batch.id.to_numpy()
            for part in slices(texts):
                values, counts = shingle_sets(texts[part], size)
                owners = np.repeat(np.arange(len(counts)), counts)
                whole = np.zeros((2, len(counts)), np.uint64)
                np.add.at(whole[0], owners, mixed(values))
                np.add.at(whole[1], owners, mixed(values ^ np.uint64(0x5DEECE66D1234567)))
                kept = registers(minima(values, counts, BANDS * BAND_ROWS))
                yield pd.DataFrame({
                    "id": ids[part], "n_shingles": counts, "key": whole[0].view(np.int64), "key2": whole[1].view(np.int64),
                    "registers": [r.tobytes() for r in kept], "bands": list(bands(kept, BAND_ROWS)),
                })

    return docs.select("id", "text").mapInPandas(sketch, "id long, n_shingles long, key long, key2 long, registers binary, bands array<long>")


def sets_of(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The full shingle sets (id, items) of the documents in ``ids``. Texts stay where they are read; only sets are moved."""
    wanted = build_filter(ids.select(F.xxhash64("id").alias("hash")), "hash")

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chosen = batch[passes(wanted, batch.hash.to_numpy(np.int64).view(np.uint64))]
            texts = chosen.text.tolist()
            for part in slices(texts):  # none when no row has passed
                values, counts = shingle_sets(texts[part], size)
                items = np.split(values.view(np.int64), np.cumsum(counts)[:-1])
                yield pd.DataFrame({"id": chosen.id.to_numpy()[part], "items": items})

    sets = docs.select("id", F.xxhash64("id").alias("hash"), "text").mapInPandas(collect, "id long, items array<long>")
    return sets.join(ids, "id", "left_semi")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their shingles' intersection is at least ``percent`` percent of the
    union. ``component_id`` is the smallest id that links reach, and the document with that id is
    kept. Null texts and texts without words have no shingles and no links. Ids must be unique.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = sketch_documents(named, size).checkpoint()
    filled = sketches.where("n_shingles > 0")
    # Equal sets are similar to the same others, so one document stands for them.
    equal = filled.groupBy("key", "key2").agg(F.min("id").alias("id")).checkpoint()
    distinct = filled.join(equal.select("id"), "id", "left_semi")
    compared = filled.select("id", "n_shingles", "registers")

    @F.pandas_udf("double")
    def estimate(r: pd.Series, s: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
        pair = [np.frombuffer(b"".join(x), np.int16).reshape(len(x), -1) for x in (r, s)]
        return pd.Series(estimated_similarity(*pair, n.to_numpy(), m.to_numpy()) if len(r) else np.zeros(0))

    def likely(pairs: DataFrame) -> DataFrame:
        both = pairs.join(compared.toDF("a", "n", "r"), "a").join(compared.toDF("b", "m", "s"), "b")
        # Sets whose sizes differ too much can't be similar.
        both = both.where(100 * F.least("n", "m") >= percent * F.greatest("n", "m"))
        return both.where(estimate("r", "s", "n", "m") >= percent / 100 - MARGIN).select("a", "b")

    found = linked_components(distinct, lambda ids: sets_of(named, ids, size), percent, likely)
    classes = equal.join(found, "id", "left").select("key", "key2", F.coalesce("component", "id").alias("component_id"))
    # Documents without shingles have a key of zeros that no class holds.
    return sketches.select("id", "n_shingles", "key", "key2").join(classes, ["key", "key2"], "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"),
    )
