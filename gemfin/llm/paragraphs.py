"""Repeated paragraphs across documents, found by MinHash banding.

Each line with enough words is a paragraph, and so are the lines of a hard-wrapped block together.
Paragraphs whose minimum hashes agree on a band are compared on their full sets of word shingles,
and the links form clusters. The first paragraph of a cluster stays; all later ones can be removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from gemfin.llm.bitfilter import build_filter, passes
from gemfin.llm.linking import bands, linked_components, minima
from gemfin.llm.textcodes import TextCodes, slices, window_hashes
from gemfin.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
MIN_WORDS = SHINGLE_WORDS
#: Text is hard-wrapped at this width at most. Longer lines are paragraphs of their own.
WRAP_CHARS = 120
#: With four rows a band, 20 bands miss 0.003 % of the pairs at a similarity of 0.8 and fewer above.
BAND_ROWS = 4
BANDS = 20


class Paragraphs(NamedTuple):
    """Paragraphs of a batch: their text's index, their place in it, words, hash, and their shingles one after another.

    ``blocks`` is the start of the hard-wrapped block around a line, or else the paragraph's own start.
    ``single`` marks lines, and ``whole`` all that is no line of a wrapped block.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    blocks: np.ndarray
    single: np.ndarray
    whole: np.ndarray
    n_words: np.ndarray
    ids: np.ndarray
    shingles: np.ndarray
    sizes: np.ndarray


def wrapped_blocks(owners: np.ndarray, lengths: np.ndarray, first_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of each hard-wrapped block, from each line's text, length and first word's length.

    A block goes up to the next empty line. It is wrapped when no line but its last has room for the
    word that follows, at the width of the longest one. Empty lines have length 0.
    """
    filled = lengths > 0
    follows = np.concatenate([[False], filled[1:] & filled[:-1] & (owners[1:] == owners[:-1])])
    first = np.flatnonzero(filled & ~follows)
    if len(first) == 0:
        return first, first
    last = np.flatnonzero(filled & ~np.concatenate([follows[1:], [False]]))
    # Empty lines between two blocks count to the earlier one and change no maximum or minimum.
    width = np.maximum.reduceat(lengths, first)
    with_next = np.where(np.concatenate([follows[1:], [False]]), lengths + 1 + np.concatenate([first_words[1:], [0]]), np.iinfo(np.int64).max)
    wrapped = (last > first) & (width <= WRAP_CHARS) & (np.minimum.reduceat(with_next, first) > width)
    return first[wrapped], last[wrapped]


def split_paragraphs(texts: list[str | None], min_words: int) -> Paragraphs:
    """All lines and hard-wrapped blocks of at least ``min_words`` words; the hash and the shingles ignore the case of A-Z."""
    batch = TextCodes(texts, lower_ascii=True)
    word_starts, word_ends = batch.words()
    hashes = batch.span_hashes(word_starts, word_ends)
    starts, ends = batch.lines()
    first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    filled = last > first
    lengths, first_words = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    lengths[filled] = word_ends[last[filled] - 1] - starts[filled]
    first_words[filled] = (word_ends - word_starts)[first[filled]]
    top, bottom = wrapped_blocks(batch.text_of(starts), lengths, first_words)
    n_lines, n_blocks = len(starts), len(top)
    # Each line's block: the last one that begins at or before it, if it reaches that far.
    around = np.searchsorted(top, np.arange(n_lines), "right") - 1
    part = (around >= 0) & (np.arange(n_lines) <= np.append(bottom, -1)[around])
    blocks = np.concatenate([np.where(part, starts[np.append(top, 0)[around]], starts), starts[top]])
    single, whole = np.arange(n_lines + n_blocks) < n_lines, np.concatenate([~part, np.ones(n_blocks, bool)])
    starts, ends = np.concatenate([starts, starts[top]]), np.concatenate([ends, ends[bottom]])
    first, last = np.concatenate([first, first[top]]), np.concatenate([last, last[bottom]])
    long = last - first >= min_words
    starts, ends, blocks, single, whole, first, last = (x[long] for x in (starts, ends, blocks, single, whole, first, last))
    sizes = last - first - SHINGLE_WORDS + 1
    windows = window_hashes(hashes, SHINGLE_WORDS)
    places = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    owners = batch.text_of(starts)
    begins = batch.starts[owners]
    return Paragraphs(owners, starts - begins, ends - begins, blocks - begins, single, whole, last - first, batch.span_hashes(starts, ends), windows[places], sizes)


def repeated_paragraphs(docs: DataFrame, min_words: int = MIN_WORDS, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per later copy of a paragraph: where it lies and where its cluster first occurs.

    Columns: doc_id, start and stop (characters, stop exclusive), n_words, cluster, first_doc_id and
    first_start. Paragraphs are linked when their five-word shingles' intersection is at least
    ``percent`` percent of the union, and clusters follow links. Later copies of whole blocks come
    first; single lines of a wrapped block are listed only if the block itself is not. Null texts
    have no paragraphs; with no repeats the result is empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if min_words < SHINGLE_WORDS:
        raise ValueError(f"min_words must be at least {SHINGLE_WORDS}")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch.text.tolist(), batch.doc_id.to_numpy()
            for part in slices(texts):
                p = split_paragraphs(texts[part], min_words)
                yield pd.DataFrame({
                    "doc_id": ids[part][p.owners], "start": p.starts, "stop": p.ends, "block": p.blocks, "single": p.single, "whole": p.whole,
                    "n_words": p.n_words, "id": p.ids.view(np.int64),
                })

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Bands of each distinct paragraph. They are made anew whenever they are read, as they take more room than the text."""
        for batch in batches:
            texts = batch.text.tolist()
            for part in slices(texts):
                p = split_paragraphs(texts[part], min_words)
                if len(p.ids) == 0:
                    continue
                _, first = np.unique(p.ids, return_index=True)
                sizes = p.sizes[first]
                shingles = p.shingles[np.repeat((np.cumsum(p.sizes) - p.sizes)[first] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
                yield pd.DataFrame({"id": p.ids[first].view(np.int64), "bands": list(bands(minima(shingles, sizes, BANDS * BAND_ROWS), BAND_ROWS))})

    found = named.mapInPandas(find, "doc_id long, start long, stop long, block long, single boolean, whole boolean, n_words long, id long").checkpoint()
    sketches = named.select("text").mapInPandas(sketch, "id long, bands array<long>")

    def sets_of(ids: DataFrame) -> DataFrame:
        wanted = build_filter(ids, "id")

        def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                texts = batch.text.tolist()
                for part in slices(texts):
                    p = split_paragraphs(texts[part], min_words)
                    _, first = np.unique(p.ids, return_index=True)
                    first = first[passes(wanted, p.ids[first])]
                    ends = np.cumsum(p.sizes)
                    items = [np.unique(p.shingles[ends[i] - p.sizes[i] : ends[i]]).view(np.int64) for i in first]
                    if items:
                        yield pd.DataFrame({"id": p.ids[first].view(np.int64), "items": items})

        sets = named.select("text").mapInPandas(collect, "id long, items array<long>")
        return sets.join(ids, "id", "left_semi").dropDuplicates(["id"])

    clusters = linked_components(sketches, sets_of, percent)
    placed = found.join(clusters, "id", "left").withColumn("cluster", F.coalesce("component", "id")).checkpoint()
    place = F.struct("doc_id", "start")

    def later(paragraphs: DataFrame) -> DataFrame:
        first = paragraphs.groupBy("cluster").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
        return paragraphs.join(first, "cluster").where(place > F.col("first")).select(
            "doc_id", "start", "stop", "n_words", "cluster", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start")
        )

    # Lines that go with their block must not stand for the first copy of another line.
    whole = later(placed.where("whole")).checkpoint()
    lines = placed.where("single").join(whole.select("doc_id", F.col("start").alias("block")), ["doc_id", "block"], "left_anti")
    return whole.union(later(lines))
