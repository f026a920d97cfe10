"""Benchmark decontamination by winnowing.

Texts are fingerprinted by the smallest word-gram hash in every window of consecutive grams. Two
texts that share a run of ``span`` words then share a fingerprint inside it, so joining the
fingerprints of documents and benchmark items finds every such run; each hit is extended to both
sides word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from gemfin.llm.bitfilter import build_filter, passes
from gemfin.llm.textcodes import TextCodes, counts_per_text, slices, window_hashes
from gemfin.session import ensure_checkpoint_dir

SPAN = 10
GRAM = 5
PRINTS = "id long, n_words long, prints array<struct<print:long, at:int, size:int, first:int, around:array<long>>>"


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every word: runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z lower-cased."""
    batch = TextCodes(texts, lower_ascii=True)
    codes = batch.codes
    starts, ends = batch.runs((codes > 127) | (codes >= 97) & (codes <= 122) | (codes >= 48) & (codes <= 57))
    return batch.text_of(starts), batch.span_hashes(starts, ends)


def winnowed(hashes: np.ndarray, owners: np.ndarray, span: int, gram: int) -> np.ndarray:
    """Places of the grams that are the smallest of some ``span - gram + 1`` consecutive ones of a text."""
    grams = window_hashes(hashes, gram)
    window = span - gram + 1
    n = len(grams) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    least = grams[:n].copy()
    for k in range(1, window):
        np.minimum(least, grams[k : k + n], out=least)
    inside = owners[:n] == owners[span - 1 :]
    chosen = np.zeros(len(grams), bool)
    for k in range(window):
        chosen[k : k + n] |= inside & (grams[k : k + n] == least)
    return np.flatnonzero(chosen)


def fingerprints(texts: list[str | None], span: int, gram: int, short: list[int], wanted: np.ndarray | None, whole_short: bool) -> list[tuple]:
    """Per text, its number of words and its fingerprints, each with the words around it.

    A fingerprint holds the gram's hash, its place and size, the place of the first word around it,
    and the hashes of the words around. ``short`` lists the lengths of items with fewer than
    ``span`` words: such an item is one gram, and with ``whole_short`` only texts of just that length
    are taken as such. ``wanted`` is a bit filter that a fingerprint must pass.
    """
    owners, hashes = word_hashes(texts)
    n_words = counts_per_text(owners, len(texts))
    begins = np.cumsum(n_words) - n_words
    found = []
    for size, places in [(gram, winnowed(hashes, owners, span, gram)), *((s, None) for s in short)]:
        grams = window_hashes(hashes, size)
        if places is None:
            grams = grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)  # apart from winnowed grams of the same size
            inside = owners[: len(grams)] == owners[size - 1 :]
            places = np.flatnonzero(inside & (n_words[owners[: len(grams)]] == size) if whole_short else inside)
            reach = 0
        else:
            reach = span - size
        prints = grams[places]
        if wanted is not None:
            passed = passes(wanted, prints)
            places, prints = places[passed], prints[passed]
        found.append((np.full(len(places), size), places, prints, np.full(len(places), reach)))
    sizes, places, prints, reaches = (np.concatenate(x) for x in zip(*found))
    texts_of = owners[places] if len(places) else places
    first = np.maximum(places - reaches, begins[texts_of])
    last = np.minimum(places + sizes + reaches, begins[texts_of] + n_words[texts_of])
    prints, signed = prints.view(np.int64), hashes.view(np.int64)
    rows = [[] for _ in texts]
    for i in range(len(places)):
        t = texts_of[i]
        rows[t].append({
            "print": prints[i], "at": places[i] - begins[t], "size": sizes[i], "first": first[i] - begins[t], "around": signed[first[i] : last[i]],
        })
    return list(zip(n_words, rows))


def print_table(rows: DataFrame, span: int, gram: int, short: list[int], wanted: np.ndarray | None, whole_short: bool) -> DataFrame:
    """``PRINTS`` for rows of id and text."""

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.text.tolist()
            for part in slices(texts):
                made = fingerprints(texts[part], span, gram, short, wanted, whole_short)
                yield pd.DataFrame({"id": batch.id.to_numpy()[part], "n_words": [n for n, _ in made], "prints": [p for _, p in made]})

    return rows.select("id", "text").mapInPandas(make, PRINTS)


@F.pandas_udf(T.StructType().add("start", T.IntegerType()).add("stop", T.IntegerType()))
def shared_run(doc: pd.DataFrame, item: pd.DataFrame) -> pd.DataFrame:
    """The run of equal words around a common gram, as places in the document."""
    out = np.zeros((len(doc), 2), np.int32)
    columns = zip(doc["at"], doc["size"], doc["first"], doc["around"], item["at"], item["first"], item["around"])
    for n, (at, size, first, words, item_at, item_first, item_words) in enumerate(columns):
        i, j = at - first, item_at - item_first
        left = 0
        while left < min(i, j) and words[i - left - 1] == item_words[j - left - 1]:
            left += 1
        right = size
        while right < min(len(words) - i, len(item_words) - j) and words[i + right] == item_words[j + right]:
            right += 1
        equal = all(words[i + k] == item_words[j + k] for k in range(size))
        out[n] = (at - left, at + right) if equal else (0, 0)
    return pd.DataFrame(out, columns=["start", "stop"])


def benchmark_hits(docs: DataFrame, items: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """One row per document: doc_id, n_words, runs (start and stop word of what it shares) and item_ids.

    ``docs`` has doc_id and text, ``items`` item_id and text. A shared run has at least ``span``
    words, or all words of an item with fewer. Null texts have no words; documents without a hit
    have empty arrays. Repeated items count once by their id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Equal items share all their fingerprints: one stands for each text, so common texts don't multiply the hits.
    by_text = items.where("item_id is not null and text is not null").groupBy("text").agg(F.min("item_id").alias("id"), F.collect_set("item_id").alias("item_ids"))
    by_text = by_text.checkpoint()
    lengths = print_table(by_text, span, gram, [], None, False).where(F.col("n_words").between(1, span - 1)).select("n_words").distinct()
    short = sorted(row.n_words for row in lengths.collect())
    item_prints = (
        print_table(by_text, span, gram, short, None, True)
        .select(F.col("id").alias("item"), F.least("n_words", F.lit(span)).alias("least_words"), F.explode("prints").alias("i"))
        .withColumn("print", F.col("i.print"))
        .checkpoint()
    )
    found = print_table(docs.select(F.col("doc_id").alias("id"), "text"), span, gram, short, build_filter(item_prints, "print"), False).checkpoint()
    doc_prints = found.where(F.size("prints") > 0).select("id", F.explode("prints").alias("d")).withColumn("print", F.col("d.print"))
    runs = (
        doc_prints.join(item_prints, "print")
        .select("id", "item", "least_words", shared_run("d", "i").alias("run"))
        .where("run.stop - run.start >= least_words")
        .join(by_text.select(F.col("id").alias("item"), "item_ids"), "item")
    )
    hits = runs.groupBy("id").agg(F.collect_set("run").alias("runs"), F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
    return found.select("id", "n_words").join(hits, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.coalesce("runs", F.array().cast("array<struct<start:int, stop:int>>")).alias("runs"),
        F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"),
    )


def hit_digests(hits: DataFrame) -> DataFrame:
    """One row per document: its words, how many lie in shared runs, and the items that it shares them with."""
    places = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r.start, r.stop - 1))))
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return hits.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.size("runs") > 0).alias("contaminated"),
    )
