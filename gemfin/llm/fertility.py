"""Quality rules from tokeniser fertility: how well a public vocabulary fits a text.

Clean prose of a language costs a steady number of tokens per character. Tables, symbol noise,
encoded data and broken encodings break into many short tokens, into fragments of characters, or
into a few tokens repeated over and over. The bands that mark the usual range are taken from the
whole corpus per language.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, functions as F

from gemfin.llm.textcodes import LINE_END, TextCodes, counts_per_text, repeated, slices, window_hashes
from gemfin.functions.frames import bounded_broadcast
from gemfin.session import ensure_checkpoint_dir

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, token_entropy double"
)
#: The split pattern that belongs to the public byte-level rank files.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SYMBOLS = "#*$%&|<>"


class WordVocabulary:
    """Token ids of single words under a byte-level vocabulary, encoded once per distinct word and slice."""

    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._line_end = ranks[b"\n"]
        self.size = max(ranks.values()) + 1
        self.is_fragment = np.zeros(self.size, bool)  # tokens that hold only part of a character
        for token, rank in ranks.items():
            try:
                token.decode("utf-8")
            except UnicodeDecodeError:
                self.is_fragment[rank] = True

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, each with a space before it, and how many each word has.

        The split pattern keeps a line end apart from what surrounds it, so one call encodes all words.
        """
        ids = np.array(self._encoding.encode_ordinary("".join([f" {word}\n" for word in words])), np.int64)
        ends = np.flatnonzero(ids == self._line_end)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank on each line."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def measure(texts: list[str | None], vocabulary: WordVocabulary) -> pd.DataFrame:
    """The columns of ``MEASURES`` for each text."""
    batch = TextCodes(texts)
    n = batch.n_texts
    starts, ends = batch.words()
    owners = batch.text_of(starts)
    hashes = batch.span_hashes(starts, ends)
    out = pd.DataFrame({"n_words": counts_per_text(owners, n)})
    out["word_chars"] = counts_per_text(owners, n, ends - starts)
    out["n_symbols"] = counts_per_text(batch.text_of(np.flatnonzero(np.isin(batch.codes, [ord(c) for c in SYMBOLS]))), n)

    line_starts, line_ends = batch.lines()
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_owners = batch.text_of(line_starts)
    out["n_dup_lines"] = counts_per_text(line_owners[repeated(line_owners, batch.span_hashes(line_starts, line_ends))[0]], n)

    windows = window_hashes(hashes, 3)
    whole = np.flatnonzero(owners[: len(windows)] == owners[2:]) if len(windows) else np.zeros(0, np.int64)
    at = whole[repeated(owners[whole], windows[whole])[1]]
    in_repeat = np.zeros(len(starts), bool)
    for k in range(3):
        in_repeat[at + k] = True
    out["n_repeat_words"] = counts_per_text(owners[in_repeat], n)

    _, first, word_no = np.unique(hashes, return_index=True, return_inverse=True)
    joined = batch.joined
    ids, counts = vocabulary.encode([joined[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist())])
    offsets = np.cumsum(counts) - counts
    per_word = counts[word_no]
    within = np.arange(per_word.sum()) - np.repeat(np.cumsum(per_word) - per_word, per_word)
    tokens = ids[np.repeat(offsets[word_no], per_word) + within]
    token_owners = np.repeat(owners, per_word)
    n_tokens = counts_per_text(token_owners, n)
    out["n_tokens"] = n_tokens
    known = np.maximum(n_tokens, 1)
    out["chars_per_token"] = out["word_chars"] / known
    out["byte_share"] = np.bincount(token_owners, vocabulary.is_fragment[tokens], n) / known
    cells, times = np.unique(token_owners * vocabulary.size + tokens, return_counts=True)
    cell_owners = cells // vocabulary.size
    share = times / known[cell_owners]
    # Divided by the entropy of as many different tokens, so that short and long texts compare.
    out["token_entropy"] = np.bincount(cell_owners, -share * np.log(share), n) / np.log(np.maximum(n_tokens, 2))
    return out


def text_measures(text: Column, rank_file: str | Path) -> Column:
    """A struct of ``MEASURES`` for a text column; null texts measure as empty ones."""
    ranks = Path(rank_file).read_bytes()

    @F.pandas_udf(MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = map(bytes.split, ranks.splitlines())
        vocabulary = WordVocabulary({base64.b64decode(token): int(rank) for token, rank in pairs})
        for batch in batches:
            texts = batch.tolist()
            parts = [measure(texts[part], vocabulary) for part in slices(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=[c.split()[0] for c in MEASURES.split(", ")])

    return measured(text)


def usual_bands(measures: DataFrame, group: str, width: float) -> DataFrame:
    """Per value of ``group``, the usual range of each fertility measure over all texts of 50 or more words.

    The range reaches ``width`` times as far from the median as the quartiles do, and never less
    than a tenth of the median.
    """
    columns = ["chars_per_token", "byte_share", "token_entropy"]
    wide = measures.where("n_words >= 50").groupBy(group).agg(
        *(F.percentile_approx(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(c) for c in columns)
    )
    slack = {c: F.greatest(F.col(c)[1] * 0.1, F.lit(0.02)) for c in columns}
    return wide.select(
        F.col(group).alias("_group"),
        *((F.col(c)[1] - F.greatest((F.col(c)[1] - F.col(c)[0]) * width, slack[c])).alias(f"_low_{c}") for c in columns),
        *((F.col(c)[1] + F.greatest((F.col(c)[2] - F.col(c)[1]) * width, slack[c])).alias(f"_high_{c}") for c in columns),
    )


def fertility_quality(
    docs: DataFrame, rank_file: str | Path, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", width: float = 6.0
) -> DataFrame:
    """One row per document with its measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words in repeated three-word
    windows. Other documents are kept when characters per token and token entropy are not below,
    and the share of character fragments not above, the usual band of their language. Documents
    without a language share one band. Repeated rows are judged alike; null and empty texts have
    no words and fail the base rules.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"), text_measures(F.col(text_col), rank_file).alias("m")
    ).select("doc_id", "lang", "m.*")
    measured = measured.checkpoint()  # the bands and the verdicts both read it
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual = (
        (F.col("chars_per_token") >= F.col("_low_chars_per_token"))
        & (F.col("token_entropy") >= F.col("_low_token_entropy"))
        & (F.col("byte_share") <= F.col("_high_byte_share"))
    )
    return (
        measured.join(bounded_broadcast(usual_bands(measured, "lang", width)), F.col("lang") == F.col("_group"), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False)))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "n_tokens", "chars_per_token", "byte_share", "token_entropy",
        )
    )
