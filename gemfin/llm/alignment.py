"""Alignment of two tokenizers' tokens, and how often their tokens stand for the same text.

Both token sequences of a text end at known byte offsets, in ascending order. Where both have an end
at the same offset, the text can be cut. Most tokens face just one of the other side, so the offsets
agree over long stretches when the index of one side is shifted by the right number. Such a diagonal
is followed by comparing ever longer stretches at once. Where it ends, the next common offset is
searched for step by step and gives the new shift.

Documents keep their distinct linked id pairs in a stored table. Counting pairs over the corpus and
looking the counts up again then needs no second encoding.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, functions as F

from gemfin.llm.textcodes import slices
from gemfin.session import ensure_checkpoint_dir, work_path

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Id pairs whose counts each task gets whole, about 24 bytes each. A larger table is joined by shuffle.
MAX_BROADCAST_PAIRS = 2_000_000
#: Groups with more links than this are counted by their distinct ids.
LARGE_GROUP = 10_000
#: Diagonals are followed one by one below this length.
SHORTEST = 8
#: A linked pair of ids is one number, whose lowest bits hold the second id.
ID_BITS = 20


def byte_values() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes follow from character 256 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteTokens:
    """A byte-level vocabulary file (JSON). Special tokens in a text are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, split = content["model"], content.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or not split.get("use_regex", True) or content.get("normalizer"):
            raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
        values, vocabulary = byte_values(), model["vocab"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path} merges tokens in another order than that of their ids")
        ranks = {bytes(values[c] for c in token): id_ for token, id_ in vocabulary.items()}
        self.size = max(ranks.values()) + 1
        self.lengths = np.zeros(self.size, np.int64)
        for token, id_ in ranks.items():
            self.lengths[id_] = len(token)
        self._encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of a space and each text."""
        return [self._encoding.encode_to_numpy(f" {text}", disallowed_special=()) for text in texts]


class PieceTokens:
    """A SentencePiece model, which adds the space itself."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = self._model.get_piece_size()
        pieces = [self._model.id_to_piece(i) for i in range(self.size)]
        self._bytes = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = np.array([len(b) for b in self._bytes], np.int64)

    def encode(self, texts: list[str]) -> list[list[int] | None]:
        """Ids of each text, or None where they don't spell a space and the text."""
        spelled = self._bytes.__getitem__
        found = self._model.encode(texts, num_threads=1)
        return [ids if b"".join(map(spelled, ids)) == f" {text}".encode() else None for ids, text in zip(found, texts)]


def diagonals(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All common values of two ascending arrays as diagonals: where each begins in ``a`` and ``b``, and its length.

    Both arrays must end with the same value.
    """
    bytes_a, bytes_b = a.astype(np.int64).tobytes(), b.astype(np.int64).tobytes()
    n_a, n_b = len(a), len(b)
    a, b = [*a.tolist(), -1], [*b.tolist(), -2]  # nothing equals what stands beyond the end

    def agree(i: int, j: int, n: int) -> bool:
        return i + n <= n_a and bytes_a[8 * i : 8 * (i + n)] == bytes_b[8 * j : 8 * (j + n)]

    found, i, j = [], 0, 0
    while i < n_a and j < n_b:
        x, y = a[i], b[j]
        if x < y:
            i += 1
        elif y < x:
            j += 1
        else:
            # The stretch to compare doubles until it differs, and is then halved to find where.
            end, shift, step = i + 1, j - i, SHORTEST
            while agree(end, end + shift, step):
                end += step
                step *= 2
            while step > SHORTEST:
                step //= 2
                if agree(end, end + shift, step):
                    end += step
            while a[end] == b[end + shift]:
                end += 1
            found.append((i, j, end - i))
            i, j = end, end + shift
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All whole numbers of the spans, one span after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


class Aligner:
    """Aligns two tokenizers over batches of texts."""

    def __init__(self, byte_file: str, piece_file: str):
        self.first, self.second = ByteTokens(byte_file), PieceTokens(piece_file)
        size = self._size = max(self.first.size, self.second.size)
        if size > 1 << ID_BITS:
            raise ValueError(f"vocabularies may hold {1 << ID_BITS} tokens at most")
        #: Every id as text with what may follow it: the next id of its group, the other side, the next group.
        written = [f"{i}{end}" for end in ",|;" for i in range(size)]
        self._written = np.array(written, bytes).view(np.uint8).reshape(len(written), -1)

    def align(self, texts: list[str | None]) -> pd.DataFrame:
        """Per text: n_a, n_b, n_groups, n_links, groups, and the linked id pairs with their number of links."""
        out = pd.DataFrame({"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": ""}, index=range(len(texts)))
        out["pairs"] = out["times"] = pd.Series([np.zeros(0, np.int64)] * len(texts), dtype=object)
        filled = [k for k, text in enumerate(texts) if text]
        chosen = [texts[k] for k in filled]
        both = [(k, a, b) for k, a, b in zip(filled, self.first.encode(chosen), self.second.encode(chosen)) if b is not None]
        if not both:
            return out
        kept, ids_a, ids_b = (list(x) for x in zip(*both))
        n_a, n_b = np.array([len(x) for x in ids_a]), np.array([len(x) for x in ids_b])
        a, b = np.concatenate(ids_a).astype(np.int64), np.concatenate([np.array(x, np.int64) for x in ids_b])
        # Texts follow one another; both sides end with each text, so no group crosses from one to the next.
        begin_a, begin_b, length = diagonals(np.cumsum(self.first.lengths[a]), np.cumsum(self.second.lengths[b]))
        last_a, last_b = spans(begin_a, length), spans(begin_b, length)
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        start_a, start_b = last_a + 1 - size_a, last_b + 1 - size_b
        owner = np.searchsorted(np.cumsum(n_a), last_a, "right")

        large = size_a * size_b > LARGE_GROUP
        links = np.where(large, 0, size_a * size_b)
        which = np.repeat(np.arange(len(links)), links)
        place = spans(np.zeros(len(links), np.int64), links)
        width = size_b[which]
        linked = (owner[which] << 2 * ID_BITS) + (a[start_a[which] + place // width] << ID_BITS) + b[start_b[which] + place % width]
        pairs, times = np.unique(linked, return_counts=True)
        for g in np.flatnonzero(large):
            x, n_x = np.unique(a[start_a[g] : last_a[g] + 1], return_counts=True)
            y, n_y = np.unique(b[start_b[g] : last_b[g] + 1], return_counts=True)
            more = np.add.outer((owner[g] << 2 * ID_BITS) + (x << ID_BITS), y).ravel()
            pairs, place = np.unique(np.concatenate([pairs, more]), return_inverse=True)
            times = np.bincount(place, np.concatenate([times, np.multiply.outer(n_x, n_y).ravel()])).astype(np.int64)
        cuts = np.searchsorted(pairs, np.arange(1, len(kept)) << 2 * ID_BITS)
        pairs &= (1 << 2 * ID_BITS) - 1

        # In writing, each group's first side is followed by its second one.
        written = np.zeros(len(a) + len(b), np.int64)
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[last_a], ends_b[last_b] = self._size, 2 * self._size
        written[np.arange(len(a)) + np.repeat(start_b, size_a)] = a + ends_a
        written[np.arange(len(b)) + np.repeat(last_a + 1, size_b)] = b + ends_b
        letters = self._written[written]
        bounds = [0, *np.cumsum((letters > 0).sum(axis=1))[np.cumsum(n_a + n_b) - 1].tolist()]
        letters = letters[letters > 0].tobytes()
        digests = [hashlib.sha256(letters[i : j - 1]).hexdigest() for i, j in zip(bounds, bounds[1:])]
        counts = np.column_stack([n_a, n_b, np.bincount(owner, minlength=len(kept)), np.bincount(owner, size_a * size_b, len(kept))])
        out.loc[kept, ["n_a", "n_b", "n_groups", "n_links"]] = counts.astype(np.int64)
        out.loc[kept, "groups_sha256"] = digests
        out.loc[kept, "pairs"] = pd.Series(np.split(pairs, cuts), kept, dtype=object)
        out.loc[kept, "times"] = pd.Series(np.split(times, cuts), kept, dtype=object)
        return out


ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def aligned_documents(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups and linked id pairs of every document, as ``Aligner.align`` gives them.

    Null and empty texts have none, nor do texts that a tokenizer doesn't spell out in full.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(byte_file, piece_file)
            texts, ids = batch.text.tolist(), batch.doc_id.to_numpy()
            for part in slices(texts):
                found = aligner.align(texts[part])
                found.insert(0, "doc_id", ids[part])
                yield found

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(align, ALIGNED_SCHEMA)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each id pair (``pair``, ``n_docs``), and whether that is the most for its first id (``is_best``)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    counts = counts.withColumn("first_id", F.shiftright("pair", ID_BITS)).checkpoint()
    most = counts.groupBy("first_id").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "first_id").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("is_best"))


def linked_counts(aligned: DataFrame, counts: DataFrame, max_broadcast: int = MAX_BROADCAST_PAIRS) -> DataFrame:
    """Per document: ``n_best``, its links whose pair is the most frequent one of its first id, and ``count_sum`` over all links."""
    if counts.count() > max_broadcast:
        links = aligned.select("doc_id", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("doc_id", F.col("link.pairs").alias("pair"), "link.times")
        summed = links.join(counts, "pair").groupBy("doc_id").agg(
            F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum")
        )
        named = aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256").join(summed, "doc_id", "left")
        return named.fillna(0, ["n_best", "count_sum"])
    known = counts.toArrow().to_pandas().sort_values("pair")
    pairs, n_docs, is_best = (known[name].to_numpy() for name in ("pair", "n_docs", "is_best"))

    @F.pandas_udf("struct<n_best:long, count_sum:long>")
    def look_up(linked: pd.Series, times: pd.Series) -> pd.DataFrame:
        owners = np.repeat(np.arange(len(linked)), linked.map(len))
        found = np.searchsorted(pairs, np.concatenate([np.zeros(0, np.int64), *linked]))
        weights = np.concatenate([np.zeros(0, np.int64), *times])
        out = np.zeros((2, len(linked)), np.int64)
        np.add.at(out[0], owners, weights * is_best[found])
        np.add.at(out[1], owners, weights * n_docs[found])
        return pd.DataFrame({"n_best": out[0], "count_sum": out[1]})

    return aligned.withColumn("sums", look_up("pairs", "times")).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "sums.*")


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how its tokens under two vocabularies align, and how common its links are.

    A group is a stretch between two neighbouring offsets at which tokens of both sides end, and
    every two tokens of a group that stand on different sides are linked. ``n_best`` counts the
    links whose id pair is linked in more documents than any other pair of its first id, ties
    included; ``count_sum`` adds up the number of documents over all links. ``groups_sha256`` is a
    digest of the ids, written as ``a1,a2|b1;a3|b2,b3``. Documents without tokens have zeros and an
    empty digest. Ids must be unique.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    path = work_path(spark, "aligned")
    aligned_documents(docs, byte_file, piece_file, id_col, text_col).write.parquet(path)
    aligned = spark.read.schema(ALIGNED_SCHEMA).parquet(path)
    return linked_counts(aligned, pair_counts(aligned).checkpoint())
