"""Language identification with hyperdimensional letter-trigram profiles.

Every letter has a random vector of +1 and -1. A trigram binds its letters, each rotated by its
place, by multiplication; a text or a language bundles its trigrams by addition. Texts are compared
with the language prototypes by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from gemfin.llm.samples import bounded_sample, held_out
from gemfin.llm.textcodes import TextCodes, slices

DIMENSIONS = 2048
UNDETERMINED = "und"
_letters: dict[int, np.ndarray] = {}
_is_letter: list[np.ndarray] = []


def letter_vector(code: int) -> np.ndarray:
    """The fixed random vector of a code point; 0 stands for the gap between words."""
    if code not in _letters:
        _letters[code] = np.random.default_rng([code, DIMENSIONS]).choice(np.array([-1, 1], np.int8), DIMENSIONS)
    return _letters[code]


def is_letter(codes: np.ndarray) -> np.ndarray:
    if not _is_letter:
        _is_letter.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _is_letter[0][codes]


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct trigrams of each text: text index, trigram as one number, and its count.

    Letters are lower-cased; everything between two words counts as one gap.
    """
    batch = TextCodes([f" {(t or '').lower()} " for t in texts])
    letter = is_letter(batch.codes)
    keep = letter | np.concatenate([[True], letter[:-1]])  # a gap keeps its first character
    codes = np.where(letter, batch.codes, 0)[keep]
    owners = batch.text_of(np.flatnonzero(keep))
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    alphabet = np.flatnonzero(np.bincount(codes))
    n = len(alphabet)
    place = np.zeros(alphabet[-1] + 1, np.int64)
    place[alphabet] = np.arange(n)
    places = place[codes]
    cells = ((owners[:-2] * n + places[:-2]) * n + places[1:-1]) * n + places[2:]
    cells, counts = np.unique(cells[owners[:-2] == owners[2:]], return_counts=True)
    grams = (alphabet[cells // n**2 % n] << 42) | (alphabet[cells // n % n] << 21) | alphabet[cells % n]
    return cells // n**3, grams, counts


def gram_vectors(grams: np.ndarray) -> np.ndarray:
    """One bound vector per trigram."""
    parts = [(grams >> shift) & 0x1FFFFF for shift in (42, 21, 0)]
    letters, numbers = np.unique(np.concatenate(parts), return_inverse=True)
    table = np.stack([letter_vector(int(c)) for c in letters])
    first, second, third = np.split(numbers, 3)
    return np.roll(table, 2, axis=1)[first] * np.roll(table, 1, axis=1)[second] * table[third]


def blocks(n: int, size: int = 2048) -> Iterator[slice]:
    return (slice(i, i + size) for i in range(0, n, size))


def learn_prototypes(labelled: DataFrame, per_language: int = 2000) -> tuple[list[str], np.ndarray]:
    """Languages and their unit prototypes from rows of doc_id, text and lang.

    About ``per_language`` texts of each language are bundled, each text with the same weight.
    Only one vector per language reaches the Spark driver.
    """
    sample = bounded_sample(labelled.where("lang is not null"), per_language, "lang").select("lang", "text")

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                total = np.zeros(DIMENSIONS)
                for part in slices(rows.text.tolist()):
                    owners, grams, counts = trigrams(rows.text.tolist()[part])
                    if len(grams):
                        weights = counts / np.sqrt(np.bincount(owners, counts.astype(float) ** 2))[owners]
                        distinct, number = np.unique(grams, return_inverse=True)
                        weights = np.bincount(number, weights)
                        for b in blocks(len(distinct)):
                            total += weights[b] @ gram_vectors(distinct[b]).astype(np.float32)
                yield pd.DataFrame({"lang": [lang], "bundle": [total]})

    sums = (
        sample.mapInPandas(bundle, "lang string, bundle array<double>")
        .select("lang", F.posexplode("bundle").alias("i", "v"))
        .groupBy("lang", "i")
        .agg(F.sum("v").alias("v"))
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("i", "v"))).v.alias("bundle"))
        .orderBy("lang")
        .collect()
    )
    prototypes = np.array([row.bundle for row in sums]).reshape(len(sums), DIMENSIONS)
    lengths = np.linalg.norm(prototypes, axis=1, keepdims=True)
    return [row.lang for row in sums], prototypes / np.where(lengths == 0, 1, lengths)


def predict(texts: list[str | None], languages: list[str], prototypes: np.ndarray) -> pd.DataFrame:
    """The nearest language of each text and its cosine.

    A text's product with a prototype is the weighted sum of its trigrams' products, so each
    distinct trigram is bound once for all texts. Trigram vectors are almost orthogonal, which
    gives the length of a text's vector from its counts.
    """
    owners, grams, counts = trigrams(texts)
    out = pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
    has_letter = np.zeros(len(texts), bool)
    for i, text in enumerate(texts):
        has_letter[i] = any(map(str.isalpha, text or ""))
    if not languages:
        return out
    distinct, number = np.unique(grams, return_inverse=True)
    cosines = np.zeros((len(texts), len(languages)))
    if len(distinct):
        products = np.concatenate([gram_vectors(distinct[b]).astype(np.float32) @ prototypes.T.astype(np.float32) for b in blocks(len(distinct))])
        lengths = np.sqrt(np.bincount(owners, counts.astype(float) ** 2, len(texts)) * DIMENSIONS)
        for k in range(len(languages)):
            cosines[:, k] = np.bincount(owners, counts * products[number, k], len(texts)) / np.where(lengths == 0, 1, lengths)
    best = cosines.argmax(axis=1)
    out.loc[has_letter, "lang_pred"] = np.array(languages, object)[best[has_letter]]
    out.loc[has_letter, "score"] = np.clip(cosines[np.arange(len(texts)), best], 0, 1)[has_letter]
    return out


def language_of(text: Column, languages: list[str], prototypes: np.ndarray) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            parts = [predict(texts[part], languages, prototypes) for part in slices(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang_pred": [], "score": []})

    return predicted(text)


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 2000) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score.

    Prototypes are learned from the documents that have a language and are not held out; a
    prediction sees the text alone. Null texts and texts without letters are ``und`` with score 0,
    and so is every text when no document has a language.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    languages, prototypes = learn_prototypes(rows.where(~held_out(F.col("doc_id"))), per_language)
    predicted = language_of(F.col("text"), languages, prototypes)
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predicted.alias("p")).select("doc_id", "held_out", "p.*")
