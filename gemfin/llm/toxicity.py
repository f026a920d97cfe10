"""A convolutional text classifier for toxicity, trained in numpy.

A word is the sum of two hashed embeddings, one of the word and one of its first letters, so that
new endings of a known stem still count. Filters over one, two and three words respond to phrases,
and the strongest response of each filter in the whole text decides. A threshold for each language
is calibrated on all labelled texts that training left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from gemfin.llm.bitfilter import build_filter, passes
from gemfin.llm.language import is_letter, learn_prototypes, predict
from gemfin.llm.samples import bounded_sample, held_out
from gemfin.llm.textcodes import TextCodes, slices

BUCKETS = 1 << 20
STEM_LETTERS = 4
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSION = 16
#: Logits are counted in steps of 1 / LEVELS_PER_UNIT, between -LIMIT and LIMIT.
LEVELS_PER_UNIT = 16
LIMIT = 30
#: The texts of all languages count as so many toxic ones, and clean ones in proportion, next to a language's own.
COMMON_TEXTS = 20


def word_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word of all texts: the index of its text, the bucket of the word and that of its stem."""
    parts = [(part.start, slice_buckets(texts[part])) for part in slices(texts)]
    empty = np.zeros(0, np.int32)
    owners = np.concatenate([empty, *((own + start).astype(np.int32) for start, (own, _, _) in parts)])
    return owners, np.concatenate([empty, *(words for _, (_, words, _) in parts)]), np.concatenate([empty, *(stems for _, (_, _, stems) in parts)])


def slice_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``word_buckets`` of texts that fit in memory as one array."""
    batch = TextCodes([(t or "").lower() for t in texts])
    starts, ends = batch.runs(is_letter(batch.codes))
    words = batch.span_hashes(starts, ends)
    stems = batch.span_hashes(starts, np.minimum(ends, starts + STEM_LETTERS)) ^ np.uint64(0x5BD1E9955BD1E995)
    return batch.text_of(starts), (words % BUCKETS).astype(np.int32), (stems % BUCKETS).astype(np.int32)


@dataclass
class ConvolutionalClassifier:
    """``rows`` maps a bucket to its embedding; row 0 is zero and stands for unseen buckets."""

    rows: np.ndarray
    embeddings: np.ndarray
    filters: dict[int, np.ndarray] = field(default_factory=dict)  # per width: words x dimension x filters
    filter_bias: dict[int, np.ndarray] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FILTERS * len(WIDTHS), np.float32))
    bias: float = 0.0

    def logits(self, owners: np.ndarray, words: np.ndarray, stems: np.ndarray, n_texts: int) -> np.ndarray:
        """One value per text; texts without words get the response to nothing."""
        word_rows, stem_rows = self.rows[words], self.rows[stems]
        pooled = np.zeros((n_texts, 0), np.float32)
        for width in WIDTHS:
            best = np.zeros((n_texts, FILTERS), np.float32)
            n = len(words) - width + 1
            if n > 0:
                response = np.tile(self.filter_bias[width], (n, 1))
                for k in range(width):
                    table = self.embeddings @ self.filters[width][k]
                    response += table[word_rows[k : k + n]]
                    response += table[stem_rows[k : k + n]]
                response[owners[:n] != owners[width - 1 :]] = 0
                texts, first = np.unique(owners[:n], return_index=True)
                best[texts] = np.maximum(np.maximum.reduceat(response, first, axis=0), 0)
            pooled = np.concatenate([pooled, best], axis=1)
        return pooled @ self.weights + self.bias


def train(texts: list[str | None], toxic: np.ndarray, epochs: int = 12, seed: int = 7, step: float = 0.01) -> ConvolutionalClassifier:
    """Fit by Adam on batches of texts of similar length. ``toxic`` holds 0 and 1."""
    random = np.random.default_rng(seed)
    owners, words, stems = word_buckets(texts)
    # An embedding is learned for buckets that at least three texts use.
    times = np.zeros(BUCKETS, np.int32)
    for buckets in (words, stems):
        times += np.bincount(np.unique(owners.astype(np.int64) * BUCKETS + buckets) % BUCKETS, minlength=BUCKETS)
    used = np.flatnonzero(times >= 3)
    rows = np.zeros(BUCKETS, np.int32)
    rows[used] = np.arange(1, len(used) + 1)
    embeddings = random.normal(0, 0.1, (len(used) + 1, DIMENSION)).astype(np.float32)
    embeddings[0] = 0
    model = ConvolutionalClassifier(rows, embeddings)
    for width in WIDTHS:
        model.filters[width] = random.normal(0, 0.3, (width, DIMENSION, FILTERS)).astype(np.float32)
        model.filter_bias[width] = np.zeros(FILTERS, np.float32)
    model.weights = random.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32)

    lengths = np.bincount(owners, minlength=len(texts))
    begins = np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    batches, start = [], 0
    while start < len(order):  # at most 64 texts and about 60,000 padded words
        stop = start + 1
        while stop < len(order) and stop - start < 64 and lengths[order[stop]] * (stop - start + 1) <= 60_000:
            stop += 1
        batches.append(order[start:stop])
        start = stop

    parameters = {"weights": model.weights, "bias": np.zeros(1, np.float32)}
    parameters |= {("w", k): model.filters[k] for k in WIDTHS} | {("b", k): model.filter_bias[k] for k in WIDTHS}
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in parameters.items()}
    row_scale = np.full(len(embeddings), 1e-6, np.float32)
    time = 0
    for _ in range(epochs):
        for b in random.permutation(len(batches)):
            chosen, time = batches[b], time + 1
            longest = max(int(lengths[chosen].max()), max(WIDTHS))
            at = begins[chosen][:, None] + np.arange(longest)
            real = np.arange(longest) < lengths[chosen][:, None]
            at = np.where(real, at, 0)
            word_rows, stem_rows = np.where(real, rows[words[at]], 0), np.where(real, rows[stems[at]], 0)
            inputs = embeddings[word_rows] + embeddings[stem_rows]
            pooled, peaks = [], {}
            for width in WIDTHS:
                n = longest - width + 1
                response = sum(inputs[:, k : k + n] @ model.filters[width][k] for k in range(width)) + model.filter_bias[width]
                peaks[width] = response.argmax(axis=1)
                pooled.append(np.maximum(np.take_along_axis(response, peaks[width][:, None], 1)[:, 0], 0))
            hidden = np.concatenate(pooled, axis=1)
            logit = hidden @ model.weights + parameters["bias"][0]
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic[chosen]).astype(np.float32) / len(chosen)
            gradients = {"weights": hidden.T @ error, "bias": np.array([error.sum()], np.float32)}
            back = error[:, None] * model.weights * (hidden > 0)
            touched, steps = [], []
            texts_at = np.arange(len(chosen))[:, None]
            for i, width in enumerate(WIDTHS):
                own = back[:, i * FILTERS : (i + 1) * FILTERS]
                gradients["b", width] = own.sum(axis=0)
                gradient = np.zeros_like(model.filters[width])
                for k in range(width):
                    place = peaks[width] + k
                    gradient[k] = np.einsum("tf,tfd->df", own, inputs[texts_at, place])
                    change = (own[:, :, None] * model.filters[width][k].T).reshape(-1, DIMENSION)
                    touched += [word_rows[texts_at, place].ravel(), stem_rows[texts_at, place].ravel()]
                    steps += [change, change]
                gradients["w", width] = gradient
            for name, gradient in gradients.items():
                first, second = moments[name]
                first += 0.1 * (gradient - first)
                second += 0.001 * (gradient**2 - second)
                parameters[name] -= step * (first / (1 - 0.9**time)) / (np.sqrt(second / (1 - 0.999**time)) + 1e-7)
            where, number = np.unique(np.concatenate(touched), return_inverse=True)
            total = np.zeros((len(where), DIMENSION), np.float32)
            np.add.at(total, number, np.concatenate(steps))
            row_scale[where] += (total**2).mean(axis=1)
            embeddings[where] -= 0.05 * total / np.sqrt(row_scale[where])[:, None]
            embeddings[0] = 0
    model.bias = float(parameters["bias"][0])
    return model


def best_threshold(counts: np.ndarray) -> float:
    """The logit that separates the classes with the best F1, midway in its gap.

    ``counts`` has the weight of clean and of toxic texts at each level.
    """
    levels = np.flatnonzero(counts.sum(axis=0))[::-1]
    clean, toxic = counts[:, levels]
    k = int((2 * np.cumsum(toxic) / (np.cumsum(toxic + clean) + toxic.sum())).argmax())
    below = levels[k + 1] if k + 1 < len(levels) else levels[k] - LEVELS_PER_UNIT
    return float(levels[k] + below) / 2 / LEVELS_PER_UNIT - LIMIT


def count_levels(docs: DataFrame, labels: DataFrame, classifier: ConvolutionalClassifier, languages: list[str], prototypes: np.ndarray) -> np.ndarray:
    """How many texts of ``docs`` that ``labels`` (doc_id, toxic) covers have each logit: language x toxic x level.

    Languages are predicted, as they are when the thresholds are used. Texts stay where they are
    read: only their logits meet the labels, and only counts reach the Spark driver.
    """
    labelled = build_filter(labels.select(F.xxhash64("doc_id").alias("hash")), "hash")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chosen = batch[passes(labelled, batch.hash.to_numpy(np.int64).view(np.uint64))]
            texts = chosen.text.tolist()
            for part in slices(texts):
                logits = classifier.logits(*word_buckets(texts[part]), part.stop - part.start)
                level = np.rint((np.clip(logits, -LIMIT, LIMIT) + LIMIT) * LEVELS_PER_UNIT).astype(int)
                spoken = predict(texts[part], languages, prototypes).lang_pred.to_numpy()
                yield pd.DataFrame({"doc_id": chosen.doc_id.to_numpy()[part], "language": spoken, "level": level})

    ids = docs.select("doc_id", F.xxhash64("doc_id").alias("hash"), "text")
    found = ids.mapInPandas(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, language string, level int").join(labels, "doc_id")
    out = np.zeros((len(languages) + 1, 2, 2 * LIMIT * LEVELS_PER_UNIT + 1))  # the last language stands for texts in none
    place = {language: i for i, language in enumerate(languages)}
    for row in found.groupBy("language", "toxic", "level").count().collect():
        out[place.get(row.language, -1), row.toxic, row.level] += row["count"]
    return out


@dataclass
class ToxicityModel:
    """The classifier, the language prototypes and the threshold of each language."""

    classifier: ConvolutionalClassifier | None
    constant: float
    languages: list[str]
    prototypes: np.ndarray
    thresholds: dict[str, float]
    fallback: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Between 0 and 1; 0.5 lies at the threshold of the language that the text is predicted to be in."""
        if self.classifier is None:
            return np.full(len(texts), self.constant)
        logits = self.classifier.logits(*word_buckets(texts), len(texts))
        language = predict(texts, self.languages, self.prototypes).lang_pred
        logits = logits - np.array([self.thresholds.get(x, self.fallback) for x in language])
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30).astype(float)))


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 2500) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic as 0 or 1) covers and that are not held out.

    Four fifths of a sample of about ``per_label`` texts of each label train the classifier on the
    Spark driver. All other labelled texts calibrate the thresholds, weighted so that both labels
    are as frequent as among all. A language with few labelled texts stays close to the common
    threshold. With one label only, every text scores that label's value, and with no labelled text
    0; so it is with the more frequent label if the sample has just one. A document labelled twice counts as toxic if either label says so.
    """
    allowed = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    trains = F.pmod(F.xxhash64(F.lit("training"), "doc_id"), F.lit(5)) != 4
    # Labels are sampled before they meet the texts, so that no text is shuffled for the sample.
    chosen = F.broadcast(bounded_sample(allowed, per_label, "toxic").where(trains))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id").toPandas()
    totals = {row.toxic: row["count"] for row in allowed.groupBy("toxic").count().collect()}
    if sample.toxic.nunique() < 2:
        return ToxicityModel(None, float(max(totals, key=totals.get, default=0)), [], np.zeros((0, 0)), {}, 0.0)
    languages, prototypes = learn_prototypes(docs.select("doc_id", "text", "lang").where(~held_out(F.col("doc_id"))))
    classifier = train(sample.text.tolist(), sample.toxic.to_numpy(float))
    others = allowed.join(chosen.select("doc_id"), "doc_id", "left_anti")
    counts = count_levels(docs, others, classifier, languages, prototypes)
    n_clean, n_toxic = counts.sum(axis=(0, 2))
    if not n_clean or not n_toxic:
        return ToxicityModel(classifier, 0.0, languages, prototypes, {}, 0.0)
    weighted = counts * np.array([[totals[0] / n_clean], [totals[1] / n_toxic]])
    common = weighted.sum(axis=0)
    thresholds = {
        language: best_threshold(own + common * min(1, COMMON_TEXTS / n_toxic))
        for language, own, n in zip(languages, weighted, counts.sum(axis=2)) if n.all()
    }
    return ToxicityModel(classifier, 0.0, languages, prototypes, thresholds, best_threshold(common))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of a text column, a double between 0 and 1."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series(np.concatenate([np.zeros(0), *(model.scores(texts[part]) for part in slices(texts))]))

    return scored(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2500) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from a score of 0.5).

    Null and empty texts are scored like any other, by the response to no words.
    """
    model = fit(docs, labels, per_label)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
