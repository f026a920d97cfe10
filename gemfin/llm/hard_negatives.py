"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Rows are found by threshold joins between anchors and all rows. Each batch of rows becomes an
inverted index whose postings leave out the trailing dimensions of a row that can't reach the
threshold on their own. Partial scores grow dimension by dimension, and rows that the remaining
norms can't lift over any anchor's threshold are left. Thresholds start high and are lowered for
the anchors whose windows aren't full yet, so most rows are never scored in full.

Anchors are taken in blocks of bounded size, which each task gets whole. Rows never move: a task
keeps only the best rows of each window, however many equal ones there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from gemfin.session import ensure_checkpoint_dir, work_path

#: Anchors that are searched for together, and so the most that are sent to each task at once.
BLOCK_ANCHORS = 4096
#: Thresholds for positives, as shares of the highest score that an anchor's norm allows. None takes all rows.
POSITIVE_STEPS = (0.7, 0.3, None)
#: Dimensions added to the partial scores at a time.
STRIDE = 16
#: Rows that are indexed together.
BATCH_ROWS = 4096


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two whole-number matrices."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def scores_above(anchors: np.ndarray, thresholds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs with a score at or above the anchor's threshold: places in ``anchors`` and ``rows``, and the score."""
    order = np.argsort(-(rows.astype(float) ** 2).sum(axis=0))
    a, b = anchors[:, order].astype(float), rows[:, order].astype(float)

    def norms_from(x: np.ndarray) -> np.ndarray:
        """Column k is the norm of dimension k and all later ones."""
        squares = np.cumsum((x**2)[:, ::-1], axis=1)[:, ::-1]
        return np.sqrt(np.hstack([squares, np.zeros((len(x), 1))])) * (1 + 1e-9)

    left_a, left_b = norms_from(a), norms_from(b)
    # A row is indexed up to the dimension from which on no anchor can reach its threshold.
    lengths = np.maximum(left_a[:, 0], 1e-300)
    least = (thresholds / lengths).min(initial=np.inf)
    indexed = left_b[:, :-1] >= least if least > 0 else np.ones(b.shape, bool)
    n_indexed = indexed.sum(axis=1)
    postings = np.where(indexed, b, 0)
    alive = np.flatnonzero(n_indexed) if least > 0 else np.arange(len(b))
    partial = np.zeros((len(a), len(alive)))
    for k in range(0, n_indexed.max(initial=0), STRIDE):
        partial += a[:, k : k + STRIDE] @ postings[alive, k : k + STRIDE].T
        done = np.minimum(n_indexed[alive], k + STRIDE)
        able = (partial + left_a[:, done] * left_b[alive, done] >= thresholds[:, None]).any(axis=0)
        alive, partial = alive[able], partial[:, able]
    exact = products(anchors, rows[alive])
    i, j = np.nonzero(exact >= thresholds[:, None])
    return i, alive[j], exact[i, j]


def best(found: pd.DataFrame, keys: list[str], n: int) -> pd.DataFrame:
    """The ``n`` highest scores for each value of ``keys``; of equal ones those with smaller ids."""
    found = found.sort_values([*keys, "score", "id"], ascending=[True] * len(keys) + [False, True])
    return found[found.groupby(keys).cumcount() < n]


def best_rows(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    """``best`` over what all tasks have kept; ``rank`` counts from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def search(rows: DataFrame, anchors: pd.DataFrame, matrix: np.ndarray, keys: list[str], n: int, choose: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """The best ``n`` rows of each window; ``choose`` turns an anchor's matches into rows of its windows.

    ``anchors`` has a threshold, an id and a label for each row of ``matrix``.
    """
    thresholds, ids, labels, n_dims = anchors.threshold.to_numpy(float), anchors.id.to_numpy(), anchors.label.to_numpy(), matrix.shape[1]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            for begin in range(0, len(batch), BATCH_ROWS):
                part = batch.iloc[begin : begin + BATCH_ROWS]
                i, j, score = scores_above(matrix, thresholds, fitted(part.vector, n_dims))
                other, label = part.id.to_numpy()[j], part.label.to_numpy()[j]
                found = pd.DataFrame({"anchor": i, "id": other, "score": score, "same": label == labels[i]})
                new = choose(found[other != ids[i]])
                kept = best(new if kept is None else pd.concat([kept, new]), keys, n)
        if kept is not None and len(kept):
            yield kept[[*keys, "id", "score"]]

    schema = ", ".join(f"{key} long" for key in keys) + ", id long, score long"
    return best_rows(rows.mapInPandas(scan, schema), keys, n)


def fitted(vectors: pd.Series, n_dims: int) -> np.ndarray:
    """Vectors as one matrix of ``n_dims`` columns; shorter ones end in zeros, and what longer ones have beyond doesn't count."""
    lengths = vectors.map(len).to_numpy(np.int64)
    if (lengths == n_dims).all() and len(vectors):
        return np.concatenate(vectors.to_numpy()).astype(np.int64).reshape(-1, n_dims)
    out = np.zeros((len(vectors), n_dims), np.int64)
    for k, vector in enumerate(vectors):
        out[k, : min(len(vector), n_dims)] = vector[:n_dims]
    return out


def mine_block(rows: DataFrame, anchors: pd.DataFrame, highest: float, n_positives: int, n_negatives: int, low: int, high: int, out: str) -> None:
    """Append the hard negatives of one block of anchors (id, label, vector) to the table ``out``."""
    spark = rows.sparkSession
    matrix = fitted(anchors.vector, int(anchors.vector.map(len).max()))
    reach = np.sqrt((matrix.astype(float) ** 2).sum(axis=1)) * highest
    positives, open_ = [], np.arange(len(anchors))
    for step in POSITIVE_STEPS:
        asked = anchors.iloc[open_].assign(threshold=-np.inf if step is None else step * reach[open_])
        found = search(rows, asked, matrix[open_], ["anchor"], n_positives, lambda x: x[x.same]).toPandas()
        full = found.groupby("anchor").id.transform("size") >= n_positives if step is not None else np.ones(len(found), bool)
        found = found[full]
        positives.append(found.assign(anchor=open_[found.anchor.to_numpy(np.int64)]))
        open_ = np.setdiff1d(open_, positives[-1].anchor)
        if len(open_) == 0:
            break
    # A positive with a negative score has no window, as its lower end lies above the upper one.
    windows = pd.concat(positives).query("score >= 0").sort_values(["anchor", "rank"]).reset_index(drop=True)
    for share in sorted({(low + high) / 200, low / 100}, reverse=True):
        if len(windows) == 0:
            return
        last = share == low / 100
        wanted = windows.groupby("anchor").score.min() * share
        asked = anchors.iloc[wanted.index].assign(threshold=np.floor(wanted.to_numpy()))
        place = pd.Series(np.arange(len(wanted)), wanted.index)
        bounds = pd.DataFrame({"anchor": place[windows.anchor].to_numpy(), "window": windows.index, "positive": windows.score, "least": windows.score * share})

        def choose(found: pd.DataFrame) -> pd.DataFrame:
            both = found[~found.same].merge(bounds, on="anchor")
            return both[(100 * both.score >= low * both.positive) & (100 * both.score <= high * both.positive) & (last | (both.score >= both.least))]

        found = search(rows, asked, matrix[wanted.index], ["window"], n_negatives, choose).checkpoint()
        done = windows if last else windows.loc[found.where(F.col("rank") == n_negatives).toPandas().window]
        if len(done):
            named = pd.DataFrame({"window": done.index, "anchor_id": anchors.id.to_numpy()[done.anchor], "positive_id": done.id, "positive_score": done.score})
            found.join(F.broadcast(spark.createDataFrame(named)), "window").select(
                "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
            ).write.mode("append").parquet(out)
        windows = windows.drop(done.index)


RESULT_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(
    rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10, low: int = 30, high: int = 90,
    id_col: str = "vec_id", vector_col: str = "vector", label_col: str = "label",
) -> DataFrame:
    """Hard negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vector_col`` holds whole numbers (array<long>), and a score is an inner product, exact as long
    as it fits in 64 bits. An anchor's positives are its ``n_positives`` highest-scoring other rows
    with its label. The hard negatives of a positive are the ``n_negatives`` highest-scoring rows
    with another label that score from ``low`` to ``high`` percent of it. Smaller ids win ties.
    Rows with a null id, label, vector or component take no part; shorter vectors end in zeros.
    Without anchors or positives the result is empty. Ids must be unique.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    named = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<long>").alias("vector"), is_anchor.alias("anchor")
    ).where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)").checkpoint()
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    highest, n_anchors = named.agg(F.max(norm), F.count_if("anchor")).first()
    out = work_path(spark, "hard_negatives")
    spark.createDataFrame([], RESULT_SCHEMA).write.parquet(out)
    n_blocks = -(-n_anchors // BLOCK_ANCHORS)
    for block in range(n_blocks):
        anchors = named.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block)).select("id", "label", "vector").toPandas()
        if len(anchors):
            mine_block(named.select("id", "label", "vector"), anchors, highest, n_positives, n_negatives, low, high, out)
    return spark.read.schema(RESULT_SCHEMA).parquet(out)
