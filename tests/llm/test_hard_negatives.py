"""Hard negatives against a plain search over all rows, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gemfin.llm import hard_negatives as module
from gemfin.llm.hard_negatives import hard_negatives, scores_above

SCHEMA = "vec_id long, label int, vector array<long>, score string, anchor int"


def expected(rows, n_positives=5, n_negatives=10, low=30, high=90):
    width = max(len(v) for _, _, v in rows)
    matrix = np.array([v + [0] * (width - len(v)) for _, _, v in rows])
    out = set()
    for (id_, label, _), own in zip(rows, matrix):
        if id_ % 10:
            continue
        ranked = sorted((-int(s), other, its) for (other, its, _), s in zip(rows, matrix @ own) if other != id_)
        for s, positive, _ in [r for r in ranked if r[2] == label][:n_positives]:
            fit = [(r, other) for r, other, its in ranked if its != label and low * -s <= 100 * -r <= high * -s]
            out |= {(id_, positive, rank, other, -s, -r) for rank, (r, other) in enumerate(fit[:n_negatives], 1)}
    return out


def mined(spark, rows):
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    return {tuple(r) for r in hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()}


@pytest.fixture(scope="module")
def vectors():
    r = np.random.default_rng(5)
    centres = r.normal(0, 60, (4, 12))
    rows = [(k, int(r.integers(3)), (centres[k % 4] + r.normal(0, 25, 12)).astype(int).tolist()) for k in range(240)]
    # A large group of equal vectors, and one that scores below zero with most others.
    return rows + [(k, k % 3, rows[0][2]) for k in range(240, 360)] + [(360, 1, [-900] * 12), (370, 7, [5] * 12)]


def test_all_windows_equal_a_plain_search(spark, vectors, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 16)  # several blocks
    assert mined(spark, vectors) == expected(vectors)


def test_rows_that_take_no_part(spark):
    kept = [(0, 1, [3, 4]), (1, 1, [3, 3]), (2, 2, [2, 2]), (3, 2, [1])]
    odd = [(4, None, [9, 9]), (5, 2, None), (6, 2, [2, None])]
    assert mined(spark, kept + odd) == expected(kept) != set()
    assert mined(spark, [(1, 1, [3, 3])]) == mined(spark, []) == set()


def test_thresholds_lose_no_pair():
    r = np.random.default_rng(1)
    a, b = r.integers(-100, 100, (7, 40)), r.integers(-100, 100, (300, 40))
    b[:, 20:] //= 20
    for least in (-np.inf, 0.0, 9000.0, 60000.0):
        i, j, score = scores_above(a, np.full(7, least), b)
        full = a @ b.T
        assert {*zip(i.tolist(), j.tolist(), score.tolist())} == {(x, y, full[x, y]) for x, y in zip(*np.nonzero(full >= least))}
