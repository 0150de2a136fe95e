"""Hard-negative mining against comparing every anchor with every vector."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelytics.llm import hard_negatives


def expected(rows, positives=5, negatives=3):
    """All scores in whole Python integers."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    label = {i: c for i, _, c in rows}
    found = set()
    for a in (i for i in whole if i % 10 == 0):
        scores = sorted(
            (-sum(x * y for x, y in zip(whole[a], v)), i) for i, v in whole.items() if i != a and len(v) == len(whole[a])
        )
        for p, positive in [s for s in scores if label[s[1]] == label[a]][:positives]:
            hard = [(-n, i) for n, i in scores if label[i] != label[a] and 50 * -p <= 100 * -n <= 95 * -p]
            found |= {(a, positive, rank, i, -p, n) for rank, (n, i) in enumerate(hard[:negatives], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.2, (6, 20))
    rows = [(i, np.round(centres[i % 6] + rng.normal(0, 0.2, 20), 2).tolist(), int(rng.integers(0, 4))) for i in range(400)]
    rows[7] = (7, rows[50][1], 1)
    rows[8] = (8, [0.0] * 20, 2)
    return rows + [(1000, [0.1, 0.2], 1), (1001, [0.1, 0.3], 1), (1002, [0.1, 0.1], 0), (1010, [], 3)]


def test_negatives_match_all_pairs(spark, rows, monkeypatch):
    odd = [(2000, None, 1), (2010, [math.nan] * 20, 1), (2020, [None] * 20, 1), (2030, [math.inf] * 20, 1), (2040, [0.3] * 20, None), (None, [0.3] * 20, 1)]
    schema = "vec_id bigint, embedding array<double>, label int, x string, rank string, length string"
    table = spark.createDataFrame([(*r, "c", "c", "c") for r in [*rows, *odd]], schema)
    want = expected(rows)
    assert len(want) > 300
    asks = F.col("vec_id") % 10 == 0
    assert {tuple(r) for r in hard_negatives.mine(table, asks).collect()} == want
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", 16)
    monkeypatch.setattr(hard_negatives, "CELL_VECTORS", 64)
    assert {tuple(r) for r in hard_negatives.mine(table, asks).collect()} == want
    assert hard_negatives.mine(table.limit(0), asks).count() == hard_negatives.mine(table, F.lit(False)).count() == 0


def test_an_anchor_with_a_repeated_id_is_asked_for_once(spark, rows):
    table = spark.createDataFrame(rows[:60] + [rows[0]], "vec_id bigint, embedding array<double>, label int")
    found = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") == 0).collect()]
    assert found and set(found) == {r for r in expected(rows[:60]) if r[0] == 0} and len(found) == len(set(found))


def test_the_join_drops_pairs_and_index_entries_but_no_result():
    rng = np.random.default_rng(4)
    asked, x = (np.floor(256 * rng.normal(0, 0.125, (n, 64))) for n in (20, 3000))
    scores = asked @ x.T
    for cosine in (0.6, 0.4, 0.2, -1.0):
        limits = np.full(20, cosine * 256**2)
        a, v, score = hard_negatives.pairs_above(asked, limits, x)
        assert set(zip(a, v)) == set(zip(*np.nonzero(scores >= limits[:, None]))) and (score == scores[a, v]).all()
    norms = hard_negatives._prefix_norms(x)
    least = (0.6 * 256**2 / np.maximum(hard_negatives._prefix_norms(asked), 1e-9)).min(axis=0)
    assert hard_negatives.Index(x, norms, least).entries(0) < 0.1 * len(x)


def test_scores_beyond_exact_doubles():
    big = hard_negatives.Vectors(np.arange(3), np.array([0, 0, 1]), np.array([[1e10, 1.0], [1e8, 3.0], [1e8, 1.0]]))
    one = [np.array([-np.inf])], [np.array([np.inf])]
    ask = hard_negatives.Vectors(big.ids[:1], big.labels[:1], big.x[:1])
    assert [int(x[0]) for x in hard_negatives.fill_windows(ask, *one, big, 1, True)] == [0, 0, 1, 10**18 + 3]
