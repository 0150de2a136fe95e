"""Forecasts, liking orders, centrality and drift against direct computation."""

import datetime as dt
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from cinelytics.operators import graph, trends
from cinelytics.sources.collections import read_table
from tests.oracle import duck

USERS = "_id bigint, movies array<struct<movieId: bigint, rating: int, ratedAt: timestamp>>"
EVENTS = "event_id bigint, userId bigint, movieId bigint, rating double, ts timestamp"


def forecast(past: list[int]) -> tuple[float, float, float | None]:
    tried = []
    for weight in trends.SMOOTHINGS:
        level, squares = float(past[0]), 0.0
        for n in past[1:]:
            squares += (n - level) ** 2
            level += weight * (n - level)
        tried.append((squares, weight, level))
    squares, weight, level = min(tried)
    return level, weight, math.sqrt(squares / (len(past) - 1)) if len(past) > 1 else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_equals_plain_smoothing(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = duck(base).execute("""
        SELECT movie, year(t AT TIME ZONE 'UTC') * 12 + month(t AT TIME ZONE 'UTC') - 1, count(*) FROM (
          SELECT m.movieId AS movie, m.ratedAt AS t FROM (SELECT unnest(movies) AS m FROM users)
          UNION ALL SELECT movieId, ts FROM (SELECT DISTINCT event_id, movieId, ts FROM rating_events))
        WHERE movie IS NOT NULL AND t IS NOT NULL GROUP BY ALL""").fetchall()
    latest, counts = max(m for _, m, _ in rows), {}
    for movie, month, n in rows:
        counts.setdefault(movie, {})[month] = n
    want = {
        movie: (dt.date(latest // 12, latest % 12 + 1, 1), months.get(latest, 0), *forecast([months.get(m, 0) for m in range(min(months), latest)]))
        for movie, months in counts.items() if min(months) < latest
    }
    got = {r[0]: r[1:] for r in trends.rating_forecast(*(read_table(spark, base, t) for t in ("users", "rating_events"))).collect()}
    assert got.keys() == want.keys()
    for movie, (month, so_far, expected, weight, error) in want.items():
        assert got[movie][:2] == (month, so_far) and got[movie][3] == weight
        assert got[movie][2] == pytest.approx(expected) and got[movie][4] == (error if error is None else pytest.approx(error))


def test_liking_orders_equal_enumeration(spark):
    rng, day = random.Random(4), lambda d: dt.datetime(2024, 1, 1 + d)
    rows = [
        (u, [(rng.choice([None, *range(1, 8)]), rng.choice([None, 2, 4, 5]), day(rng.randrange(20))) for _ in range(rng.randrange(25))])
        for u in range(60)
    ]
    rows += [(100, None), (101, [(1, 5, None)])]
    want, fans = Counter(), 0
    for _, rated in rows:
        first = {}
        for movie, stars, t in rated or []:
            if movie and stars and stars >= 4 and t:
                first[movie] = min(t, first.get(movie, t))
        fans += bool(first)
        want.update(p for n in (2, 3) for p in itertools.permutations(first, n) if all(first[a] < first[b] for a, b in zip(p, p[1:])))
    found = trends.rating_sequences(spark.createDataFrame(rows, USERS), support=0.05).collect()
    assert {tuple(r.movies): r.n_users for r in found} == {p: n for p, n in want.items() if n >= math.ceil(0.05 * fans)}
    assert len(found) > 10 and {len(r.movies) for r in found} == {2, 3}
    assert all(r.share == pytest.approx(r.n_users / fans) for r in found)


def test_centrality_equals_matrix_solution(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(25), rng.randrange(30), rng.choice([1, 2, 7])) for _ in range(120)]
    edges += edges[:5] + [(1, 99, 3)]
    nodes = sorted({x for a, b, _ in edges for x in (a, b)})
    size, at = len(nodes), {x: i for i, x in enumerate(nodes)}
    passes = np.zeros((size, size))
    for a, b, weight in edges:
        passes[at[b], at[a]] += weight
    total = passes.sum(0)
    assert (total == 0).any()
    passes = np.where(total > 0, passes / np.where(total > 0, total, 1), 1 / size)
    want = np.linalg.solve(np.eye(size) - 0.85 * passes, np.full(size, 0.15))
    got = dict(graph.centrality(spark.createDataFrame(edges, "a bigint, b bigint, weight bigint")).collect())
    assert got.keys() == set(nodes)
    assert max(abs(got[x] - want[i]) for x, i in at.items()) < 1e-5


def test_drift_finds_the_month_that_changed(spark):
    users = spark.createDataFrame([(u, [(m, 1 + (u + m) % 5, None) for m in range(20)]) for u in range(50)], USERS)
    log = [(i, i, 1, 1.0 + i % 5, dt.datetime(2026, 1, 1 + i % 28)) for i in range(1000)]
    log += [(1000 + i, i, 1, 1.0 + i % 2, dt.datetime(2026, 2, 1 + i % 28)) for i in range(1000)]
    log += [(5000 + i, i, 1, 5.0, dt.datetime(2026, 3, 2)) for i in range(3)] + [(6000, 1, 1, 9.0, dt.datetime(2026, 4, 2))]
    events = spark.createDataFrame(log + log[:200], EVENTS)
    found = {r.month.month: r for r in trends.rating_drift(users, events).collect()}
    assert {m: (r.n_ratings, r.drifted) for m, r in found.items()} == {1: (1000, False), 2: (1000, True), 3: (3, False)}
    assert found[2].distance == pytest.approx(0.6) and found[3].distance == pytest.approx(0.8)


def test_empty_tables(spark):
    users, events = spark.createDataFrame([], USERS), spark.createDataFrame([], EVENTS)
    one = spark.createDataFrame([(1, 1, 1, 4.0, dt.datetime(2026, 1, 1))], EVENTS)
    assert trends.rating_drift(users, events).count() == 0
    assert [(r.n_ratings, r.distance, r.drifted) for r in trends.rating_drift(users, one).collect()] == [(1, None, None)]
    assert trends.rating_forecast(users, events).count() == trends.rating_forecast(users, one).count() == 0
    assert trends.rating_sequences(users).count() == 0
    assert graph.centrality(spark.createDataFrame([], "a bigint, b bigint, weight bigint")).count() == 0
