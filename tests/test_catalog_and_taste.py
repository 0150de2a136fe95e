"""Duplicate films, fair ratings, new users and reasons against direct computation."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelytics.operators import debias, fold_in, ratings
from cinelytics.plans import jobs
from cinelytics.sources.collections import query_views, read_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def films(named: list[tuple]) -> dict[int, int]:
    """movie -> film by comparing all pairs of (id, name, year)."""
    film = {i: i for i, name, _ in named if name is not None}
    alike = [
        (i, j) for (i, a, y), (j, b, z) in itertools.combinations([n for n in named if n[1] is not None], 2)
        if y == z and abs(len(a) - len(b)) * 10 <= max(len(a), len(b)) and edits(a, b) * 10 <= max(len(a), len(b))
    ]
    for _ in alike:
        before = dict(film)
        for i, j in alike:
            film[i] = film[j] = min(film[i], film[j])
        if film == before:
            break
    size = Counter(film.values())
    return {i: f for i, f in film.items() if size[f] > 1}


def test_offsets_solve_the_penalised_least_squares(spark, data_root):
    users = read_table(spark, f"{data_root}/odd", "users")
    rows = [(r._id, m.movieId, m.rating) for r in users.collect() for m in r.movies or [] if m.movieId is not None and m.rating is not None]
    user, movie = (np.unique([r[i] for r in rows], return_inverse=True) for i in (0, 1))
    value = np.array([r[2] for r in rows], float)
    n_users, size = len(user[0]), len(user[0]) + len(movie[0])
    system, right = 5 * np.eye(size), np.zeros(size)
    for u, m, v in zip(user[1], movie[1] + n_users, value - value.mean()):
        system[u, u] += 1
        system[m, m] += 1
        system[u, m] += 1
        system[m, u] += 1
        right[[u, m]] += v
    want = value.mean() + np.linalg.solve(system, right)[n_users:]
    found = {r.movie_id: r for r in debias.debiased_ratings(users).collect()}
    assert set(found) == set(movie[0].tolist())
    for i, m in enumerate(movie[0].tolist()):
        own = value[movie[1] == i]
        assert found[m].adjusted_rating == pytest.approx(want[i], rel=1e-4)
        assert (found[m].n_ratings, found[m].mean_rating) == (len(own), pytest.approx(own.mean()))
    assert debias.debiased_ratings(users.limit(0)).count() == 0


def test_a_mild_crowd_does_not_lift_a_movie(spark):
    # Users 0 to 99 are mild and users 100 to 199 harsh, as 20 movies that both rated show; movies 1 and 2 are equally good.
    mild, harsh = ([(own, stars), *((m, stars) for m in range(3, 23))] for own, stars in ((1, 5), (2, 3)))
    schema = "_id bigint, movies array<struct<movieId: bigint, rating: int, ratedAt: timestamp>>"
    users = spark.createDataFrame([(u, [(*r, None) for r in (mild if u < 100 else harsh)]) for u in range(200)], schema)
    found = {r.movie_id: r for r in debias.debiased_ratings(users).collect()}
    assert found[1].mean_rating - found[2].mean_rating == 2
    assert abs(found[1].adjusted_rating - found[2].adjusted_rating) < 0.5


def test_folded_in_factors_match_a_direct_solution(spark):
    rng = np.random.default_rng(2)
    factors = {m: rng.normal(0, 1, 6).astype(np.float32).astype(float) for m in range(40)}
    rated = {u: [(int(m), float(rng.integers(1, 11)) / 2) for m in rng.choice(60, 1 + u, replace=False)] for u in range(30)}
    movies_f = spark.createDataFrame([(m, x.tolist()) for m, x in factors.items()], "movie_id bigint, features array<float>")
    rows = spark.createDataFrame([(u, *r) for u, rs in rated.items() for r in rs], "user_id bigint, movie_id bigint, rating double")
    found = {r.user_id: r.features for r in fold_in.fold_in(rows, movies_f).collect()}
    for u, rs in rated.items():
        known = [(factors[m], r) for m, r in rs if m in factors]
        assert (u in found) == bool(known)
        if known:
            x, r = np.array([k[0] for k in known]), np.array([k[1] for k in known])
            assert np.allclose(found[u], np.linalg.solve(x.T @ x + 0.1 * len(r) * np.eye(6), x.T @ r))
    assert fold_in.fold_in(rows, movies_f.limit(0)).count() == fold_in.fold_in(rows.limit(0), movies_f).count() == 0


def test_new_users_get_unseen_popular_movies_from_the_stored_model(spark, data_root, tmp_path):
    base, store = f"{data_root}/sf0.01", str(tmp_path / "models")
    first = jobs.fold_in_new_users(spark, base, store).collect()
    assert sorted(map(tuple, jobs.fold_in_new_users(spark, base, store).collect())) == sorted(map(tuple, first))
    assert spark.read.parquet(f"{store}/published").count() == 1
    users, events = (read_table(spark, base, t) for t in ("users", "rating_events"))
    known = {r._id for r in users.select("_id").collect()}
    popular = {r.movie_id for r in ratings.popular_movies(users).collect()}
    seen = defaultdict(set)
    for r in events.where("rating BETWEEN 0.5 AND 5").collect():
        seen[r.userId].add(r.movieId)
    lists = defaultdict(list)
    for r in sorted(first, key=lambda r: (r.user_id, r["rank"])):
        lists[r.user_id].append(r)
    assert lists and not lists.keys() & known
    for user, rows in lists.items():
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 7
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        assert all(r.movie_id in popular - seen[user] for r in rows)


def test_reasons_are_the_strongest_pairs(spark, data_root):
    base = f"{data_root}/sf0.01"
    users, movies = (read_table(spark, base, t) for t in ("users", "movies"))
    pairs = {(r.movie_id, r.other_id): r for r in ratings.movies_liked_together(users).collect()}
    likes = defaultdict(set)
    for r in ratings.liked_movies(users).collect():
        likes[r._id].add(r.movie_id)
    title = {r._id: r.title for r in movies.collect()}
    rows = [(u, rank, m) for u in list(likes)[:60] for rank, m in enumerate(sorted({m for _, m in pairs})[:25], 1)] + [(-1, 1, -5)]
    asked = spark.createDataFrame(rows, "user_id bigint, rank int, movie_id bigint")
    found = {(r.user_id, r["rank"]): r for r in ratings.explain_recommendations(asked, users, movies).collect()}
    assert len(found) == len(rows) and any(r.because_id for r in found.values())
    for user, rank, movie in rows:
        reasons = [(-pairs[i, movie].confidence, -pairs[i, movie].n_both, i) for i in likes[user] if (i, movie) in pairs]
        want = min(reasons) if reasons else (None, None, None)
        row = found[user, rank]
        assert (row.because_id, row.confidence) == (want[2], want[0] and -want[0])
        assert (row.title, row.because_title) == (title.get(movie), title.get(want[2]))


def test_long_lists_are_paired_in_blocks(spark, data_root, monkeypatch):
    users = read_table(spark, f"{data_root}/sf0.01", "users")
    whole = sorted(map(tuple, ratings.movies_liked_together(users).collect()))
    monkeypatch.setattr(ratings, "PAIRED_AT_ONCE", 3)
    assert sorted(map(tuple, ratings.movies_liked_together(users).collect())) == whole


def test_view_names_are_given_back(spark):
    spark.range(3).createOrReplaceTempView("kept")
    tables = {"kept": spark.range(5), "other": spark.range(2).select((F.col("id") * 2).alias("id"))}
    found = query_views(tables, "SELECT count(*) AS n FROM kept JOIN other USING (id)")
    assert spark.table("kept").count() == 3 and not spark.catalog.tableExists("other")
    assert found.first().n == 2
