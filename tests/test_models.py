"""Model operators checked by laws on planted data, and scoring against brute force."""

import os
import tempfile
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from cinelytics.functions.columns import hash_bucket
from cinelytics.operators import als_paths, cluster, recommend, text_features


@pytest.fixture(scope="module")
def planted(spark):
    """200 users (ids 1-200) and 60 movies (ids 1001-1060) with rank-3 tastes."""
    rng = np.random.default_rng(7)
    uf = rng.uniform(0.5, 1.3, (200, 3))
    mf = rng.uniform(0.5, 1.3, (60, 3))
    rows = []
    for u in range(200):
        for m in range(60):
            if rng.random() < (0.8 if m < 30 else 0.3):
                rows.append((u + 1, 1001 + m, float(uf[u] @ mf[m] + rng.normal(0, 0.1))))
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating float").cache()


def test_als_beats_the_mean_and_predicts_by_dot_product(spark, planted):
    model = recommend.als_fit(planted, recommend.AlsParams(rank=3, max_iter=10, reg_param=0.01))
    pred = model.transform(planted)
    rmse = pred.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()[0]
    mean = planted.agg(F.avg("rating")).first()[0]
    base = planted.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2)))).first()[0]
    assert rmse < base / 2
    scored = recommend.score_pairs(planted.select("user_id", "movie_id"), recommend.user_factors(model), recommend.movie_factors(model))
    joined = scored.join(pred, ["user_id", "movie_id"]).agg(F.max(F.abs(F.col("score") - F.col("prediction")))).first()[0]
    assert joined < 1e-4
    path = os.path.join(tempfile.mkdtemp(prefix="als-"), "model")
    model.write().save(path)
    again = ALSModel.load(path).transform(planted).select("user_id", "movie_id", F.col("prediction").alias("p2"))
    diff = pred.join(again, ["user_id", "movie_id"]).agg(F.max(F.abs(F.col("prediction") - F.col("p2")))).first()[0]
    assert diff == 0


def test_evaluate_counts_cold_pairs_once_per_row(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 1.0]), (3, [0.0, 2.0])], "user_id bigint, features array<double>")
    movies = spark.createDataFrame([(10, [4.0, 1.0]), (20, [1.0, 2.0]), (30, [3.0, 0.0])], "movie_id bigint, features array<double>")
    test = spark.createDataFrame(
        [(1, 10, 5.0), (1, 20, 1.0), (1, 30, 3.0), (2, 10, 4.0), (2, 20, 2.0), (3, 10, 3.0), (3, 99, 4.0)],
        "user_id bigint, movie_id bigint, rating double",
    )
    row = recommend.evaluate(test, users, movies).first()
    assert (row.n_scored, row.n_dropped) == (6, 1)
    assert row.rmse == pytest.approx(0.735980, abs=1e-6)


def test_grid_search_marks_the_lowest_finite_rmse(spark, planted):
    table, best = recommend.grid_search(planted, ranks=(2, 3), max_iters=(3,), reg_params=(0.01, 0.1), parallelism=2)
    rows = table.collect()
    assert len(rows) == 4 and sum(r.is_best for r in rows) == 1
    winner = min(rows, key=lambda r: r.rmse)
    assert [r for r in rows if r.is_best][0] == winner
    assert (best.rank, best.max_iter, best.reg_param) == (winner.rank, winner.max_iter, winner.reg_param)


def test_grid_search_runs_shared_iterations_once_and_scores_as_if_each_model_were_fitted(spark, planted, monkeypatch):
    # A movie and a user with one rating each are cold in one part, and repeated ratings count each time.
    rare = spark.createDataFrame([(1, 2000, 1.0), (900, 1001, 2.0), (5, 1002, 1.0), (5, 1002, 1.0)], planted.schema)
    rows = planted.unionByName(rare)
    train, rest = recommend.split_rows(rows, "7")
    expected = {}
    for rank, max_iter in ((2, 2), (2, 5), (3, 2), (3, 5)):
        model = recommend.als_fit(train, recommend.AlsParams(rank=rank, max_iter=max_iter, reg_param=0.01))
        scored = model.transform(rest)
        expected[rank, max_iter] = scored.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0]
    fit, iterations = recommend.als_fit, []
    monkeypatch.setattr(recommend, "als_fit", lambda t, p: iterations.append(p.max_iter) or fit(t, p))
    table, _ = recommend.grid_search(rows, ranks=(2, 3), max_iters=(2, 5), reg_params=(0.01,), parallelism=2)
    assert {(r["rank"], r.max_iter): r.rmse for r in table.collect()} == pytest.approx(expected, abs=1e-5)
    assert sum(iterations) == 0


def test_smaller_blocks_send_no_more_factors_and_give_the_same_errors(spark, planted, monkeypatch):
    rows = planted.withColumn("train", hash_bucket("7", "user_id", "movie_id") < 80)
    start = recommend.als_fit(planted, recommend.AlsParams(rank=3, max_iter=0)).userFactors
    errors, sent = [], []
    for size in (als_paths.RATINGS_PER_BLOCK, 200):
        monkeypatch.setattr(als_paths, "RATINGS_PER_BLOCK", size)
        ratings = als_paths.RatingBlocks(rows)
        blocks = [b for _, b in ratings.users.union(ratings.movies).collect()]
        sent.append((len(blocks), sum(len(ids) for b in blocks for ids in b.needed)))
        errors.append(ratings.errors(start, 0.01, (1, 3)))
        ratings.unpersist()
    # 200 users and 60 movies, each sent to two tasks at most.
    assert sent[1][0] > 2 * sent[0][0] and sent[1][1] <= 2 * 260
    assert errors[0] == pytest.approx(errors[1], abs=1e-5)


def test_a_block_is_solved_alike_in_steps_of_any_size(monkeypatch):
    rng = np.random.default_rng(5)
    users, movies = rng.integers(0, 9, 400), rng.integers(0, 30, 400)
    ratings, train = rng.integers(1, 6, 400).astype(np.float32), (rng.random(400) < 0.8) & (users != 4)
    factors = rng.normal(size=(len(np.unique(movies)), 3)).astype(np.float32)
    block = als_paths.make_block(0, 1, users, movies, ratings, train)
    monkeypatch.setattr(als_paths, "IDS_AT_ONCE", 2)
    monkeypatch.setattr(als_paths, "RATINGS_AT_ONCE", 7)
    got = als_paths.solve(block, factors, 0.1)
    position = np.searchsorted(np.unique(movies), movies)
    for i, user in enumerate(block.ids):
        own = train & (users == user)
        x = factors[position[own]].astype(float)
        if own.any():
            want = np.linalg.solve(x.T @ x + 0.1 * own.sum() * np.eye(3), x.T @ ratings[own])
            assert got[i] == pytest.approx(want, abs=1e-5)
        else:
            assert np.isnan(got[i]).all()


def test_fit_or_load_trains_once_then_loads_and_rejects_partial_models(spark, planted):
    path = os.path.join(tempfile.mkdtemp(prefix="fol-"), "model")
    grid = dict(ranks=(3,), max_iters=(5,), reg_params=(0.01, 0.1))
    first = recommend.fit_or_load(planted, path, **grid)
    second = recommend.fit_or_load(planted, path, **grid)
    assert (first.loaded, second.loaded) == (False, True)
    assert first.params[:3] == second.params[:3]
    partial = os.path.join(tempfile.mkdtemp(prefix="fol-"), "model")
    os.makedirs(os.path.join(partial, "metadata"))
    with pytest.raises(FileNotFoundError):
        recommend.fit_or_load(planted, partial, **grid)


def test_fit_or_load_fits_only_the_winner_to_the_end(planted, monkeypatch):
    fit, iterations = recommend.als_fit, []
    monkeypatch.setattr(recommend, "als_fit", lambda t, p: iterations.append(p.max_iter) or fit(t, p))
    path = os.path.join(tempfile.mkdtemp(prefix="fol-"), "model")
    found = recommend.fit_or_load(planted, path, ranks=(3,), max_iters=(2, 5), reg_params=(0.01, 0.1))
    assert sum(iterations) == found.params.max_iter


def test_block_top_k_matches_brute_force_with_ties_and_seen_movies(spark):
    rng = np.random.default_rng(3)
    users = {u: rng.integers(-2, 3, 4).astype(float) for u in range(1, 41)}
    movies = {m: rng.integers(-2, 3, 4).astype(float) for m in range(100, 160)}
    seen = [(u, m) for u in users for m in movies if rng.random() < 0.2]
    uf = spark.createDataFrame([(u, v.tolist()) for u, v in users.items()], "user_id bigint, features array<double>")
    mf = spark.createDataFrame([(m, v.tolist()) for m, v in movies.items()], "movie_id bigint, features array<double>")
    lists = [(u, [m for v, m in seen if v == u]) for u in users]
    sdf = spark.createDataFrame(lists, "user_id bigint, seen array<bigint>")
    got = {}
    for r in recommend.recommend_for_all(uf, mf, 5, seen=sdf, user_blocks=3, movie_blocks=4).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.movie_id, r.score))
    seen_set = set(seen)
    for u, uv in users.items():
        cands = sorted(((-float(uv @ mv), m) for m, mv in movies.items() if (u, m) not in seen_set))[:5]
        want = [(i + 1, m, -s) for i, (s, m) in enumerate(cands)]
        assert sorted(got.get(u, [])) == want


def test_scoring_memory_does_not_follow_the_number_of_candidates():
    rng = np.random.default_rng(4)
    users = pd.DataFrame({"user_id": range(600), "features": list(rng.normal(size=(600, 4)))})
    movies = pd.DataFrame({"movie_id": range(8192), "features": list(rng.normal(size=(8192, 4)))})
    tracemalloc.start()
    try:
        found = recommend._block_top_k(3, 512)(users, movies)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == 1800 and peak < 50e6


def test_recommend_for_user_scores_the_right_entities(spark):
    # Disjoint id ranges: a user/movie swap would find no factors at all.
    users = spark.createDataFrame([(1, [1.0, 0.0]), (3, [0.0, 2.0])], "user_id bigint, features array<double>")
    movies = spark.createDataFrame([(10, [4.0, 1.0]), (20, [1.0, 2.0]), (30, [3.0, 0.0])], "movie_id bigint, features array<double>")
    got = [(r["rank"], r.movie_id, r.score) for r in recommend.recommend_for_user(3, movies, users, 7).collect()]
    assert got == [(1, 20, 4.0), (2, 10, 2.0), (3, 30, 0.0)]
    seen = spark.createDataFrame([(20,)], "movie_id bigint")
    got = [r.movie_id for r in recommend.recommend_for_user(3, movies, users, 7, seen=seen).collect()]
    assert got == [10, 30]


def test_kmeans_recovers_separated_groups_with_known_silhouette(spark):
    pts = spark.createDataFrame([(1, [0.0, 0.0]), (2, [0.0, 1.0]), (3, [10.0, 0.0]), (4, [10.0, 1.0])], "id bigint, features array<double>")
    model = cluster.kmeans_fit(pts, k=2, seed=1)
    summary = cluster.kmeans_summary(model, pts).collect()
    centres = sorted(tuple(r.center) for r in summary)
    assert centres == [(0.0, 0.5), (10.0, 0.5)]
    assert sorted(r.size for r in summary) == [2, 2]
    labelled = cluster.assign_nearest(pts, [list(c) for c in centres])
    assert cluster.mean_silhouette(labelled).first().silhouette == pytest.approx(0.990050, abs=1e-6)


def _brute_silhouette(x, labels):
    out = []
    for i in range(len(x)):
        own = [j for j in range(len(x)) if labels[j] == labels[i] and j != i]
        if not own:
            out.append(0.0)
            continue
        d = ((x - x[i]) ** 2).sum(axis=1)
        a = d[own].mean()
        b = min(d[[j for j in range(len(x)) if labels[j] == c]].mean() for c in set(labels) if c != labels[i])
        out.append((b - a) / max(a, b))
    return out


def test_point_silhouettes_equal_the_pairwise_definition(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(60, 5))
    labels = [int(v) for v in rng.integers(0, 3, 60)]
    labels[0] = 9  # a cluster of one point scores 0
    df = spark.createDataFrame([(i, x[i].tolist(), labels[i]) for i in range(60)], "id bigint, features array<double>, label int")
    got = {r.id: r.silhouette for r in cluster.point_silhouettes(df, "label").collect()}
    want = _brute_silhouette(x, labels)
    assert max(abs(got[i] - want[i]) for i in range(60)) < 1e-9
    one = df.withColumn("label", F.lit(1))
    assert cluster.mean_silhouette(one, "label").first().silhouette is None


def test_genre_vectors_trim_pieces_and_keep_case(spark):
    movies = spark.createDataFrame(
        [(1, " Drama |Comedy"), (2, "drama||(no genres listed)"), (3, None), (4, "(no genres listed)"), (5, "Comedy|Comedy")],
        "_id bigint, genres string",
    )
    rows = {r._id: (r.features, r.n_genres) for r in cluster.genre_multi_hot(movies).collect()}
    # Vocabulary in code point order: Comedy, Drama, drama.
    assert rows[1] == ([1.0, 1.0, 0.0], 2)
    assert rows[2] == ([0.0, 0.0, 1.0], 1)
    assert rows[3] == ([0.0, 0.0, 0.0], 0)
    assert rows[4] == ([0.0, 0.0, 0.0], 0)
    assert rows[5] == ([1.0, 0.0, 0.0], 1)


def test_block_top_k_meets_every_cell_across_many_partitions(spark):
    rng = np.random.default_rng(5)
    users = {u: rng.normal(size=3) for u in range(3000)}
    movies = {m: rng.normal(size=3) for m in range(10000, 10050)}
    uf = spark.createDataFrame([(u, v.tolist()) for u, v in users.items()], "user_id bigint, features array<double>")
    mf = spark.createDataFrame([(m, v.tolist()) for m, v in movies.items()], "movie_id bigint, features array<double>")
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = recommend.recommend_for_all(uf, mf, 3, user_blocks=8, movie_blocks=2).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    assert len(rows) == 3 * len(users)
    got = {}
    for r in rows:
        got.setdefault(r.user_id, []).append(r.movie_id)
    for u in list(users)[:200]:
        best = sorted(movies, key=lambda m: (-round(float(users[u] @ movies[m]), 6), m))[:3]
        assert sorted(got[u]) == sorted(best)


def test_word_vectors_depend_on_terms_alone(spark):
    # Made-up texts: the same terms in another order, and one entry of a rare term only.
    texts = [(i, "a", "red green blue" if i % 2 else "blue RED, green", None, None) for i in range(8)]
    rows = spark.createDataFrame(
        [*texts, (90, "b", "rare", None, None), (91, "c", None, None, None)],
        "_id long, tmdbId string, title string, overview string, tag_line string",
    ).selectExpr("_id", "tmdbId", "title", "struct(overview, tag_line) AS description")
    got = {r["_id"]: r for r in text_features.word_vectors(rows, size=10, partitions=2).collect()}
    assert len(got) == 10
    assert all(got[i]["n_terms"] == 3 and any(got[i]["vector"]) for i in range(8))
    assert all(abs(a - b) < 1e-5 for i in range(8) for a, b in zip(got[0]["vector"], got[i]["vector"]))
    assert all(got[i]["n_terms"] == 0 and got[i]["vector"] == [0.0] * 10 for i in (90, 91))
    without = text_features.word_vectors(rows.where("_id >= 90"), size=10)
    assert {(r["n_terms"], tuple(r["vector"])) for r in without.collect()} == {(0, (0.0,) * 10)}
