"""Training and clustering jobs on the generated tables, checked by the laws they promise."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelytics.operators import cluster, ratings, recommend, reshape
from cinelytics.plans import jobs
from cinelytics.sources.collections import read_table
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def _nearest(points, centres):
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), d.min(axis=1)


def test_als_fit_beats_the_mean_on_its_training_data(spark, base):
    factors = jobs.als_fit(spark, base).collect()
    users = {r.id: np.array(r.features) for r in factors if r.side == "user"}
    movies = {r.id: np.array(r.features) for r in factors if r.side == "movie"}
    triples = reshape.rating_triples(read_table(spark, base, "users")).collect()
    assert set(users) == {t.user_id for t in triples} and set(movies) == {t.movie_id for t in triples}
    assert all(len(v) == 10 for v in users.values())
    y = np.array([t.rating for t in triples])
    pred = np.array([users[t.user_id] @ movies[t.movie_id] for t in triples])
    assert np.sqrt(((y - pred) ** 2).mean()) < np.sqrt(((y - y.mean()) ** 2).mean())


def test_evaluate_model_beats_its_baseline(spark, base):
    row = jobs.evaluate_model(spark, base).first()
    assert row.rmse < row.baseline_rmse
    triples = reshape.rating_triples(read_table(spark, base, "users"))
    _, test = recommend.split_rows(triples, "42")
    assert row.n_scored + row.n_dropped == test.count()


def test_recommend_all_users_ranks_popular_unseen_movies(spark, base):
    recs = jobs.recommend_all_users(spark, base).collect()
    users = read_table(spark, base, "users")
    popular = {r.movie_id for r in ratings.popular_movies(users, 100).collect()}
    seen = {(r._id, m) for r in users.select("_id", "movies.movieId").collect() for m in (r.movieId or [])}
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert by_user
    for uid, rows in by_user.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        assert len({r.movie_id for r in rows}) == len(rows)
        assert all(r.movie_id in popular and (uid, r.movie_id) not in seen for r in rows)


def test_kmeans_fit_centres_are_means_of_nearest_rows(spark, base):
    rows = jobs.kmeans_fit(spark, base).collect()
    vec = cluster.clean_vectors(read_table(spark, base, "embeddings"), "vec_id", "embedding").collect()
    x = np.array([r.features for r in vec])
    centres = np.array([r.center for r in sorted(rows, key=lambda r: r.cluster)])
    labels, dist = _nearest(x, centres)
    assert sum(r.size for r in rows) == len(x)
    for r in rows:
        members = x[labels == r.cluster]
        assert r.size == len(members)
        assert r.cost == pytest.approx(dist[labels == r.cluster].sum(), rel=1e-9)
        assert np.abs(members.mean(axis=0) - np.array(r.center)).max() <= 1e-4 * max(1.0, np.abs(r.center).max())


def test_cluster_report_labels_held_out_rows_by_nearest_centre(spark, base):
    rows = sorted(jobs.cluster_report(spark, base).collect(), key=lambda r: r.cluster)
    assert [r.cluster for r in rows] == [0, 1]
    assert rows[0].silhouette == rows[1].silhouette
    vec = cluster.clean_vectors(read_table(spark, base, "embeddings"), "vec_id", "embedding")
    from cinelytics.functions.columns import hash_bucket

    held = vec.where(hash_bucket("1", "vec_id") >= 80).collect()
    x = np.array([r.features for r in held])
    labels, _ = _nearest(x, np.array([r.center for r in rows]))
    assert [int((labels == c).sum()) for c in (0, 1)] == [r.n_test for r in rows]


def test_cluster_movies_by_genre_keeps_equal_genre_sets_together(spark, base):
    labels = {r._id: r.cluster for r in jobs.cluster_movies_by_genre(spark, base).collect()}
    vectors = {r._id: tuple(r.features) for r in jobs.genre_multi_hot(spark, base).collect()}
    assert labels.keys() == vectors.keys()
    by_set = {}
    for mid, v in vectors.items():
        by_set.setdefault(v, set()).add(labels[mid])
    assert all(len(c) == 1 for c in by_set.values())
    assert set(labels.values()) <= set(range(8))


def test_cluster_users_by_factors_covers_every_rating_user(spark, base):
    rows = jobs.cluster_users_by_factors(spark, base).collect()
    raters = reshape.rating_triples(read_table(spark, base, "users")).select("user_id").distinct().count()
    assert len(rows) == raters
    assert {r.cluster for r in rows} <= {0, 1}
    assert all(-1.0 <= r.silhouette <= 1.0 for r in rows)


def test_recommend_titles_are_the_models_best_popular_movies(spark, base):
    out = jobs.recommend_titles(spark, base).collect()
    users = read_table(spark, base, "users")
    model = recommend.fit_or_load(
        reshape.rating_triples(users), jobs.model_path_for(spark, base, None)
    ).model
    uid = ratings.smallest_user_id(users)
    uf = {r.user_id: np.array(r.features, dtype=float) for r in recommend.user_factors(model).collect()}
    mf = {r.movie_id: np.array(r.features, dtype=float) for r in recommend.movie_factors(model).collect()}
    popular = [r.movie_id for r in ratings.popular_movies(users, 100).collect() if r.movie_id in mf]
    scored = sorted((-round(float(uf[uid] @ mf[m]), 6), m) for m in popular)[:7]
    assert [(r["rank"], r.movie_id) for r in out] == [(i + 1, m) for i, (_, m) in enumerate(scored)]
    assert [r.score for r in out] == pytest.approx([-s for s, _ in scored], abs=2e-6)


def test_recommend_titles_fits_only_the_model_it_uses_to_the_end(spark, data_root, tmp_path, monkeypatch):
    fit, iterations = recommend.als_fit, []
    monkeypatch.setattr(recommend, "als_fit", lambda t, p: iterations.append(p.max_iter) or fit(t, p))
    jobs.recommend_titles(spark, f"{data_root}/sf0.001", model_path=str(tmp_path / "model"))
    assert sum(iterations) in (4, 10, 15)


def test_the_whole_search_runs_at_once_on_twelve_cores():
    cluster_of_12 = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=12))
    assert jobs.trial_parallelism(cluster_of_12) == len(recommend.GRID_RANKS) * len(recommend.GRID_REG_PARAMS)


def test_fit_or_load_model_beats_the_training_mean_on_held_out_rows(spark, base):
    row = jobs.fit_or_load_model(spark, base).first()
    assert (row["rank"], row.max_iter) in {(r, i) for r in (5, 7, 10) for i in (4, 10, 15)}
    assert row.reg_param in (0.001, 0.01, 0.1)
    triples = reshape.rating_triples(read_table(spark, base, "users"))
    train, test = recommend.split_rows(triples, "42")
    mean = train.agg(F.avg("rating")).first()[0]
    model = recommend.fit_or_load(triples, jobs.model_path_for(spark, base, None)).model
    scored = model.transform(test)
    baseline = scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2)))).first()[0]
    assert row.test_rmse < baseline
    assert row.n_scored == scored.count() and row.n_scored + row.n_dropped == test.count()


def test_grid_search_job_covers_the_grid_and_marks_the_minimum(spark, base):
    rows = jobs.grid_search(spark, base).collect()
    grid = {(r, i, g) for r in (5, 7, 10) for i in (4, 10, 15) for g in (0.001, 0.01, 0.1)}
    assert {(r["rank"], r.max_iter, r.reg_param) for r in rows} == grid
    best = [r for r in rows if r.is_best]
    assert len(best) == 1
    finite = [r for r in rows if r.rmse is not None]
    low = min(r.rmse for r in finite)
    first = min((r for r in finite if r.rmse == low), key=lambda r: (r["rank"], r.max_iter, r.reg_param))
    assert best[0] == first


def test_popularity_lists_are_judged_as_in_sql_and_the_model_covers_the_same_users(spark, base):
    result = jobs.evaluate_recommendations(spark, base).cache()
    assert_same(result.where("method = 'popularity'"), duck(base), recommend.POPULARITY_LISTS_SQL)
    by_method = {r.method: r for r in result.collect()}
    assert by_method["model"].n_users == by_method["popularity"].n_users > 0
    assert 0 < by_method["model"].precision < 1 and 0 < by_method["model"].ndcg < 1


def test_refreshed_model_takes_the_stored_ones_place_only_when_better(spark, base, tmp_path):
    store = str(tmp_path / "store")
    row = jobs.refresh_model(spark, base, store=store).first()
    assert row.new_rmse < row.baseline_rmse and row.n_test > 0
    assert row.replaced == (row.new_rmse < row.stored_rmse)
    assert spark.read.parquet(f"{store}/published").count() == 1 + row.replaced
    # The same ratings again give the same model, which is no better than the one in use.
    again = jobs.refresh_model(spark, base, store=store).first()
    if row.replaced:
        assert again.stored_rmse == pytest.approx(row.new_rmse, rel=1e-6)


def test_a_refreshed_model_is_fitted_to_saved_merged_ratings(spark, base, tmp_path):
    path = str(tmp_path / "merged")
    row = jobs.refresh_model(spark, base, store=str(tmp_path / "store"), merged_path=path).first()
    assert spark.read.parquet(path).selectExpr("sum(size(movies))").first()[0] == row.n_new


def test_catalog_clusters_keep_entries_with_their_nearer_mean(spark, base, tmp_path):
    out = str(tmp_path / "clusters")
    rows = {(r._id, r.tmdbId): r for r in jobs.cluster_catalog(spark, base, out_dir=out).collect()}
    features = spark.read.parquet(f"{out}/features").collect()
    assert spark.read.parquet(f"{out}/centers").count() == 2
    x = np.zeros((len(features), features[0].size))
    for i, f in enumerate(features):
        x[i, f.indices] = f["values"]
    mine = [rows[f._id, f.tmdbId] for f in features]
    cluster_of = np.array([r.cluster for r in mine])
    train = np.array([not r.held_out for r in mine])
    means = np.array([x[train & (cluster_of == c)].mean(axis=0) for c in (0, 1)])
    d = ((x[:, None] - means[None]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), cluster_of]
    assert (own <= d.min(axis=1) * 1.001).all()
    assert len({r.silhouette for r in mine}) == 1 and -1 <= mine[0].silhouette <= 1
