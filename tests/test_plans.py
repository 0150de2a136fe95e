"""Physical plans: top-k operators, pushdown, pruning, and Python only where intended."""

import pytest
from pyspark.sql import functions as F

from cinelytics.operators import ratings, recommend
from cinelytics.plans import jobs
from cinelytics.sources.collections import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapCoGroupsInPandas", "FlatMapGroupsInPandas")

SQL_ONLY = [
    "gender_distribution", "age_distribution", "genre_distribution", "profile_dataset", "movie_rating_stats",
    "user_rating_stats", "genre_rating_stats", "top_movies_per_genre", "ratings_by_demographic",
    "unknown_movie_ratings", "duplicate_user_ratings", "new_user_activity", "rating_activity_monthly",
    "parse_payloads", "latest_payloads", "enrich_movies", "fetch_failures", "parse_release_date",
    "link_quality_report", "catalog_rating_summary", "approx_distinct_raters", "approx_rating_quantiles",
    "approx_heavy_movies", "approx_daily_active_users", "sample_ratings", "genre_multi_hot",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SQL_ONLY)
def test_no_python_in_sql_only_queries(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_top_k_per_genre_limits_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.top_movies_per_genre(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_user_filter_reaches_the_parquet_scan(spark, data_root):
    base = f"{data_root}/sf0.01"
    users = read_table(spark, base, "users")
    df = ratings.user_ranked_ratings(users, read_table(spark, base, "movies"), 1122, 20)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(_id), EqualTo(_id,1122)]" in plan


def test_projection_reads_only_the_needed_column(spark, data_root):
    plan = _plan(jobs.external_ids(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<tmdbId:string>" in plan


def test_single_user_top_k_is_a_sorted_limit(spark, data_root):
    users = spark.createDataFrame([(1, [1.0, 0.0])], "user_id bigint, features array<double>")
    movies = spark.range(100).select(F.col("id").alias("movie_id"), F.array(F.rand(1), F.rand(2)).alias("features"))
    plan = _plan(recommend.recommend_for_user(1, movies, users, 7))
    assert "TakeOrderedAndProject" in plan


def test_preview_pushes_its_key_cutoff_into_the_scan(spark, data_root):
    plan = _plan(jobs.preview_users(spark, f"{data_root}/sf0.01"))
    assert "LessThanOrEqual(_id," in plan and "TakeOrderedAndProject" in plan


def test_profile_saves_schemas_and_first_rows(spark, data_root, tmp_path):
    assert jobs.profile_dataset(spark, f"{data_root}/sf0.001", str(tmp_path)).count() > 0
    fields = {r["path"] for r in spark.read.parquet(f"{tmp_path}/users_schema").collect()}
    assert "movies[].ratedAt" in fields
    assert spark.read.parquet(f"{tmp_path}/users_first_rows").count() > 0


NO_PAIRS = SQL_ONLY + [
    "user_preferences", "movie_titles", "link_movies", "train_test_split", "collection_counts",
    "profile_catalog", "empty_string_counts", "flatten_description",
]


@pytest.mark.parametrize("name", NO_PAIRS)
def test_no_cross_products(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_all_users_scoring_emits_no_pair_rows(spark):
    users = spark.range(50).select(F.col("id").alias("user_id"), F.array(F.rand(1), F.rand(2)).alias("features"))
    movies = spark.range(40).select(F.col("id").alias("movie_id"), F.array(F.rand(3), F.rand(4)).alias("features"))
    plan = _plan(recommend.recommend_for_all(users, movies, 3, user_blocks=2, movie_blocks=2))
    assert "FlatMapCoGroupsInPandas" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_catalog_profile_saves_its_flattened_schema_and_sample(spark, data_root, tmp_path):
    assert jobs.profile_catalog(spark, f"{data_root}/sf0.001", str(tmp_path)).first().n_rows > 0
    fields = {r["path"] for r in spark.read.parquet(f"{tmp_path}/flattened_schema").collect()}
    assert "vote_average" in fields
    assert spark.read.parquet(f"{tmp_path}/sample").count() > 0


def test_one_users_candidates_are_scored_without_pairing_tables(spark):
    users = spark.range(50).select(F.col("id").alias("user_id"), F.array(F.rand(1), F.rand(2)).alias("features"))
    movies = spark.range(40).select(F.col("id").alias("movie_id"), F.array(F.rand(3), F.rand(4)).alias("features"))
    top = recommend.recommend_for_user(1, movies, users, 7)
    assert "CartesianProduct" not in _plan(top) and "NestedLoop" not in _plan(top)
    assert top.count() == 7
    assert recommend.recommend_for_user(-1, movies, users, 7).count() == 0
