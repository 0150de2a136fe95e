"""Results that must not depend on copies, cluster counts, fractions or look-alike paths."""

from pyspark.sql import functions as F

from cinelytics import session
from cinelytics.operators import approx, catalog, cluster, recommend
from cinelytics.sources import ingest
from cinelytics.sources.schemas import USERS


def test_heavy_movies_are_found_among_many_copies(spark):
    events = spark.range(1000).select(
        F.col("id").alias("event_id"), F.when(F.col("id") < 11, 1).otherwise(F.col("id") + 10).alias("movieId")
    )
    copied = events.union(events.where("event_id >= 100 AND event_id < 900"))
    assert [r.movie_id for r in approx.approx_heavy_movies(copied).collect()] == [1]


def test_silhouettes_of_many_clusters(spark):
    points = spark.range(3000).select(
        (F.col("id") % 1500).cast("int").alias("cluster"),
        F.array((F.col("id") % 1500).cast("double"), (F.col("id") / 30000).cast("double")).alias("features"),
    )
    scored = cluster.point_silhouettes(points)
    assert scored.where("silhouette > 0.9").count() == 3000


def test_als_blocks_do_not_follow_the_cluster():
    als = recommend.als_estimator(recommend.AlsParams())
    assert (als.getNumUserBlocks(), als.getNumItemBlocks()) == (10, 10)


def test_fractions_in_integer_fields_are_rejected_at_any_depth(spark):
    raw = spark.createDataFrame(
        [(1, 18.0, [(5, 4.0)]), (2, 18.9, [(5, 4.0)]), (3, 18.0, [(5, 4.5)])],
        "_id bigint, age double, movies array<struct<movieId:bigint,rating:double>>",
    )
    reasons = {r["_id"]: r["reason"] for r in ingest.validate(raw, USERS).collect()}
    assert reasons == {1: None, 2: "bad_type:age", 3: "bad_type:movies"}


def test_stable_paths_of_similar_folders_differ(spark):
    paths = {session.stable_path(spark, "als_model", p) for p in ("/data/a/b", "/data/a_b", "/data/a/b/")}
    assert len(paths) == 3
    assert session.stable_path(spark, "m", "/data/a") == session.stable_path(spark, "m", "/data/a")


def test_an_external_id_with_a_line_break_is_not_numeric(spark):
    movies = spark.createDataFrame([(1, "A", "x")], "_id bigint, title string, genres string")
    links = spark.createDataFrame([("a", 1, "tt1", "123\n")], "_id string, movieId bigint, imdbId string, tmdbId string")
    report = {r[0]: r[1] for r in catalog.link_quality_report(movies, links).collect()}
    assert report["non_numeric_external_id"] == 1


def test_without_genres_vectors_are_empty(spark):
    movies = spark.createDataFrame([(1, "(no genres listed)"), (2, None)], "_id bigint, genres string")
    assert [r.features for r in cluster.genre_multi_hot(movies).collect()] == [[], []]
