"""Named jobs over a folder of collections: each takes (spark, base_dir).

`base_dir` holds one Parquet collection per name (users, movies, movies_id,
tmdb_payloads, rating_events, embeddings). Each job reads what it needs with
the declared schemas and returns a lazy DataFrame; jobs that must write take
an output location, defaulting to a fresh folder under the session's shared
checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.columns import dot
from cinelytics.operators import approx, catalog, cluster, debias, examples, fold_in, graph, merge, profile
from cinelytics.operators import ratings, recommend, reshape, similar, text_features, titles, trends
from cinelytics.sources import ingest
from cinelytics.session import fresh_path, stable_path
from cinelytics.sources.collections import (
    LINKED_MOVIES,
    declared_nullability,
    query_views,
    read_collection,
    read_table,
    table_path,
    write_collection,
)
from cinelytics.sources.collections import schema_report as _schema_report
from cinelytics.sources.schemas import DECLARED, USERS
from cinelytics.streaming import bursts
from cinelytics.streaming import ratings as streaming


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _write_reports(out_dir: str, frames: dict[str, DataFrame]) -> None:
    """Save small report tables (schemas, first rows), each in its own folder."""
    for name, df in frames.items():
        write_collection(df, f"{out_dir}/{name}")


# Profiles ------------------------------------------------------------------


def gender_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per gender value, grouped exactly as stored."""
    return profile.gender_distribution(_t(spark, base_dir, "users"))


def age_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per exact age value, ranked ascending with the null group first."""
    return profile.age_distribution(_t(spark, base_dir, "users"))


def occupation_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per occupation value, ranked in code point order."""
    return profile.occupation_distribution(_t(spark, base_dir, "users"))


def genre_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """(movie, genre) pairs per genre piece, ranked by genre."""
    return profile.genre_distribution(_t(spark, base_dir, "movies"))


def collection_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of users and movies."""
    return profile.collection_counts(_t(spark, base_dir, "users"), _t(spark, base_dir, "movies"))


def profile_dataset(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts and distributions of users and movies as (dimension, value, n).

    Both collections' schemas and first 30 rows are saved as tables under `out_dir`.
    """
    report = profile.profile_dataset(_t(spark, base_dir, "users"), _t(spark, base_dir, "movies"))
    _write_reports(
        out_dir or fresh_path(spark, "profile_dataset"),
        {
            "users_schema": report.users_schema,
            "movies_schema": report.movies_schema,
            "users_first_rows": report.users_preview,
            "movies_first_rows": report.movies_preview,
        },
    )
    return report.distributions


def schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field of the user collection as read, nested ones included, with its declared nullability."""
    stored = read_collection(spark, table_path(base_dir, "users")).schema
    return _schema_report(spark, declared_nullability(stored, USERS))


def preview_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 30 users with the smallest _id, all columns as stored."""
    return reshape.preview(_t(spark, base_dir, "users"), "_id", 30)


# Reshaping -----------------------------------------------------------------


def external_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The external metadata id of every link document, unfiltered."""
    return reshape.external_ids(_t(spark, base_dir, "movies_id"))


def flatten_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per embedded rating element, as stored (nulls kept, repeats kept)."""
    return reshape.flatten_ratings(_t(spark, base_dir, "users"))


def rating_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed (user, movie, rating) triples for ALS; ids must fit 32 bits."""
    return reshape.rating_triples(_t(spark, base_dir, "users"))


def sql_over_views(
    spark: SparkSession, base_dir: str, views: dict[str, str] | None = None, query: str = LINKED_MOVIES
) -> DataFrame:
    """Run a SQL query over collections under view names of one's own; by default, movies with their links."""
    views = views or {"movies": "movies", "movies_ref": "movies_id"}
    return query_views({view: _t(spark, base_dir, name) for view, name in views.items()}, query)


def explode_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per '|'-separated genre piece of each movie, as stored."""
    return reshape.explode_genres(_t(spark, base_dir, "movies"))


def link_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies joined to their links with a non-empty external id; repeated links repeat rows."""
    return reshape.link_movies(_t(spark, base_dir, "movies"), _t(spark, base_dir, "movies_id"))


def movie_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles of every movie id named in users.movies, null for unknown ids."""
    users = _t(spark, base_dir, "users")
    return reshape.movie_titles(_t(spark, base_dir, "movies"), reshape.distinct_rated_movie_ids(users))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating triples labelled train or test by a seeded md5 bucket of (user, movie)."""
    return reshape.train_test_split(reshape.rating_triples(_t(spark, base_dir, "users")))


# Rating statistics -----------------------------------------------------------


def popular_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies named by more than 100 embedded rating elements."""
    return ratings.popular_movies(_t(spark, base_dir, "users"), min_count=100)


def user_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smallest user id's 20 lowest-rated movies."""
    users = _t(spark, base_dir, "users")
    return ratings.user_ranked_ratings(
        users, _t(spark, base_dir, "movies"), ratings.smallest_user_id(users), 20, ascending=True
    )


def user_favourites(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smallest user id's 20 highest-rated movies."""
    users = _t(spark, base_dir, "users")
    return ratings.user_ranked_ratings(
        users, _t(spark, base_dir, "movies"), ratings.smallest_user_id(users), 20, ascending=False
    )


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embedded rating elements per rating value, with their share."""
    return ratings.rating_histogram(_t(spark, base_dir, "users"))


def rating_activity_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings and distinct active users per UTC month, snapshot and log together."""
    return ratings.rating_activity_monthly(
        _t(spark, base_dir, "users"), _t(spark, base_dir, "rating_events")
    )


def movie_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rated movie: rating count, distinct raters, mean rating, title and genres."""
    return ratings.movie_rating_stats(_t(spark, base_dir, "users"), _t(spark, base_dir, "movies"))


def user_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: array length, rated count, distinct movies, mean and time span."""
    return ratings.user_rating_stats(_t(spark, base_dir, "users"))


def genre_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre: ratings its movies received, distinct rated movies and mean rating."""
    return ratings.genre_rating_stats(_t(spark, base_dir, "users"), _t(spark, base_dir, "movies"))


def top_movies_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most-rated movies of each genre."""
    return ratings.top_movies_per_genre(_t(spark, base_dir, "users"), _t(spark, base_dir, "movies"))


def ratings_by_demographic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating, volume and distinct users per (gender, age)."""
    return ratings.ratings_by_demographic(_t(spark, base_dir, "users"))


def unknown_movie_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embedded or logged ratings naming movies absent from the catalog."""
    return ratings.unknown_movie_ratings(
        _t(spark, base_dir, "users"),
        _t(spark, base_dir, "rating_events"),
        _t(spark, base_dir, "movies"),
    )


def duplicate_user_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """User documents naming one movie more than once: the ratings in time order and the latest."""
    return ratings.duplicate_user_ratings(_t(spark, base_dir, "users"))


def new_user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log activity of user ids missing from the user collection."""
    return ratings.new_user_activity(_t(spark, base_dir, "users"), _t(spark, base_dir, "rating_events"))


# Catalog -------------------------------------------------------------------


def _catalog_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _t(spark, base_dir, "movies"),
        _t(spark, base_dir, "movies_id"),
        _t(spark, base_dir, "tmdb_payloads"),
    )


def parse_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every status-200 response decoded into the description, malformed bodies flagged."""
    return catalog.parse_payloads(_t(spark, base_dir, "tmdb_payloads"))


def latest_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per external id: the latest successful response body, with attempt and failure counts."""
    return catalog.latest_payloads(_t(spark, base_dir, "tmdb_payloads"))


def fetch_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked external ids without a usable metadata response, with the reason and last status."""
    return catalog.fetch_failures(_t(spark, base_dir, "movies_id"), _t(spark, base_dir, "tmdb_payloads"))


def enrich_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked movies with the decoded latest successful metadata response (null when none)."""
    return catalog.enrich_movies(*_catalog_inputs(spark, base_dir))


def parse_release_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Release date text of each id's latest object response, parsed strictly as a date."""
    return catalog.parse_release_date(_t(spark, base_dir, "tmdb_payloads"))


def link_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the eight kinds of link defects, zero counts included."""
    return catalog.link_quality_report(_t(spark, base_dir, "movies"), _t(spark, base_dir, "movies_id"))


def orphan_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link documents whose movie id names no movie in the catalog."""
    return catalog.orphan_links(_t(spark, base_dir, "movies"), _t(spark, base_dir, "movies_id"))


def flatten_description(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched catalog with its description fields lifted to top-level columns."""
    return profile.flatten_description(catalog.enriched_catalog(*_catalog_inputs(spark, base_dir)))


def empty_string_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text column of the enriched catalog: null and blank (white-space only) counts."""
    flat = profile.flatten_description(catalog.enriched_catalog(*_catalog_inputs(spark, base_dir)))
    return profile.empty_string_counts(flat)


def profile_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Null audit of the flattened enriched catalog; its schema and a sample are saved under `out_dir`."""
    report = profile.profile_catalog(catalog.enriched_catalog(*_catalog_inputs(spark, base_dir)))
    _write_reports(
        out_dir or fresh_path(spark, "profile_catalog"), {"flattened_schema": report.flat_schema, "sample": report.sample}
    )
    return report.audit


def catalog_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each enriched-catalog row with our users' rating count and mean beside the service's votes."""
    enriched = catalog.enriched_catalog(*_catalog_inputs(spark, base_dir))
    rated = reshape.rated_elements(_t(spark, base_dir, "users"))
    return catalog.catalog_rating_summary(enriched, rated)


def movies_liked_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of movies that the same users like, for 'who liked this also liked' lists."""
    return ratings.movies_liked_together(_t(spark, base_dir, "users"))


def fetch_retry_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts, retries and final statuses of each metadata fetch run."""
    return catalog.fetch_retry_report(_t(spark, base_dir, "fetch_log"))


def _catalog_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched catalog with repeated links once, saved for the several passes of the text features."""
    movies, links, payloads = _catalog_inputs(spark, base_dir)
    path = fresh_path(spark, "catalog_entries")
    write_collection(catalog.enriched_catalog(movies, links.dropDuplicates(["movieId", "tmdbId"]), payloads), path)
    return spark.read.parquet(path)


def catalog_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF vectors over title, overview and tagline of every catalog entry."""
    return text_features.tfidf(_catalog_entries(spark, base_dir))


def catalog_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sparse vector per catalog entry from genres, release year, votes and text, as input for clustering."""
    return text_features.assembled_features(_catalog_entries(spark, base_dir), _t(spark, base_dir, "movies"))


def catalog_word2vec(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word vectors learned from the catalog's texts, averaged per entry."""
    return text_features.word_vectors(_catalog_entries(spark, base_dir))


def similar_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalog movie the ten others with the most similar text."""
    return similar.similar_movies(_catalog_entries(spark, base_dir))


def cluster_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two clusters of catalog entries by their own features; the centres are saved as table `centers`."""
    out = out_dir or fresh_path(spark, "cluster_catalog")
    write_collection(catalog_features(spark, base_dir), f"{out}/features")
    vectors = cluster.sparse_vectors(spark.read.parquet(f"{out}/features"))
    labelled, model = cluster.cluster_entries(vectors, text_features.ENTRY)
    _write_reports(out, {"centers": cluster.cluster_centers(spark, cluster.center_lists(model))})
    return labelled


# Approximate analytics -------------------------------------------------------


def approx_distinct_raters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per movie in the log: estimated distinct users (HyperLogLog; exact for small counts)."""
    return approx.approx_distinct_raters(_t(spark, base_dir, "rating_events"))


def approx_rating_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per movie: exact count and approximate median and 90th percentile of valid logged ratings."""
    return approx.approx_rating_quantiles(_t(spark, base_dir, "rating_events"))


def approx_heavy_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies holding at least 1% of distinct log events, found without shuffling event rows."""
    return approx.approx_heavy_movies(_t(spark, base_dir, "rating_events"))


def approx_daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: estimated distinct rating users (HyperLogLog) and the exact count of distinct events."""
    return approx.approx_daily_active_users(_t(spark, base_dir, "rating_events"))


def sample_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded 1% Bernoulli sample of distinct log events."""
    return approx.sample_ratings(_t(spark, base_dir, "rating_events"), fraction=0.01, seed=1)


# Rating models -----------------------------------------------------------------


def _triples(spark: SparkSession, base_dir: str) -> DataFrame:
    return reshape.rating_triples(_t(spark, base_dir, "users"))


def trial_parallelism(spark: SparkSession) -> int:
    """Concurrent runs of the grid search: each is a chain of jobs of few tasks, so
    several at once keep the cores busy (at most 9, which make up the grid)."""
    return max(1, min(9, spark.sparkContext.defaultParallelism - 2))


def model_path_for(spark: SparkSession, base_dir: str, model_path: str | None) -> str:
    """The saved model of a data folder lives at one stable place unless named."""
    return model_path or stable_path(spark, "als_model", base_dir)


def als_fit(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit ALS (rank 10, 10 iterations, regularisation 0.1, seed 1) on all ratings,
    save it, and return its factors as (side, id, features)."""
    model = recommend.als_fit(_triples(spark, base_dir))
    model.write().save(model_path or fresh_path(spark, "als_fit"))
    return recommend.factor_table(model)


def evaluate_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on the hash-split training rows; held-out RMSE against the training mean."""
    triples = _triples(spark, base_dir)
    train, test = recommend.split_rows(triples, "42")
    model = recommend.als_fit(train)
    mean = train.agg(F.avg("rating")).scalar()
    u = recommend.user_factors(model).withColumnRenamed("features", "uf")
    m = recommend.movie_factors(model).withColumnRenamed("features", "mf")
    joined = test.join(u, "user_id", "left").join(m, "movie_id", "left")
    ok = F.col("uf").isNotNull() & F.col("mf").isNotNull()
    err = F.col("rating").cast("double") - dot("uf", "mf")
    base_err = F.col("rating").cast("double") - mean
    return joined.agg(
        F.round(F.sqrt(F.avg(F.when(ok, err * err))), 6).alias("rmse"),
        F.round(F.sqrt(F.avg(F.when(ok, base_err * base_err))), 6).alias("baseline_rmse"),
        F.count_if(ok).alias("n_scored"),
        F.count_if(~ok).alias("n_dropped"),
    )


def grid_search(spark: SparkSession, base_dir: str, parallelism: int | None = None) -> DataFrame:
    """All 27 (rank, max_iter, reg_param) trials on the outer training split."""
    train, _ = recommend.split_rows(_triples(spark, base_dir), "42")
    trials, _ = recommend.grid_search(train, parallelism=parallelism or trial_parallelism(spark))
    return trials


def fit_or_load_model(
    spark: SparkSession, base_dir: str, model_path: str | None = None, parallelism: int | None = None
) -> DataFrame:
    """Load or search-and-train the rating model, then score the held-out split."""
    triples = _triples(spark, base_dir)
    result = recommend.fit_or_load(
        triples, model_path_for(spark, base_dir, model_path), parallelism=parallelism or trial_parallelism(spark)
    )
    _, test = recommend.split_rows(triples, "42")
    metrics = recommend.evaluate(
        test, recommend.user_factors(result.model), recommend.movie_factors(result.model), round_scores=False
    )
    p = result.params
    return metrics.select(
        F.lit(p.rank).cast("int").alias("rank"),
        F.lit(p.max_iter).cast("int").alias("max_iter"),
        F.lit(p.reg_param).cast("double").alias("reg_param"),
        F.col("rmse").alias("test_rmse"),
        "n_scored",
        "n_dropped",
        F.lit(result.loaded).alias("loaded"),
    )


def recommend_titles(
    spark: SparkSession, base_dir: str, user_id: int | None = None, k: int = 7, min_count: int = 100,
    model_path: str | None = None,
) -> DataFrame:
    """One user's top k popular movies under the fit-or-loaded model, with titles."""
    users = _t(spark, base_dir, "users")
    movies = _t(spark, base_dir, "movies")
    model = recommend.fit_or_load(
        reshape.rating_triples(users), model_path_for(spark, base_dir, model_path), parallelism=trial_parallelism(spark)
    ).model
    popular = ratings.popular_movies(users, min_count)
    candidates = recommend.popular_candidates(popular, recommend.movie_factors(model))
    uid = user_id if user_id is not None else ratings.smallest_user_id(users)
    top = recommend.recommend_for_user(uid, candidates, recommend.user_factors(model), k)
    return recommend.with_titles(movies, top)


def recommend_all_users(
    spark: SparkSession, base_dir: str, out_path: str | None = None, k: int = 7, min_count: int = 100
) -> DataFrame:
    """Top k popular unseen movies for every user under ALS on all ratings, written as a table."""
    users = _t(spark, base_dir, "users")
    model = recommend.als_fit(reshape.rating_triples(users))
    popular = ratings.popular_movies(users, min_count)
    candidates = recommend.popular_candidates(popular, recommend.movie_factors(model))
    seen = users.select(F.col("_id").alias("user_id"), F.array_compact("movies.movieId").alias("seen"))
    recs = recommend.recommend_for_all(recommend.user_factors(model), candidates, k, seen=seen)
    path = out_path or fresh_path(spark, "recommend_all_users")
    write_collection(recs, path)
    return spark.read.parquet(path)


def fold_in_new_users(
    spark: SparkSession, base_dir: str, store: str | None = None, out_path: str | None = None, k: int = 7, min_count: int = 100
) -> DataFrame:
    """Top k popular movies for users known only from the rating log, written as a table.

    Uses the model published in `store`; only if there is none, one is trained on the stored ratings.
    """
    users = _t(spark, base_dir, "users")
    store = store or stable_path(spark, "rating_model", base_dir)
    model = recommend.current_model(spark, store)
    if model is None:
        model = recommend.als_fit(reshape.rating_triples(users))
        recommend.publish_model(model, store)
    factors = recommend.movie_factors(model)
    rated = merge.latest_events(_t(spark, base_dir, "rating_events")).join(
        users.select(F.col("_id").alias("userId")), "userId", "left_anti"
    ).select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "e.rating")
    candidates = recommend.popular_candidates(ratings.popular_movies(users, min_count), factors)
    seen = rated.groupBy("user_id").agg(F.collect_list("movie_id").alias("seen"))
    path = out_path or fresh_path(spark, "fold_in_new_users")
    write_collection(recommend.recommend_for_all(fold_in.fold_in(rated, factors), candidates, k, seen=seen), path)
    return spark.read.parquet(path)


def explain_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reason for every recommendation: a movie the user likes whose admirers like the recommended one too."""
    users = _t(spark, base_dir, "users")
    return ratings.explain_recommendations(recommend_all_users(spark, base_dir), users, _t(spark, base_dir, "movies"))


def ranking_features(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Examples for a ranking model, one for each logged rating, written as a table."""
    path = out_path or fresh_path(spark, "ranking_features")
    write_collection(examples.ranking_features(_t(spark, base_dir, "users"), _t(spark, base_dir, "rating_events")), path)
    return spark.read.parquet(path)


def evaluate_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well top-seven lists by model and by popularity find movies that users liked in held-out ratings."""
    return recommend.evaluate_recommendations(_triples(spark, base_dir))


def refresh_model(
    spark: SparkSession, base_dir: str, cutoff: str = "2026-06-01 00:00:00+00:00", store: str | None = None,
    merged_path: str | None = None,
) -> DataFrame:
    """Retrain on stored ratings and those logged before `cutoff`; replace the model in `store` if that is better.

    Both models are tested on the latest logged rating per user and movie since `cutoff`.
    """
    users = _t(spark, base_dir, "users")
    events = _t(spark, base_dir, "rating_events")
    moment = F.lit(cutoff).cast("timestamp")
    # Saved before it is taken apart: Spark would push the filters of an explode
    # into the merge, which then sorts a user's ratings again for each of them.
    path = merged_path or fresh_path(spark, "merged_ratings")
    write_collection(merge.upsert_user_ratings(users, events.where(F.col("ts") < moment)), path)
    merged = spark.read.parquet(path)
    test = merge.latest_events(events.where(F.col("ts") >= moment)).select(
        F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "e.rating"
    )
    return recommend.refresh_model(
        reshape.rating_triples(users), reshape.rating_triples(merged), test, store or fresh_path(spark, "model_store")
    )


def cluster_users_by_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-cluster k-means over ALS user factors, with each user's silhouette."""
    model = recommend.als_fit(_triples(spark, base_dir))
    factors = recommend.user_factors(model).select(
        "user_id", F.transform("features", lambda x: x.cast("double")).alias("features")
    )
    km = cluster.kmeans_fit(factors, k=2, seed=1)
    labelled = cluster.assign_nearest(factors, cluster.center_lists(km))
    return cluster.point_silhouettes(labelled).select("user_id", "cluster", "silhouette")


# Clustering --------------------------------------------------------------------


def _embedding_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return cluster.clean_vectors(_t(spark, base_dir, "embeddings"), "vec_id", "embedding")


def kmeans_fit(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Two-cluster k-means on the embedding vectors, saved; centres with size and cost."""
    vectors = _embedding_vectors(spark, base_dir)
    model = cluster.kmeans_fit(vectors, k=2, seed=1, max_iter=20, tol=1e-4)
    model.write().save(model_path or fresh_path(spark, "kmeans_model"))
    return cluster.kmeans_summary(model, vectors)


def cluster_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hash-split embeddings, fit on training rows, label and score held-out rows."""
    return cluster.cluster_report(_embedding_vectors(spark, base_dir))


def genre_multi_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's genres as a 0/1 vector over the sorted, trimmed genre vocabulary."""
    return cluster.genre_multi_hot(_t(spark, base_dir, "movies"))


def cluster_movies_by_genre(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """k-means (k = 8, seed 1) over genre indicator vectors; one cluster per movie."""
    vectors = cluster.genre_multi_hot(_t(spark, base_dir, "movies")).select("_id", "features")
    model = cluster.kmeans_fit(vectors, k=k, seed=1, max_iter=20)
    return cluster.kmeans_labels(model, vectors, "_id")


# Catalog clean-up and fair ratings ------------------------------------------------


def clean_catalog(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The catalog with names apart from years and one spelling per genre, written as a table."""
    path = out_path or fresh_path(spark, "clean_catalog")
    write_collection(titles.clean_catalog(_t(spark, base_dir, "movies")), path)
    return spark.read.parquet(path)


def description_history(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Every version of each movie description that the metadata service gave, written as a table."""
    path = out_path or fresh_path(spark, "description_history")
    write_collection(catalog.description_history(_t(spark, base_dir, "tmdb_payloads")), path)
    return spark.read.parquet(path)


def duplicate_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies that the catalog lists under several ids, misspelt titles included, with one id for each film."""
    return titles.duplicate_movies(_t(spark, base_dir, "movies"))


def debiased_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's mean rating, corrected for how harshly its raters judge and for having few of them."""
    return debias.debiased_ratings(_t(spark, base_dir, "users"))


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of the users who began in a month that still rate in each later month."""
    return ratings.user_retention(_t(spark, base_dir, "users"), _t(spark, base_dir, "rating_events"))


def rating_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, ratings and mean rating by gender, age and occupation, with all subtotals."""
    return ratings.rating_cube(_t(spark, base_dir, "users"))


def rating_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months of the rating log whose ratings are distributed unlike the stored ones."""
    return trends.rating_drift(_t(spark, base_dir, "users"), _t(spark, base_dir, "rating_events"))


def rating_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many ratings to expect for each movie in the month that is under way."""
    return trends.rating_forecast(_t(spark, base_dir, "users"), _t(spark, base_dir, "rating_events"))


def rating_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies that many users came to like one after another, for 'watch next' lists."""
    return trends.rating_sequences(_t(spark, base_dir, "users"))


def movie_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How central each movie is among those that the same users like; 1 is average."""
    pairs = ratings.movies_liked_together(_t(spark, base_dir, "users"))
    scores = graph.centrality(pairs.select(F.col("movie_id").alias("a"), F.col("other_id").alias("b"), F.col("n_both").alias("weight")))
    movies = _t(spark, base_dir, "movies").select(F.col("_id").alias("movie_id"), "title")
    return scores.withColumnRenamed("node", "movie_id").join(movies, "movie_id", "left").select("movie_id", "title", F.col("score").alias("influence"))


# Writing jobs --------------------------------------------------------------------


def build_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Link, decode the latest successful response once per id, attach it, and
    save the enriched catalog as table `movies_full`; returns the saved table."""
    out = out_dir or fresh_path(spark, "build_catalog")
    enriched = catalog.enriched_catalog(*_catalog_inputs(spark, base_dir))
    write_collection(enriched, f"{out}/movies_full")
    return spark.read.parquet(f"{out}/movies_full")


def refresh_catalog(
    spark: SparkSession, base_dir: str, cutoff: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Build the catalog from responses before `cutoff`, then upsert the later ones.

    The merged catalog goes to a new location next to the stored one. Without
    a cutoff, the median request time splits the log.
    """
    movies, links, payloads = _catalog_inputs(spark, base_dir)
    if cutoff is None:
        # Read once: both parts of the log must be cut at the same instant.
        middle = payloads.agg(F.percentile_approx(F.unix_micros("fetched_at"), 0.5)).first()[0]
        cutoff_col = F.timestamp_micros(F.lit(middle))
    else:
        cutoff_col = F.lit(cutoff).cast("timestamp")
    out = out_dir or fresh_path(spark, "refresh_catalog")
    before = payloads.where(F.col("fetched_at") < cutoff_col)
    after = payloads.where(F.col("fetched_at") >= cutoff_col)
    write_collection(catalog.enriched_catalog(movies, links, before), f"{out}/stored")
    stored = spark.read.parquet(f"{out}/stored")
    write_collection(catalog.refresh_catalog(stored, after), f"{out}/merged")
    return spark.read.parquet(f"{out}/merged")


def ingest_collections(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate users, movies and movies_id against their declared schemas and
    write them (rejects to a quarantine table); one count row per collection."""
    names = ["users", "movies", "movies_id"]
    return ingest.ingest_collections(
        spark,
        {n: table_path(base_dir, n) for n in names},
        {n: DECLARED[n] for n in names},
        out_dir or fresh_path(spark, "ingest_collections"),
    )


def upsert_user_ratings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge valid logged ratings into the user documents, written to a new location."""
    merged = merge.upsert_user_ratings(_t(spark, base_dir, "users"), _t(spark, base_dir, "rating_events"))
    out = out_dir or fresh_path(spark, "upsert_user_ratings")
    write_collection(merged, out)
    return spark.read.parquet(out)


# Streaming jobs over the rating log -------------------------------------------------
#
# Each job streams the log from `base_dir` with an available-now trigger, waits
# for it to drain, and returns the resulting table. Given the `out_dir` of an
# earlier run it resumes from that run's checkpoint; by default it starts anew
# in a fresh folder under the checkpoint directory. On a cluster the same `start_*` functions run
# continuously with a processing-time trigger instead.


def _run_stream(
    spark: SparkSession, base_dir: str, out_dir: str | None, name: str, start, *dirs: str
) -> list[str]:
    root = out_dir or fresh_path(spark, name)
    # A backlog is consumed in micro-batches of at most this many files.
    stream = streaming.read_log_stream(spark, table_path(base_dir, "rating_events"), max_files_per_trigger=1000)
    paths = [f"{root}/{d}" for d in dirs]
    start(stream, *paths, f"{root}/checkpoint").awaitTermination()
    return paths


def stream_ingest_ratings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the log, de-duplicates and validates it; the appended valid ratings."""
    ratings_dir, _ = _run_stream(spark, base_dir, out_dir, "stream_ingest", streaming.start_ingest, "ratings", "quarantine")
    return streaming.read_appended(spark, ratings_dir, streaming.RATING_COLUMNS)


def stream_quarantine_ratings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the log; invalid events with the reason they were set aside."""
    _, quarantine_dir = _run_stream(spark, base_dir, out_dir, "stream_ingest", streaming.start_ingest, "ratings", "quarantine")
    return streaming.read_appended(spark, quarantine_dir, streaming.QUARANTINE_COLUMNS)


def stream_latest_ratings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the log; the current rating per (user, movie) with its event count."""
    (table,) = _run_stream(spark, base_dir, out_dir, "stream_latest", streaming.start_latest_ratings, "latest")
    return streaming.read_latest_ratings(spark, table)


def stream_movie_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the log; running per-movie counts, distinct users, mean and latest time."""
    (table,) = _run_stream(spark, base_dir, out_dir, "stream_movie_counts", streaming.start_movie_user_totals, "totals")
    return streaming.read_movie_counts(spark, table)


def stream_hourly_movie_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the log; per UTC hour and movie the events that were not late."""
    (table,) = _run_stream(spark, base_dir, out_dir, "stream_hourly", streaming.start_hourly_movie_counts, "hourly")
    return streaming.read_hourly_movie_counts(spark, table)


def stream_late_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the log; events arriving over an hour after their hour ended, with the delay."""
    (table,) = _run_stream(spark, base_dir, out_dir, "stream_late", streaming.start_late_events, "late")
    return streaming.read_appended(spark, table, streaming.LATE_COLUMNS)


def stream_trending_movies(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the log; per UTC day the ten movies with the most distinct raters."""
    (table,) = _run_stream(spark, base_dir, out_dir, "stream_trending", streaming.start_daily_raters, "raters")
    return streaming.read_trending_movies(spark, table)


def stream_user_sessions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the log into an activity table; sessions split by 30 idle minutes."""
    (table,) = _run_stream(spark, base_dir, out_dir, "stream_sessions", streaming.start_activity_log, "activity")
    return streaming.user_sessions(streaming.read_appended(spark, table, streaming.ACTIVITY_COLUMNS))


def stream_rating_bursts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the log; users and days with far more events than in the week before."""
    (table,) = _run_stream(spark, base_dir, out_dir, "stream_bursts", bursts.start_rating_bursts, "alerts")
    return bursts.read_rating_bursts(spark, table)
