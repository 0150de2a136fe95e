"""Projections, flattening and splitting of the nested collections.

Most operators here are narrow (no shuffle). The joins (`link_movies`,
`movie_titles`, `filter_by_key` with a key table) are single equi-joins that
Spark plans by size: AQE turns them into broadcast joins only when a side is
measured small at run time. `distinct_rated_movie_ids` is one aggregation
with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.columns import hash_bucket, split_genres

INT_MAX = 2147483647


def flatten_ratings(users: DataFrame) -> DataFrame:
    """One row (_id, movieId, rating) per element of users.movies, as stored.

    A null or empty array gives no row; elements with nulls still give a row.
    """
    return users.select("_id", F.inline("movies")).select("_id", "movieId", "rating")


FLATTEN_RATINGS_SQL = """
SELECT _id, m.movieId AS movieId, m.rating AS rating
FROM (SELECT _id, unnest(movies) AS m FROM users)
"""


def rated_elements(users: DataFrame) -> DataFrame:
    """Embedded ratings with non-null movie and rating: (user_id, movie_id, rating, rated_at)."""
    return (
        users.select(F.col("_id").alias("user_id"), F.inline("movies"))
        .where(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
        .select(
            "user_id",
            F.col("movieId").alias("movie_id"),
            "rating",
            F.col("ratedAt").alias("rated_at"),
        )
    )


def _int_id(c: str) -> F.Column:
    """Keep an id as bigint but fail the job if it does not fit a 32-bit int."""
    too_wide = F.raise_error(F.concat(F.lit(f"{c} does not fit in 32 bits: "), F.col(c).cast("string")))
    return F.when(F.col(c).between(-INT_MAX - 1, INT_MAX) | F.col(c).isNull(), F.col(c)).otherwise(
        too_wide.cast("bigint")
    )


def rating_triples(users: DataFrame) -> DataFrame:
    """Typed (user_id, movie_id, rating float) triples ready for ALS.

    Repeats stay. Ids outside the 32-bit range raise an error instead of being
    hashed or truncated, since ALS keys are ints and collisions merge entities.
    """
    return rated_elements(users).select(
        _int_id("user_id").alias("user_id"),
        _int_id("movie_id").alias("movie_id"),
        F.col("rating").cast("float").alias("rating"),
    )


RATING_TRIPLES_SQL = """
SELECT _id AS user_id, m.movieId AS movie_id, CAST(m.rating AS FLOAT) AS rating
FROM (SELECT _id, unnest(movies) AS m FROM users)
WHERE m.movieId IS NOT NULL AND m.rating IS NOT NULL
"""


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row (_id, title, genre) per '|'-separated piece of genres, as stored."""
    return movies.select("_id", "title", F.explode(split_genres("genres")).alias("genre"))


EXPLODE_GENRES_SQL = """
SELECT _id, title, unnest(string_split(genres, '|')) AS genre
FROM movies WHERE genres IS NOT NULL
"""


def external_ids(links: DataFrame) -> DataFrame:
    """The external metadata id of every link document, unfiltered."""
    return links.select("tmdbId")


EXTERNAL_IDS_SQL = "SELECT tmdbId FROM movies_id"


def linked_filter(links: DataFrame) -> DataFrame:
    """Links with an external id that is neither null nor exactly ''."""
    return links.where(F.col("tmdbId").isNotNull() & (F.col("tmdbId") != ""))


def link_movies(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Inner join of movies to their usable links: (_id, title, genres, tmdbId).

    Each matching link gives a row, so repeated links multiply rows.
    """
    usable = linked_filter(links).where(F.col("movieId").isNotNull()).select("movieId", "tmdbId")
    return movies.join(usable, movies["_id"] == usable["movieId"], "inner").select(
        movies["_id"], "title", "genres", "tmdbId"
    )


LINK_MOVIES_SQL = """
SELECT m._id, m.title, m.genres, l.tmdbId
FROM movies m JOIN movies_id l ON m._id = l.movieId
WHERE l.tmdbId IS NOT NULL AND l.tmdbId <> ''
"""


def filter_by_key(df: DataFrame, key: str, keys: object) -> DataFrame:
    """Rows whose `key` equals a value, or is in a one-column DataFrame of keys.

    A single value stays a literal predicate, which Parquet scans push down;
    a table of keys becomes a left-semi join, planned by size (broadcast only
    once AQE has measured the key table small).
    """
    if isinstance(keys, DataFrame):
        wanted = keys.select(F.col(keys.columns[0]).alias(key)).distinct()
        return df.join(wanted, key, "left_semi")
    return df.where(F.col(key) == F.lit(keys))


def distinct_rated_movie_ids(users: DataFrame) -> DataFrame:
    """Every distinct non-null movieId named in users.movies, as movie_id."""
    return (
        users.select(F.explode("movies.movieId").alias("movie_id"))
        .where(F.col("movie_id").isNotNull())
        .distinct()
    )


def movie_titles(movies: DataFrame, ids: DataFrame) -> DataFrame:
    """Title and genres for each movie_id of `ids`, null when the catalog lacks it."""
    catalog = movies.select(F.col("_id").alias("movie_id"), "title", "genres")
    return ids.select("movie_id").join(catalog, "movie_id", "left")


MOVIE_TITLES_SQL = """
SELECT i.movie_id, m.title, m.genres
FROM (SELECT DISTINCT m.movieId AS movie_id
      FROM (SELECT unnest(movies) AS m FROM users) WHERE m.movieId IS NOT NULL) i
LEFT JOIN movies m ON m._id = i.movie_id
"""


def titles_for_few(movies: DataFrame, ranked: DataFrame, key: str = "movie_id") -> DataFrame:
    """Attach title and genres to a result of at most a few rows (a top-n list).

    The few keys are broadcast into a semi-join so the catalog is filtered at
    its scan side instead of being shuffled; the outer join then runs between
    two small inputs. Only use it where `ranked` is bounded by a limit.
    """
    keys = ranked.select(F.col(key).alias("_id")).distinct()
    found = movies.join(F.broadcast(keys), "_id", "left_semi").select(
        F.col("_id").alias(key), "title", "genres"
    )
    return ranked.join(found, key, "left")


def preview(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The first n rows by `key` ascending, nulls first.

    The n-th smallest key is found first from the key column alone (one
    number to the driver); the rows are then read with `key <= that value`
    as a literal predicate, which Parquet scans push down, so wide nested
    columns are read only for row groups that can hold a previewed row.
    """
    cutoff = (
        df.select(key).where(F.col(key).isNotNull()).orderBy(key).limit(n).agg(F.max(key)).first()[0]
    )
    keep = F.col(key).isNull()
    if cutoff is not None:
        keep = keep | (F.col(key) <= F.lit(cutoff))
    return df.where(keep).orderBy(F.col(key).asc_nulls_first()).limit(n)


PREVIEW_USERS_SQL = "SELECT * FROM users ORDER BY _id LIMIT 30"


def train_test_split(
    ratings: DataFrame,
    seed: str = "42",
    train_share: int = 80,
    user_col: str = "user_id",
    movie_col: str = "movie_id",
) -> DataFrame:
    """Label each row 'train' or 'test' by a seeded md5 bucket of (user, movie).

    Repeated pairs land on the same side, and the split does not depend on
    partitioning or row order, unlike `randomSplit`.
    """
    bucket = hash_bucket(seed, user_col, movie_col)
    return ratings.withColumn(
        "split", F.when(bucket < train_share, F.lit("train")).otherwise(F.lit("test"))
    )


TRAIN_TEST_SPLIT_SQL = """
SELECT user_id, movie_id, rating,
       CASE WHEN ('0x' || substr(md5('42:' || user_id || ':' || movie_id), 1, 8))::BIGINT % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM (
  SELECT _id AS user_id, m.movieId AS movie_id, CAST(m.rating AS FLOAT) AS rating
  FROM (SELECT _id, unnest(movies) AS m FROM users)
  WHERE m.movieId IS NOT NULL AND m.rating IS NOT NULL)
"""
