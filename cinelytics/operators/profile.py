"""Profiles of the collections: counts, value distributions and null audits.

Distributions group on a low-cardinality attribute, so partial (map-side)
aggregation shrinks each task's output to one row per value before the
shuffle. Ranks are numbered over the final, small result only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.columns import is_blank
from cinelytics.operators.catalog import FLATTEN_DESCRIPTION_SQL
from cinelytics.operators.reshape import explode_genres, preview
from cinelytics.sources.collections import schema_report


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per exact stored value of `column` (null is its own group): (column, n)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def ranked(df: DataFrame, column: str) -> DataFrame:
    """Number the rows of a small result by `column` ascending, nulls first.

    Strings compare by UTF-8 bytes, which is code point order.
    """
    w = Window.orderBy(F.col(column).asc_nulls_first())
    return df.select(F.row_number().over(w).alias("rank"), *df.columns)


def gender_distribution(users: DataFrame) -> DataFrame:
    return value_counts(users, "gender")


GENDER_DISTRIBUTION_SQL = "SELECT gender, count(*) AS n FROM users GROUP BY gender"


def age_distribution(users: DataFrame) -> DataFrame:
    return ranked(value_counts(users, "age"), "age")


AGE_DISTRIBUTION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY age NULLS FIRST) AS INT) AS rank, age, n
FROM (SELECT age, count(*) AS n FROM users GROUP BY age)
"""


def occupation_distribution(users: DataFrame) -> DataFrame:
    return ranked(value_counts(users, "occupation"), "occupation")


OCCUPATION_DISTRIBUTION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY occupation NULLS FIRST) AS INT) AS rank, occupation, n
FROM (SELECT occupation, count(*) AS n FROM users GROUP BY occupation)
"""


def genre_distribution(movies: DataFrame) -> DataFrame:
    """(movie, genre) pairs per genre piece, every piece counted, ranked by genre."""
    return ranked(value_counts(explode_genres(movies), "genre"), "genre")


GENRE_DISTRIBUTION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY genre NULLS FIRST) AS INT) AS rank, genre, n
FROM (SELECT genre, count(*) AS n
      FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
      GROUP BY genre)
"""


def collection_counts(users: DataFrame, movies: DataFrame) -> DataFrame:
    """One row: rows of users and rows of movies (the second as a scalar subquery)."""
    n_movies = movies.agg(F.count(F.lit(1))).scalar()
    return users.agg(F.count(F.lit(1)).alias("n_users")).select(
        "n_users", n_movies.alias("n_movies")
    )


COLLECTION_COUNTS_SQL = """
SELECT (SELECT count(*) FROM users) AS n_users, (SELECT count(*) FROM movies) AS n_movies
"""


def dataset_distributions(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Counts and distributions of users and movies as (dimension, value, n).

    The three user distributions share one scan of users (an Expand feeding a
    single aggregation) rather than three.
    """
    dims = F.array(
        F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("value")),
        F.struct(F.lit("age").alias("dimension"), F.col("age").cast("string").alias("value")),
        F.struct(F.lit("occupation").alias("dimension"), F.col("occupation").alias("value")),
        F.struct(F.lit("users").alias("dimension"), F.lit(None).cast("string").alias("value")),
    )
    user_side = (
        users.select(F.inline(dims))
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    movie_count = movies.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("movies").alias("dimension"), F.lit(None).cast("string").alias("value"), "n"
    )
    genres = value_counts(explode_genres(movies), "genre").select(
        F.lit("genre").alias("dimension"), F.col("genre").alias("value"), "n"
    )
    return user_side.unionByName(movie_count).unionByName(genres)


PROFILE_DATASET_SQL = """
SELECT 'users' AS dimension, CAST(NULL AS VARCHAR) AS value, count(*) AS n FROM users
UNION ALL SELECT 'movies', NULL, count(*) FROM movies
UNION ALL SELECT 'gender', gender, count(*) FROM users GROUP BY gender
UNION ALL SELECT 'age', CAST(age AS VARCHAR), count(*) FROM users GROUP BY age
UNION ALL SELECT 'occupation', occupation, count(*) FROM users GROUP BY occupation
UNION ALL SELECT 'genre', genre, count(*)
  FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
  GROUP BY genre
"""


class DatasetProfile(NamedTuple):
    """Everything the dataset profile reports; each member is a lazy DataFrame."""

    users_schema: DataFrame
    movies_schema: DataFrame
    users_preview: DataFrame
    movies_preview: DataFrame
    distributions: DataFrame


def profile_dataset(users: DataFrame, movies: DataFrame, preview_rows: int = 30) -> DatasetProfile:
    """Schemas, first rows, and the counts and distributions of users and movies."""
    spark = users.sparkSession
    return DatasetProfile(
        users_schema=schema_report(spark, users.schema),
        movies_schema=schema_report(spark, movies.schema),
        users_preview=preview(users, "_id", preview_rows),
        movies_preview=preview(movies, "_id", preview_rows),
        distributions=dataset_distributions(users, movies),
    )


# Text columns of the flattened enriched catalog audited for blanks.
CATALOG_TEXT_COLUMNS = [
    "title",
    "genres",
    "tmdbId",
    "overview",
    "tag_line",
    "original_language",
    "release_date",
]


def empty_string_counts(flat_catalog: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per text column, nulls and blank (empty or white-space only) values.

    One aggregation pass computes every count; a `stack` then turns the single
    wide row into one row per column.
    """
    columns = columns or CATALOG_TEXT_COLUMNS
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null__{c}"))
        aggs.append(F.count_if(is_blank(c)).alias(f"blank__{c}"))
    wide = flat_catalog.agg(*aggs)
    stack_args = ", ".join(f"'{c}', `null__{c}`, `blank__{c}`" for c in columns)
    return wide.selectExpr(
        "n_rows", f"stack({len(columns)}, {stack_args}) AS (column_name, n_null, n_blank)"
    ).select("column_name", "n_rows", "n_null", "n_blank")


# Columns counted by the enriched-catalog null audit; tag_line is left out.
AUDITED_COLUMNS = [
    "genres",
    "overview",
    "adult",
    "original_language",
    "release_date",
    "vote_count",
    "vote_average",
]


def non_null_counts(flat_catalog: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: the row count and, per audited column, its non-null count."""
    columns = columns or AUDITED_COLUMNS
    return flat_catalog.agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(c) for c in columns]
    )


def flatten_description(catalog: DataFrame) -> DataFrame:
    """Lift the description fields to top-level columns and drop the struct."""
    others = [c for c in catalog.columns if c != "description"]
    return catalog.select(*others, "description.*")


class CatalogProfile(NamedTuple):
    flat_schema: DataFrame
    sample: DataFrame
    audit: DataFrame


def profile_catalog(catalog: DataFrame, sample_rows: int = 20) -> CatalogProfile:
    """Flatten the enriched catalog, report its schema and a sample, and audit nulls."""
    flat = flatten_description(catalog)
    return CatalogProfile(
        flat_schema=schema_report(catalog.sparkSession, flat.schema),
        sample=flat.limit(sample_rows),
        audit=non_null_counts(flat),
    )


# White space as Unicode defines it (the White_Space property), for DuckDB's RE2.
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"


EMPTY_STRING_COUNTS_SQL = "WITH c AS (" + FLATTEN_DESCRIPTION_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{col}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {col} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE regexp_full_match({col}, '{WHITE_SPACE_CLASS}*')) AS n_blank FROM c"
    for col in CATALOG_TEXT_COLUMNS
)

PROFILE_CATALOG_SQL = (
    "WITH c AS (" + FLATTEN_DESCRIPTION_SQL + ")\nSELECT count(*) AS n_rows, "
    + ", ".join(f"count({col}) AS {col}" for col in AUDITED_COLUMNS)
    + " FROM c"
)
