"""Declared schemas of the collections and of the decoded metadata description."""

from pyspark.sql import types as T

RATING_ELEMENT = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("ratedAt", T.TimestampType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("_id", T.LongType(), False),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("movies", T.ArrayType(RATING_ELEMENT)),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("_id", T.LongType(), False),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

MOVIES_ID = T.StructType(
    [
        T.StructField("_id", T.StringType(), False),
        T.StructField("movieId", T.LongType()),
        T.StructField("imdbId", T.StringType()),
        T.StructField("tmdbId", T.StringType()),
    ]
)

TMDB_PAYLOADS = T.StructType(
    [
        T.StructField("tmdbId", T.StringType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

RATING_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("userId", T.LongType(), False),
        T.StructField("movieId", T.LongType(), False),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
        T.StructField("source", T.StringType()),
    ]
)

EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType(), False),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

# The seven fields a metadata response is decoded into; `tagline` is renamed.
DESCRIPTION = T.StructType(
    [
        T.StructField("overview", T.StringType()),
        T.StructField("tag_line", T.StringType()),
        T.StructField("adult", T.BooleanType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("vote_count", T.IntegerType()),
        T.StructField("vote_average", T.DoubleType()),
    ]
)

DESCRIPTION_FIELDS = [f.name for f in DESCRIPTION.fields]

DECLARED = {
    "users": USERS,
    "movies": MOVIES,
    "movies_id": MOVIES_ID,
    "tmdb_payloads": TMDB_PAYLOADS,
    "rating_events": RATING_EVENTS,
    "embeddings": EMBEDDINGS,
}
