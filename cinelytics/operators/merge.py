"""Merging new rating events into the nested user collection.

Each user document's ratings are rebuilt inside its own row: the document's
elements and the user's new events are concatenated, sorted so that the
winning entry of each movie comes first, de-duplicated by comparing each
element with its predecessor, and re-sorted by time. Only events cross a
shuffle (once per (user, movie), once per user); documents are joined to
their users' event lists by _id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.columns import valid_rating

MERGED_ELEMENT = "struct<movieId:bigint,rating:double,ratedAt:timestamp>"


def _entry(movie: Column, rating: Column, time: Column, prio: int, event_id: Column) -> Column:
    """A candidate rating whose natural order puts, per movie, the winner first:
    movie ascending, then a known time before an unknown one, later times,
    events (prio 1) over elements, and greater event ids first."""
    micros = F.unix_micros(time)
    return F.struct(
        movie.alias("movieId"),
        time.isNull().alias("no_time"),
        (-micros).alias("neg_time"),
        F.lit(-prio).alias("neg_prio"),
        F.coalesce(-event_id.cast("bigint"), F.lit(0).cast("bigint")).alias("neg_event"),
        rating.cast("double").alias("rating"),
        time.alias("ratedAt"),
    )


def latest_events(events: DataFrame) -> DataFrame:
    """(userId, movieId, e): the latest valid event per user and movie, the greater event_id at equal times."""
    # Copies of an event are identical rows, so the latest per (user, movie) is
    # the same with or without them: no de-duplication shuffle is needed here.
    return (
        events.where(valid_rating("rating"))
        .groupBy("userId", "movieId")
        .agg(F.max_by(F.struct("rating", "ts", "event_id"), F.struct("ts", "event_id")).alias("e"))
    )


def upsert_user_ratings(users: DataFrame, events: DataFrame) -> DataFrame:
    """The user collection with valid new events merged into each document.

    Per user and movie only the latest rating survives (by ratedAt or ts; at
    equal time an event beats an element, and a greater event_id a smaller).
    Users seen only in events get a new document with null attributes. Ratings
    become doubles; `movies` is sorted by ratedAt, then movieId; a user left
    with no ratings keeps a null array if it had one, else an empty one.
    """
    per_user = latest_events(events).groupBy(F.col("userId").alias("_id")).agg(
        F.collect_list(
            _entry(F.col("movieId"), F.col("e.rating"), F.col("e.ts"), 1, F.col("e.event_id"))
        ).alias("new")
    )
    docs = users.join(per_user, "_id", "full_outer")
    old = F.transform(
        F.filter(
            F.coalesce(F.col("movies"), F.array()),
            lambda e: e["movieId"].isNotNull() & e["rating"].isNotNull(),
        ),
        lambda e: _entry(e["movieId"], e["rating"], e["ratedAt"], 0, F.lit(None)),
    )
    # Sort once into its own column so the de-duplication below reads it, not re-sorts it.
    staged = docs.withColumn("both", F.sort_array(F.concat(old, F.coalesce(F.col("new"), F.array()))))
    winners = F.filter(
        "both", lambda e, i: (i == 0) | (e["movieId"] != F.element_at(F.col("both"), i)["movieId"])
    )
    by_time = F.sort_array(
        F.transform(
            winners,
            lambda e: F.struct(
                e["ratedAt"].isNull().alias("late"),
                e["ratedAt"].alias("ratedAt"),
                e["movieId"].alias("movieId"),
                e["rating"].alias("rating"),
            ),
        )
    )
    merged = F.transform(
        by_time,
        lambda e: F.struct(e["movieId"].alias("movieId"), e["rating"].alias("rating"), e["ratedAt"].alias("ratedAt")),
    )
    movies = F.when(
        (F.size(merged) == 0) & F.col("movies").isNull(), F.lit(None).cast(f"array<{MERGED_ELEMENT}>")
    ).otherwise(merged)
    return staged.select("_id", "gender", "age", "occupation", "zip", movies.alias("movies"))
