"""Training examples for ranking models: what was known just before each rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cinelytics.functions.columns import MICROS_PER_DAY, valid_rating
from cinelytics.operators.reshape import rated_elements


# Ratings are counted in periods first, so that a movie with a large share of all
# ratings is spread over many tasks, and inside each period after that.
PERIOD_DAYS = 30


def with_known_before(rows: DataFrame, rated: DataFrame, side: str) -> DataFrame:
    """Add {side}_n and {side}_mean: number and mean of the same user's or movie's ratings strictly before each row's ts.

    Both inputs hold the same ratings as (user_id, movie_id, period, ts, n, total),
    `rows` possibly with more columns. `rated` gives each period's sums alone, so
    that the wider rows are shuffled only once.
    """
    key = f"{side}_id"
    before = Window.partitionBy(key).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(key, "period").orderBy(F.unix_micros("ts")).rangeBetween(Window.unboundedPreceding, -1)

    def earlier(column: str, frame: WindowSpec) -> F.Column:
        return F.coalesce(F.sum(column).over(frame), F.lit(0))

    periods = rated.groupBy(key, "period").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    starts = periods.select(key, "period", earlier("n", before).alias("n_start"), earlier("total", before).alias("total_start"))
    rows = rows.select("*", earlier("n", inside).alias("n_inside"), earlier("total", inside).alias("total_inside"))
    n, total = F.col("n_start") + F.col("n_inside"), F.col("total_start") + F.col("total_inside")
    return rows.join(starts, [key, "period"]).withColumns(
        {f"{side}_n": n, f"{side}_mean": F.when(n > 0, total / n)}
    ).drop("n_start", "total_start", "n_inside", "total_inside")


def ranking_features(users: DataFrame, events: DataFrame) -> DataFrame:
    """Every valid logged rating with its user's and its movie's rating count and mean just before it.

    Embedded ratings with a time and logged ones both count as known, repeats and
    re-ratings each. A count may be 0, with a null mean.
    """
    logged = events.where(valid_rating("rating")).select(
        "event_id", F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating", "ts"
    )
    stored = rated_elements(users).where("rated_at IS NOT NULL").select(
        F.lit(None).cast("bigint").alias("event_id"), "user_id", "movie_id",
        F.col("rating").cast("double").alias("rating"), F.col("rated_at").alias("ts"),
    )
    period = F.floor(F.unix_micros("ts") / (PERIOD_DAYS * MICROS_PER_DAY))
    # Filtered here, all later steps need the same rows and share one shuffle.
    known = logged.unionByName(stored).withColumn("period", period).where(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND period IS NOT NULL"
    ).repartition("user_id", "period")
    # Copies of an event are alike and count once; embedded repeats count each.
    is_logged = F.col("event_id").isNotNull()
    rated = known.groupBy("user_id", "period", "movie_id", "ts", "event_id").agg(
        F.when(is_logged, 1).otherwise(F.count(F.lit(1))).alias("n"),
        F.when(is_logged, F.max("rating")).otherwise(F.sum("rating")).alias("total"),
    )
    rows = with_known_before(with_known_before(rated, rated, "user"), rated, "movie")
    return rows.where(is_logged).select(
        "event_id", "user_id", "movie_id", F.col("total").alias("rating"), "ts", "user_n", "user_mean", "movie_n", "movie_mean"
    )


RANKING_FEATURES_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, userId AS user_id, movieId AS movie_id, rating, ts FROM rating_events
  WHERE rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)),
k AS (
  SELECT _id AS user_id, m.movieId AS movie_id, m.rating::DOUBLE AS rating, m.ratedAt AS ts
  FROM (SELECT _id, unnest(movies) AS m FROM users)
  WHERE m.movieId IS NOT NULL AND m.rating IS NOT NULL AND m.ratedAt IS NOT NULL
  UNION ALL SELECT user_id, movie_id, rating, ts FROM e),
w AS (
  SELECT DISTINCT user_id, movie_id, ts, count(*) OVER u AS user_n, avg(rating) OVER u AS user_mean,
         count(*) OVER m AS movie_n, avg(rating) OVER m AS movie_mean
  FROM k WINDOW
    u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
    m AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT event_id, user_id, movie_id, rating, ts, user_n, user_mean, movie_n, movie_mean
FROM e JOIN w USING (user_id, movie_id, ts)
"""
