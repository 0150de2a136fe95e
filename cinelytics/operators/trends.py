"""How ratings change over time: drifting months, expected demand, and the order in which movies come to be liked."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.columns import utc_date, valid_rating
from cinelytics.operators.ratings import distinct_events, rating_elements

SMOOTHINGS = (0.1, 0.3, 0.5, 0.7, 0.9)


def _month(ts: str) -> Column:
    return F.trunc(utc_date(ts), "month")


def _at_most(stars: int) -> Column:
    """Share of a group's ratings up to `stars`; half of the next half star counts, so both scales compare."""
    return F.avg(F.greatest(F.lit(0.0), F.least(F.lit(1.0), stars + 1 - F.col("rating"))))


def rating_drift(users: DataFrame, events: DataFrame, alpha: float = 0.001, least: float = 0.05) -> DataFrame:
    """Per UTC month of the log, how far its ratings lie from the stored ones.

    `distance` is the largest gap between the two cumulative distributions over
    whole stars (Kolmogorov-Smirnov). A month has drifted if that is above
    `least` and above what chance exceeds with probability `alpha` at these
    sizes; the first keeps large months from alerting on trifles. Ratings have
    ten values, so exact sums are smaller than a sketch. Without stored ratings
    distance and drifted are null. Invalid logged ratings don't count.
    """
    shares = [_at_most(s).alias(f"to_{s}") for s in range(1, 5)]
    stored = rating_elements(users).where(F.col("rating").isNotNull()).agg(F.count(F.lit(1)).alias("n"), *shares).first()
    logged = distinct_events(events.where(valid_rating("rating")), ["event_id", "ts", "rating"])
    months = logged.groupBy(_month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"), *shares
    )
    gaps = [F.abs(F.col(f"to_{s}") - F.lit(stored[f"to_{s}"]).cast("double")) for s in range(1, 5)]
    by_chance = F.sqrt(-math.log(alpha / 2) / 2 * (1 / F.col("n_ratings") + F.lit(1 / stored["n"] if stored["n"] else None)))
    return months.select("month", "n_ratings", "mean_rating", F.greatest(*gaps).alias("distance")).withColumn(
        "drifted", (F.col("distance") > least) & (F.col("distance") > by_chance)
    )


RATING_DRIFT_SQL = """
WITH r AS (
  SELECT NULL AS month, CAST(m.rating AS DOUBLE) AS rating FROM (SELECT unnest(movies) AS m FROM users) WHERE m.rating IS NOT NULL
  UNION ALL
  SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE), rating
  FROM (SELECT DISTINCT event_id, ts, rating FROM rating_events)
  WHERE rating BETWEEN 0.5 AND 5 AND floor(rating * 2) = rating * 2),
s AS (
  SELECT month, stars, count(*) AS n, avg(rating) AS mean,
         avg(CASE WHEN rating <= stars THEN 1 WHEN rating = stars + 0.5 THEN 0.5 ELSE 0 END) AS share
  FROM r, range(1, 5) AS t(stars) GROUP BY ALL)
SELECT a.month, a.n, any_value(a.mean), max(abs(a.share - b.share)) AS distance,
       distance > 0.05 AND distance > sqrt(ln(2 / 0.001) / 2 * (a.n + b.n) / (a.n * b.n)) AS drifted
FROM s a JOIN s b ON a.stars = b.stars AND b.month IS NULL WHERE a.month IS NOT NULL GROUP BY a.month, a.n, b.n
"""


def rating_forecast(users: DataFrame, events: DataFrame) -> DataFrame:
    """(movie_id, month, n_so_far, expected, smoothing, error): each movie's ratings expected in the latest month.

    The month of the latest rating is unfinished, so it is forecast from the
    months before it, beginning with the movie's first. Simple exponential
    smoothing; each movie takes the weight from SMOOTHINGS that would have
    foretold its own past best. `error` is the root mean square of those
    one-month forecasts, null for a single month. Movies first rated in the
    latest month are left out.
    """
    stored = rating_elements(users).select("movie_id", F.col("rated_at").alias("t"))
    logged = distinct_events(events, ["event_id", "movieId", "ts"]).select(F.col("movieId").alias("movie_id"), F.col("ts").alias("t"))
    dated = stored.unionByName(logged).where("movie_id IS NOT NULL AND t IS NOT NULL")
    counts = dated.groupBy("movie_id", _month("t").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    latest = F.lit(dated.agg(F.max(_month("t"))).first()[0]).cast("date")
    movies = counts.groupBy("movie_id").agg(
        F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("months")
    ).where(F.col("first") < latest)
    past = F.sequence("first", F.add_months(latest, -1), F.expr("INTERVAL 1 MONTH"))
    series = movies.select(
        "movie_id", F.coalesce(F.element_at("months", latest), F.lit(0)).alias("n_so_far"),
        F.transform(past, lambda m: F.coalesce(F.element_at("months", m), F.lit(0)).cast("double")).alias("past"),
    )

    def smoothed(weight: float) -> Column:
        """(squared error of the past's forecasts, weight, next forecast)"""
        begin = F.struct(F.lit(0.0).alias("squares"), F.lit(weight).alias("weight"), F.element_at("past", 1).alias("next"))
        return F.aggregate(
            F.slice("past", 2, F.size("past")), begin,
            lambda s, n: F.struct(
                (s["squares"] + (n - s["next"]) * (n - s["next"])).alias("squares"), s["weight"].alias("weight"),
                (s["next"] + weight * (n - s["next"])).alias("next"),
            ),
        )

    best = series.withColumn("best", F.array_min(F.array(*map(smoothed, SMOOTHINGS))))
    foretold = F.size("past") - 1
    return best.select(
        "movie_id", latest.alias("month"), "n_so_far", F.col("best.next").alias("expected"), F.col("best.weight").alias("smoothing"),
        F.when(foretold > 0, F.sqrt(F.try_divide("best.squares", foretold))).alias("error"),
    )


def rating_sequences(users: DataFrame, liked_from: float = 4, support: float = 0.01, longest: int = 3) -> DataFrame:
    """(movies, n_users, share): movies that many users came to like in this order, two to `longest` of them.

    A user comes to like a movie when first rating it `liked_from` or more;
    movies liked at the same instant have no order. `share` is of the users who
    like any movie, and at least `support`, which also bounds the number of rows.
    """
    liked = (
        rating_elements(users).where((F.col("rating") >= liked_from) & F.col("movie_id").isNotNull() & F.col("rated_at").isNotNull())
        .groupBy("user_id", "movie_id").agg(F.min("rated_at").alias("t"))
        .groupBy("user_id", "t").agg(F.sort_array(F.collect_list("movie_id")).alias("together"))
        .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("t", "together")))["together"].alias("sequence"))
        .select("sequence").checkpoint()
    )
    n_users = liked.count()
    found = PrefixSpan(minSupport=support, maxPatternLength=longest).findFrequentSequentialPatterns(liked)
    in_order = (F.size("sequence") > 1) & F.forall("sequence", lambda together: F.size(together) == 1)
    return found.where(in_order).select(
        F.flatten("sequence").alias("movies"), F.col("freq").alias("n_users"), (F.col("freq") / n_users).alias("share")
    )
