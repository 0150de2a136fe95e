"""Approximate and sampled analytics over the rating log, with bounded memory per group.

Distinct counts use mergeable HyperLogLog sketches (`hll_sketch_agg`): each
task builds one sketch per group and only sketches cross the shuffle, so a
movie holding a tenth of the log costs one sketch per task, not its rows.
Small groups stay in the sketch's exact list mode. Quantiles use Spark's
mergeable quantile summaries (`percentile_approx`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.columns import utc_date, valid_rating
from cinelytics.operators.ratings import distinct_events

# log2 of the HyperLogLog register count: 2^14 registers give about 0.8% standard
# error, 2^16 about 0.4%.
LG_K_MOVIES = 14
LG_K_DAYS = 16


def approx_distinct(column: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_distinct_raters(events: DataFrame, lg_k: int = LG_K_MOVIES) -> DataFrame:
    """Estimated distinct users per movie over every log row (copies change nothing)."""
    return events.groupBy(F.col("movieId").alias("movie_id")).agg(
        approx_distinct("userId", lg_k).alias("approx_users")
    )


def approx_rating_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of valid ratings per movie."""
    valid = distinct_events(events, ["event_id", "movieId", "rating"]).where(valid_rating("rating"))
    q = F.percentile_approx("rating", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        valid.groupBy(F.col("movieId").alias("movie_id"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("movie_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_heavy_movies(
    events: DataFrame, min_share: float = 0.01, lg_k: int = LG_K_DAYS
) -> DataFrame:
    """Movies holding at least `min_share` of distinct events, with estimated event counts.

    No event row crosses a shuffle unless the log holds very many copies, and
    every task's memory is bounded:

    1. Raw per-movie row counts come from a hash aggregate with map-side
       combine. They are never below a movie's distinct events, so a movie with
       fewer rows than 0.9 * `min_share` of all distinct events can't be heavy.
    2. The rest are candidates for a semi-join, and each candidate's
       distinct events are estimated with a HyperLogLog sketch; the total of
       distinct events is one more sketch over the whole log.
    3. A movie is reported when its estimated share reaches the midpoint
       between `min_share` and 0.9 * `min_share`, so the sketches' error
       (about 0.4% at 2^16 registers) never moves a movie across the bounds.
    """
    ids = events.select("event_id", "movieId")
    raw = ids.groupBy("movieId").agg(F.count(F.lit(1)).alias("raw_n"))
    distinct_total = ids.agg(approx_distinct("event_id", lg_k)).scalar()
    candidates = raw.where(F.col("raw_n") >= F.lit(0.9 * min_share) * distinct_total).select("movieId")
    per_movie = (
        ids.join(candidates, "movieId", "left_semi")
        .groupBy(F.col("movieId").alias("movie_id"))
        .agg(approx_distinct("event_id", lg_k).alias("approx_n"))
    )
    report_share = 0.95 * min_share
    return per_movie.where(F.col("approx_n") >= F.lit(report_share) * distinct_total)


def approx_daily_active_users(events: DataFrame, lg_k: int = LG_K_DAYS) -> DataFrame:
    """Per UTC day: estimated distinct users and the exact number of distinct events."""
    per_event = distinct_events(events, ["event_id", "userId", "ts"]).select(
        utc_date("ts").alias("day"), "userId"
    )
    return per_event.groupBy("day").agg(
        approx_distinct("userId", lg_k).alias("approx_users"),
        F.count(F.lit(1)).alias("n_events"),
    )


def _keep_probability(key: F.Column, seed: int) -> F.Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash of the key."""
    bits = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53))
    return bits.cast("double") / float(1 << 53)


def sample_ratings(events: DataFrame, fraction: float = 0.01, seed: int = 1) -> DataFrame:
    """A seeded Bernoulli sample of distinct events, each kept with `fraction`.

    The keep decision hashes the event id, so copies of one event agree and the
    sample does not depend on partitioning. The filter runs before the
    de-duplication, which then only shuffles the sampled rows.
    """
    kept = events.where(_keep_probability(F.col("event_id"), seed) < fraction)
    return kept.dropDuplicates(["event_id"])
