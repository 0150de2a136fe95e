"""Examples for ranking models: what was known before a rating, and how often the ratings are shuffled for it."""

from datetime import datetime, timedelta

from cinelytics.operators.examples import ranking_features
from cinelytics.sources.schemas import RATING_EVENTS

START = datetime(2026, 1, 1)


def test_ratings_are_counted_across_periods_with_few_shuffles(spark):
    def event(event_id: int, user: int, movie: int, rating: float, day: int) -> tuple:
        at = START + timedelta(days=day)
        return event_id, user, movie, rating, at, at, "web"

    log = [event(1, 1, 7, 4.0, 0), event(2, 1, 8, 2.0, 0), event(3, 1, 7, 3.0, 100), event(4, 2, 7, 5.0, 101)]
    events = spark.createDataFrame(log + log[:2], RATING_EVENTS)
    # User 1 holds the same rating of movie 7 twice.
    stored = [(7, 1.0, START + timedelta(days=50))] * 2
    users = spark.createDataFrame([(1, stored)], "_id long, movies array<struct<movieId long, rating double, ratedAt timestamp>>")

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        features = ranking_features(users, events)
        found = {r.event_id: (r.user_n, r.user_mean, r.movie_n, r.movie_mean) for r in features.collect()}
        plan = features._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == {1: (0, None, 0, None), 2: (0, None, 0, None), 3: (4, 2.0, 3, 2.0), 4: (0, None, 4, 2.25)}
    shuffles = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Exchange ")]
    assert len(shuffles) <= 7, plan
