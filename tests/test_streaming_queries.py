"""Streamed rating-log jobs, run to the end of the log, against DuckDB SQL."""

import pytest

from cinelytics.plans import jobs
from cinelytics.streaming import ratings as streaming
from tests.oracle import assert_same, duck

CASES = {
    "stream_ingest_ratings": (jobs.stream_ingest_ratings, streaming.INGESTED_RATINGS_SQL),
    "stream_quarantine_ratings": (jobs.stream_quarantine_ratings, streaming.QUARANTINED_RATINGS_SQL),
    "stream_latest_ratings": (jobs.stream_latest_ratings, streaming.LATEST_RATINGS_SQL),
    "stream_movie_counts": (jobs.stream_movie_counts, streaming.MOVIE_COUNTS_SQL),
    "stream_hourly_movie_counts": (jobs.stream_hourly_movie_counts, streaming.HOURLY_MOVIE_COUNTS_SQL),
    "stream_late_events": (jobs.stream_late_events, streaming.LATE_EVENTS_SQL),
    "stream_trending_movies": (jobs.stream_trending_movies, streaming.TRENDING_MOVIES_SQL),
    "stream_user_sessions": (jobs.stream_user_sessions, streaming.USER_SESSIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)
