"""Approximate analytics, sessions, the user upsert, ingestion and fetching, checked
against brute-force answers computed here in plain Python or DuckDB."""

import datetime as dt
import json
import math
import os
import tempfile

import numpy as np
import pytest

from cinelytics.operators import approx, catalog, merge
from cinelytics.sources import ingest
from cinelytics.sources.collections import read_table
from cinelytics.sources.schemas import DECLARED
from cinelytics.streaming import ratings as streaming
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def logs(request, spark, data_root):
    base = f"{data_root}/{request.param}"
    return base, read_table(spark, base, "rating_events"), duck(base)


VALID = "rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND floor(rating * 2) = rating * 2"


def test_distinct_raters_within_five_percent_and_exact_when_small(logs):
    _, events, con = logs
    got = {r.movie_id: r.approx_users for r in approx.approx_distinct_raters(events).collect()}
    exact = dict(con.execute("SELECT movieId, count(DISTINCT userId) FROM rating_events GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for m, n in exact.items():
        if n <= 100:
            assert got[m] == n
        else:
            assert abs(got[m] - n) <= 0.05 * n


def test_rating_quantiles_within_rank_error(logs):
    _, events, con = logs
    got = {r.movie_id: r for r in approx.approx_rating_quantiles(events).collect()}
    per_movie = {}
    for m, r in con.execute(
        f"SELECT movieId, rating FROM (SELECT DISTINCT event_id, movieId, rating FROM rating_events) WHERE {VALID}"
    ).fetchall():
        per_movie.setdefault(m, []).append(r)
    assert set(got) == set(per_movie)
    for m, values in per_movie.items():
        values.sort()
        n = len(values)
        assert got[m].n == n
        slack = math.ceil(0.01 * n)
        for q, p in ((got[m].p50, 0.5), (got[m].p90, 0.9)):
            lo = values.index(q) + 1
            hi = n - values[::-1].index(q)
            target = math.ceil(p * n)
            assert lo - slack <= target <= hi + slack


def test_heavy_movies_report_every_heavy_one(logs):
    _, events, con = logs
    got = {r.movie_id: r.approx_n for r in approx.approx_heavy_movies(events).collect()}
    counts = dict(con.execute("SELECT movieId, count(*) FROM (SELECT DISTINCT event_id, movieId FROM rating_events) GROUP BY 1").fetchall())
    total = sum(counts.values())
    for m, n in counts.items():
        if n >= 0.01 * total:
            assert m in got and abs(got[m] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert m not in got


def test_daily_active_users_within_three_percent(logs):
    _, events, con = logs
    got = {r.day: r for r in approx.approx_daily_active_users(events).collect()}
    exact = con.execute(
        "SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE), count(DISTINCT userId), count(DISTINCT event_id) FROM rating_events GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for day, users, n_events in exact:
        assert got[day].n_events == n_events
        assert abs(got[day].approx_users - users) <= 0.03 * users


def test_sample_is_seeded_uniform_and_free_of_copies(logs):
    _, events, con = logs
    a = approx.sample_ratings(events, 0.01, 1)
    rows = a.collect()
    ids = [r.event_id for r in rows]
    assert len(ids) == len(set(ids))
    n = con.execute("SELECT count(DISTINCT event_id) FROM rating_events").fetchone()[0]
    assert abs(len(ids) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    again = sorted(r.event_id for r in approx.sample_ratings(events.repartition(5), 0.01, 1).collect())
    assert again == sorted(ids)


def _ts(minutes, seconds=0, micros=0):
    return dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minutes, seconds=seconds, microseconds=micros)


def test_sessions_split_only_on_gaps_longer_than_thirty_minutes(spark):
    rows = [
        (1, 7, _ts(0)), (2, 7, _ts(30)), (3, 7, _ts(60, 0, 1)),  # exactly 30 min joins; 30 min + 1 us splits
        (4, 7, _ts(85)), (4, 7, _ts(85)),                        # a copy counts once
        (5, 7, _ts(110)), (6, 7, _ts(139)), (7, 7, _ts(168)),    # crosses two hour boundaries
        (8, 8, _ts(5)),                                          # another user
    ]
    activity = spark.createDataFrame(rows, "event_id bigint, user_id bigint, ts timestamp")
    got = sorted((r.user_id, r.session_start, r.session_end, r.n_events) for r in streaming.user_sessions(activity).collect())
    assert got == [
        (7, _ts(0), _ts(30), 2),
        (7, _ts(60, 0, 1), _ts(168), 5),
        (8, _ts(5), _ts(5), 1),
    ]


def _brute_upsert(users, events):
    """Plain-Python merge of valid distinct events into user documents."""
    valid = {}
    for e in events:
        r = e["rating"]
        if r is not None and 0.5 <= r <= 5.0 and r * 2 == math.floor(r * 2):
            valid[e["event_id"]] = e
    docs = {u["_id"]: dict(u) for u in users}
    entries = {}
    for u in users:
        for el in u["movies"] or []:
            if el["movieId"] is not None and el["rating"] is not None:
                entries.setdefault(u["_id"], []).append((el["movieId"], float(el["rating"]), el["ratedAt"], 0, -1))
    for e in valid.values():
        entries.setdefault(e["userId"], []).append((e["movieId"], e["rating"], e["ts"], 1, e["event_id"]))
        if e["userId"] not in docs:
            docs[e["userId"]] = {"_id": e["userId"], "gender": None, "age": None, "occupation": None, "zip": None, "movies": None}
    out = {}
    for uid, doc in docs.items():
        best = {}
        for m, r, t, prio, eid in entries.get(uid, []):
            key = (t is not None, t or dt.datetime.min, prio, eid)
            if m not in best or key > best[m][0]:
                best[m] = (key, r, t)
        merged = sorted(((t, m, r) for m, (_, r, t) in best.items()), key=lambda x: (x[0] is None, x[0] or dt.datetime.min, x[1]))
        movies = [(m, r, t) for t, m, r in merged]
        if not movies and doc["movies"] is None:
            movies = None
        out[uid] = movies
    return out


def test_upsert_matches_plain_merge(spark, data_root):
    base = f"{data_root}/odd"
    users = read_table(spark, base, "users")
    events = read_table(spark, base, "rating_events")
    got = {r["_id"]: (None if r["movies"] is None else [(e.movieId, e.rating, e.ratedAt) for e in r["movies"]])
           for r in merge.upsert_user_ratings(users, events).collect()}
    want = _brute_upsert([r.asDict(recursive=True) for r in users.collect()],
                         [r.asDict() for r in events.collect()])
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k


def test_ingest_quarantines_values_that_do_not_fit(spark):
    work = tempfile.mkdtemp(prefix="ingest-")
    src = os.path.join(work, "movies.json")
    with open(src, "w") as f:
        # Made-up movie documents: a valid one, a text id, a null id.
        for doc in [{"_id": 1, "title": "A", "genres": "Drama"}, {"_id": "x7", "title": "B"}, {"title": "C"}]:
            f.write(json.dumps(doc) + "\n")
    summary = ingest.ingest_collections(spark, {"movies": src}, {"movies": DECLARED["movies"]}, os.path.join(work, "out"), fmt="json")
    row = summary.first()
    assert (row.n_read, row.n_written, row.n_rejected) == (3, 1, 2)
    reasons = sorted(r.reason for r in spark.read.parquet(os.path.join(work, "out", "quarantine")).collect())
    assert reasons == ["bad_type:_id", "null_key"]


def test_fetch_retries_transient_failures_and_records_errors(spark):
    calls = {"503": [503, 200], "404": [404], "boom": None, "slow": [None, None, None]}

    def fetch(tmdb_id, attempt, row):
        plan = calls[tmdb_id]
        if plan is None:
            raise RuntimeError("fetcher bug")
        status = plan[min(attempt, len(plan)) - 1]
        return status, ('{"overview": "x"}' if status == 200 else None)

    ids = spark.createDataFrame([(k,) for k in calls] + [("503",)], "tmdbId string")
    rows = {r.tmdbId: r for r in catalog.fetch_payloads(ids, fetch, max_attempts=3).collect()}
    assert len(rows) == 4
    assert (rows["503"].status, rows["503"].attempts, rows["503"].error) == (200, 2, None)
    assert (rows["404"].status, rows["404"].attempts, rows["404"].error) == (404, 1, "http_404")
    assert rows["boom"].error == "RuntimeError" and rows["boom"].attempts == 3
    assert (rows["slow"].status, rows["slow"].attempts, rows["slow"].error) == (None, 3, "timeout")


def _brute_sessions(events, gap):
    out = []
    by_user = {}
    for eid, uid, ts in set(events):
        by_user.setdefault(uid, []).append((ts, eid))
    for uid, items in by_user.items():
        items.sort()
        start = prev = items[0][0]
        n = 1
        for ts, _ in items[1:]:
            if ts - prev > gap:
                out.append((uid, start, prev, n))
                start, n = ts, 0
            n += 1
            prev = ts
        out.append((uid, start, prev, n))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sessions_match_a_plain_sessioniser_on_random_events(spark, seed):
    rng = np.random.default_rng(seed)
    base = dt.datetime(2026, 1, 1)
    events = []
    for eid in range(1500):
        uid = int(rng.integers(0, 6))
        hour = int(rng.integers(0, 40))
        # Cluster times near hour boundaries and use whole-minute steps so exact
        # 30-minute gaps occur.
        minute = int(rng.choice([0, 1, 29, 30, 31, 58, 59]))
        micro = int(rng.choice([0, 0, 0, 1]))
        ts = base + dt.timedelta(hours=hour, minutes=minute, microseconds=micro)
        events.append((eid, uid, ts))
    events += events[:50]  # copies of events count once
    activity = spark.createDataFrame(events, "event_id bigint, user_id bigint, ts timestamp")
    got = sorted((r.user_id, r.session_start, r.session_end, r.n_events) for r in streaming.user_sessions(activity).collect())
    assert got == _brute_sessions(events, dt.timedelta(minutes=30))


def test_ingest_rejects_a_mistyped_nested_rating(spark):
    work = tempfile.mkdtemp(prefix="ingest-")
    src = os.path.join(work, "users.json")
    with open(src, "w") as f:
        # Made-up user documents: one clean, one whose embedded rating is text.
        f.write(json.dumps({"_id": 1, "gender": "F", "movies": [{"movieId": 5, "rating": 4, "ratedAt": "2020-01-01T00:00:00Z"}]}) + "\n")
        f.write(json.dumps({"_id": 2, "gender": "M", "movies": [{"movieId": 6, "rating": "five", "ratedAt": "2020-01-01T00:00:00Z"}]}) + "\n")
    summary = ingest.ingest_collections(spark, {"users": src}, {"users": DECLARED["users"]}, os.path.join(work, "out"), fmt="json")
    row = summary.first()
    assert (row.n_read, row.n_written, row.n_rejected) == (2, 1, 1)
    bad = spark.read.parquet(os.path.join(work, "out", "quarantine")).first()
    assert bad.reason == "bad_type:movies" and '"five"' in bad.document
    kept = spark.read.parquet(os.path.join(work, "out", "users")).first()
    assert kept._id == 1 and kept.movies[0].rating == 4


def test_upsert_is_idempotent_on_the_same_events(spark, data_root):
    base = f"{data_root}/odd"
    users = read_table(spark, base, "users")
    events = read_table(spark, base, "rating_events")
    once = merge.upsert_user_ratings(users, events)
    twice = merge.upsert_user_ratings(once, events)

    def rows(df):
        return sorted((r["_id"], str(r["movies"])) for r in df.collect())

    assert rows(twice) == rows(once)


def test_http_fetcher_reads_mirrored_responses(spark):
    mirror = tempfile.mkdtemp(prefix="mirror-")
    with open(os.path.join(mirror, "42.json"), "w") as f:
        f.write('{"overview": "mirrored"}')  # a made-up response document
    fetch = catalog.http_fetcher("file://" + mirror + "/{id}.json", connect_timeout=2, read_timeout=2)
    ids = spark.createDataFrame([("42",), (" 42 ",), ("7",)], "tmdbId string")
    rows = {r.tmdbId: r for r in catalog.fetch_payloads(ids, fetch, max_attempts=2).collect()}
    assert (rows["42"].status, rows["42"].body, rows["42"].error) == (200, '{"overview": "mirrored"}', None)
    assert rows[" 42 "].status == 200
    assert (rows["7"].status, rows["7"].attempts, rows["7"].error) == (404, 1, "http_404")
