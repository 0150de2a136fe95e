"""Alerts on sudden rating activity, whatever the order and the batches of the log."""

import os
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from cinelytics.sources.schemas import RATING_EVENTS
from cinelytics.streaming import bursts
from cinelytics.streaming.ratings import read_appended, read_rating_stream
from tests.oracle import assert_same, duck


def test_batches_in_any_order_and_restarts_give_the_same_alerts(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    log = spark.read.schema(RATING_EVENTS).parquet(f"{base}/rating_events.parquet")
    parts = log.withColumn("part", F.ntile(4).over(Window.orderBy("ingested_at", "event_id")))
    for part in (3, 1, 4, 2):  # each arrives after the job has stopped
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(str(tmp_path / "log" / f"part-{part}"))
        stream = read_rating_stream(spark, str(tmp_path / "log" / "*"))
        bursts.start_rating_bursts(stream, str(tmp_path / "alerts"), str(tmp_path / "checkpoint")).awaitTermination()
    assert_same(bursts.read_rating_bursts(spark, str(tmp_path / "alerts")), duck(base), bursts.RATING_BURSTS_SQL)


def test_alerts_show_at_once_and_late_events_withdraw_them(spark, tmp_path):
    noon = datetime(2026, 3, 20, 12)
    number = iter(range(1000))

    def rated(user: int, days_ago: int, times: int, delay: int = 0) -> list[tuple]:
        at = noon - timedelta(days=days_ago)
        return [(next(number), user, 1, 3.0, at, at + timedelta(days=delay), "web") for _ in range(times)]

    day = (noon.date() - datetime(1970, 1, 1).date()).days
    batches = [
        (rated(1, 0, 5) + rated(2, 0, 4), {(1, day, 5, True)}),
        (rated(2, 0, 1) + rated(1, 3, 4, delay=9), {(2, day, 5, True), (1, day, 5, True)}),
        (rated(1, 2, 4, delay=8), {(1, day, 5, False)}),
        (rated(2, 1, 90, delay=11), set()),
    ]
    seen = 0
    for i, (rows, want) in enumerate(batches):
        repeated = rows + rows[:1]
        spark.createDataFrame(repeated, RATING_EVENTS).coalesce(1).write.parquet(str(tmp_path / "log" / f"part-{i}"))
        stream = read_rating_stream(spark, str(tmp_path / "log" / "*"))
        bursts.start_rating_bursts(stream, str(tmp_path / "alerts"), str(tmp_path / "checkpoint")).awaitTermination()
        written = read_appended(spark, str(tmp_path / "alerts"), ["batch_id", "user_id", "day", "n_events", "is_burst"])
        new = [tuple(r)[1:] for r in written.collect() if r.batch_id >= seen]
        seen = max(int(name.split("=")[1]) for name in os.listdir(tmp_path / "alerts") if name.startswith("batch_id=")) + 1
        assert {r for r in new if r[1] == day} == want, i
    assert [(r.user_id, r.n_events) for r in bursts.read_rating_bursts(spark, str(tmp_path / "alerts")).where("mean_before < 1").collect()] == [(2, 5)]


def test_many_users_are_judged_with_one_access_to_the_state():
    class State(list):
        reads = writes = 0

        def get(self):
            self.reads += 1
            return iter(self)

        def appendValue(self, entry):
            self.writes += 1
            self.append(entry)

    class Handle:
        def getListState(self, name, schema, ttl_ms):
            return state

    state, detector = State(), bursts.BurstDetector()
    detector.init(Handle())
    # 50 users with one event a day for 20 days; every tenth user has five more on the last day.
    rows = [(user, day) for user in range(50) for day in range(20)] + [(user, 19) for user in range(0, 50, 10) for _ in range(5)]
    frame = pd.DataFrame(rows, columns=["user_id", "day"]).assign(users=0).rename_axis("event_id").reset_index()
    (alerts,) = detector.handleInputRows((0,), iter([frame[:700], frame[700:], frame[:9]]), None)
    assert alerts.values.tolist() == [[user, 19, 6, 1.0, True] for user in range(0, 50, 10)]
    assert not list(detector.handleInputRows((0,), iter([frame]), None))  # copies change nothing
    assert (state.reads, state.writes) == (2, 1)
