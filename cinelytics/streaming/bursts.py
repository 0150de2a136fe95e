"""Alerts on users who suddenly rate far more than in the week before.

Each user's recent events are state of the stream, with their ids, so that copies
count once. When events arrive, their users' days are judged again, and alerts
that are new, different or no longer true are written. Events are forgotten
`keep_days` after they arrived, which must cover the events' greatest delay, the
week they are compared with and the longest time that the job may stand still.
As they expire by the clock and not by the log, files may arrive in any order.

Users share groups, as reaching a group's state takes longer than judging many users.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from cinelytics.functions.columns import MICROS_PER_DAY
from cinelytics.streaming.ratings import _start, _write_batch, read_keyed

LATEST_ARRIVAL_DAYS = 10
DAYS_BEFORE = 7
LEAST_EVENTS = 5
TIMES_AS_MANY = 5
KEEP_DAYS = 60
# Groups that users are hashed into. A checkpoint holds for one number only.
GROUPS = 1024
# This kind of state needs the RocksDB store. Batches without data, which would
# only wait for state to expire, would keep a job from ending with its log.
SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
ALERTS = "user_id long, day int, n_events long, mean_before double, is_burst boolean"


def judge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(n_events, mean_before, is_burst) of days with these ascending keys, which must lie a day apart
    for a user and more than a week apart for different ones."""
    total = np.concatenate(([0], np.cumsum(counts)))
    before = total[:-1] - total[np.searchsorted(keys, keys - DAYS_BEFORE)]
    is_burst = (counts >= LEAST_EVENTS) & (counts * DAYS_BEFORE >= TIMES_AS_MANY * before)
    return counts, before / DAYS_BEFORE, is_burst


class BurstDetector(StatefulProcessor):
    """Keeps the events of a group of users and reports the days whose verdict the new events change."""

    def __init__(self, keep_days: int = KEEP_DAYS):
        self.keep_ms = keep_days * 86_400_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        # One entry for each batch that brought new events.
        self.events = handle.getListState(
            "events", "user_id array<bigint>, day array<bigint>, event_id array<bigint>", self.keep_ms
        )

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        held = [np.array(entry, "int64") for entry in self.events.get()]
        arrived = [frame[["user_id", "day", "event_id"]].to_numpy("int64").T for frame in rows]
        events = np.concatenate([*held, *arrived], axis=1)
        is_new = np.arange(events.shape[1]) >= sum(entry.shape[1] for entry in held)
        order = np.lexsort((is_new, *events[::-1]))  # of copies, the held one comes first and stays
        events, is_new = events[:, order], is_new[order]
        single = np.append(True, (events[:, 1:] != events[:, :-1]).any(axis=0))
        events, is_new = events[:, single], is_new[single]
        if not is_new.any():
            return
        self.events.appendValue(tuple(events[:, is_new].tolist()))
        user_id, day, _ = events
        user = np.cumsum(np.append(False, user_id[1:] != user_id[:-1]))
        keys, first, counts = np.unique((user << 32) + day, return_index=True, return_counts=True)
        after = judge(keys, counts)
        before = judge(keys, counts - np.add.reduceat(is_new.astype("int64"), first))
        changed = np.any([a != b for a, b in zip(after, before)], axis=0) & (after[2] | before[2])
        if changed.any():
            columns = ["user_id", "day", "n_events", "mean_before", "is_burst"]
            yield pd.DataFrame(dict(zip(columns, (x[changed] for x in (user_id[first], day[first], *after)))))

    def close(self) -> None:
        pass


@contextmanager
def _settings(spark: SparkSession) -> Iterator[None]:
    """SETTINGS while a query starts, which keeps them; the session gets its own back."""
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_rating_bursts(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, keep_days: int = KEEP_DAYS, **trigger
) -> StreamingQuery:
    """Write alerts, corrections and withdrawals as they show; events that came over ten days late are ignored."""
    on_time = F.unix_micros("ingested_at") - F.unix_micros("ts") <= LATEST_ARRIVAL_DAYS * MICROS_PER_DAY
    day = F.floor(F.unix_micros("ts") / MICROS_PER_DAY)
    group = F.pmod(F.xxhash64("userId"), F.lit(GROUPS))
    alerts = (
        stream.where(on_time)
        .select(group.alias("users"), F.col("userId").alias("user_id"), day.alias("day"), "event_id").groupBy("users")
        .transformWithStateInPandas(BurstDetector(keep_days), ALERTS, "Update", "ProcessingTime")
    )
    with _settings(stream.sparkSession):
        return _start(alerts, lambda batch, i: _write_batch(batch, table_dir, i), checkpoint_dir, output_mode="update", **trigger)


def read_rating_bursts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The alerts that stand: (user_id, day, n_events, mean_before)."""
    columns = ["user_id", "day", "n_events", "mean_before", "is_burst"]
    return read_keyed(spark, table_dir, ["user_id", "day"], columns).where("is_burst").select(
        "user_id", F.date_from_unix_date("day").alias("day"), "n_events", "mean_before"
    )


RATING_BURSTS_SQL = """
WITH d AS (
  SELECT userId AS user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT event_id) AS n_events
  FROM rating_events WHERE ingested_at <= ts + INTERVAL 240 HOURS GROUP BY ALL)
SELECT a.user_id, a.day, a.n_events, coalesce(sum(b.n_events), 0) / 7 AS mean_before
FROM d a LEFT JOIN d b ON b.user_id = a.user_id AND b.day BETWEEN a.day - 7 AND a.day - 1
GROUP BY ALL HAVING a.n_events >= 5 AND a.n_events * 7 >= 5 * coalesce(sum(b.n_events), 0)
"""
