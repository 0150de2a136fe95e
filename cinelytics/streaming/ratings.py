"""Structured Streaming jobs over the rating log.

The log is read as a file stream in arrival order with its declared schema.
Every job writes through `foreachBatch`, each attempt at a micro-batch into a
new folder `batch_id=N/attempt=<uuid>`. When a stopped job restarts from its
checkpoint, Spark replays the unfinished batch under the same id and with the
same input, so a second attempt may exist; readers take exactly one completed
attempt (one holding `_SUCCESS`) per batch id. Nothing is lost, nothing is
counted twice, and nothing is ever deleted. `merge_batches` keeps the number of
folders that readers open small.

Three table shapes are used:

* append tables: every batch adds rows (ingested ratings, quarantine, late
  events, distinct (day, movie, user) triples);
* keyed tables: an update-mode aggregation writes each batch's changed keys,
  and readers take, per key, the row of the latest batch (merge on read);
* partial sums: every batch adds its part of each hourly window, and readers
  publish a window as the sum of its parts once it is final.

Files may arrive in any order, as after a copy or a compaction of the log, so
no job uses a watermark: what counts as late is decided from each event's own
times. De-duplication remembers every event id. That state is 8 bytes of key an
event, spread over the state partitions; keep it in the RocksDB state store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelytics.functions.columns import MICROS_PER_HOUR, utc_date, utc_hour_start, valid_rating
from cinelytics.sources.schemas import RATING_EVENTS

HOUR = 3600


def read_rating_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The rating log under `folder` as a stream (optionally only files matching `file_glob`)."""
    reader = spark.readStream.schema(RATING_EVENTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a rating log stored either as a folder of Parquet files or as one file.

    A file stream source watches a folder, so a single file is streamed from
    its parent folder with a name filter.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return read_rating_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    return read_rating_stream(
        spark, hpath.getParent().toString(), file_glob=hpath.getName(), max_files_per_trigger=max_files_per_trigger
    )


def deduplicated(stream: DataFrame) -> DataFrame:
    """One row per event across batches, in whatever order they arrive."""
    return stream.dropDuplicates(["event_id"])


def _write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.parquet(f"{table_dir}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def _completed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching `pattern` whose write was completed, by name, from a file listing."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    fs = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getParent().toString() for status in fs.globStatus(marks) or [])


def _number(path: str, name: str) -> int:
    """N of the folder `name=N` in a path."""
    return int(path.rsplit(f"/{name}=", 1)[1].split("/", 1)[0])


def numbers_above(n: int) -> str:
    """A file name pattern for the whole numbers above `n`, so that the listing itself leaves out the others."""
    if n < 0:
        return "*"
    digits, any_digit = str(n), "[0-9]"
    longer = any_digit * (len(digits) + 1) + "*"
    greater = [f"{digits[:i]}[{int(d) + 1}-9]{any_digit * (len(digits) - i - 1)}" for i, d in enumerate(digits) if d != "9"]
    return "{" + ",".join([longer, *greater]) + "}"


def merged_batches(spark: SparkSession, table_dir: str) -> tuple[list[str], int]:
    """Folders of merged batches that follow each other from the first batch on, and the last batch they hold (or -1)."""
    following: dict[int, tuple[int, str]] = {}
    for path in _completed(spark, f"{table_dir}/merged/after=*/upto=*/attempt=*"):
        after = _number(path, "after")
        following[after] = max(following.get(after, (-1, "")), (_number(path, "upto"), path))
    chain, last = [], -1
    while last in following:
        last, path = following[last]
        chain.append(path)
    return chain, last


def completed_attempts(spark: SparkSession, table_dir: str, after: int = -1) -> list[str]:
    """One completed attempt folder (the first by name) per batch id above `after`."""
    chosen: dict[int, str] = {}
    for path in _completed(spark, f"{table_dir}/batch_id={numbers_above(after)}/attempt=*"):
        chosen.setdefault(_number(path, "batch_id"), path)
    return [chosen[batch] for batch in sorted(chosen)]


def _read_attempts(spark: SparkSession, table_dir: str, paths: list[str]) -> DataFrame:
    return spark.read.option("basePath", table_dir).parquet(*paths).drop("attempt")


def _read_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """The completed output of every batch, merged or not, with its `batch_id`."""
    merged, last = merged_batches(spark, table_dir)
    paths = completed_attempts(spark, table_dir, last)
    if not merged and not paths:
        raise FileNotFoundError(f"no completed batch under {table_dir}")
    parts = [spark.read.parquet(*merged)] if merged else []
    parts += [_read_attempts(spark, table_dir, paths)] if paths else []
    return reduce(DataFrame.unionByName, parts)


def merge_batches(spark: SparkSession, table_dir: str) -> int:
    """Write the batches since the last merge together, in files of a good size; returns their number.

    Run it now and then (say, daily) beside a streaming job, whatever the shape
    of its table: readers then open a few merged folders and the newest batches
    only. Each row is merged once. The merged batches' own folders stay, are no
    longer read, and may be deleted once no running query reads them. A merge
    that stops half-way or runs twice changes nothing for readers.
    """
    _, last = merged_batches(spark, table_dir)
    paths = completed_attempts(spark, table_dir, last)
    if paths:
        target = f"{table_dir}/merged/after={last}/upto={_number(paths[-1], 'batch_id')}/attempt={uuid.uuid4().hex}"
        _read_attempts(spark, table_dir, paths).hint("rebalance").write.parquet(target)
    return len(paths)


def _start(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).foreachBatch(handler).option(
        "checkpointLocation", checkpoint_dir
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_appended(spark: SparkSession, table_dir: str, columns: list[str]) -> DataFrame:
    """All rows of an append table (one completed attempt per batch)."""
    return _read_batches(spark, table_dir).select(*columns)


def read_keyed(spark: SparkSession, table_dir: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Current rows of a keyed table: per key, the row written by the latest batch."""
    values = [c for c in columns if c not in keys]
    df = _read_batches(spark, table_dir)
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    )
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(*columns)


def compact_keyed(
    spark: SparkSession, table_dir: str, keys: list[str], columns: list[str], out_dir: str
) -> DataFrame:
    """Write the current rows of a keyed table (latest per key) to a new location.

    A long-running update-mode job appends every batch's changed keys; a
    periodic compaction gives readers one row per key to scan. The source
    folders are left as they are.
    """
    current = read_keyed(spark, table_dir, keys, columns)
    current.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


# Ingestion with quarantine ------------------------------------------------------

RATING_COLUMNS = ["event_id", "user_id", "movie_id", "rating", "ts"]
QUARANTINE_COLUMNS = RATING_COLUMNS + ["reason"]


def _as_rating(df: DataFrame) -> DataFrame:
    return df.select(
        "event_id",
        F.col("userId").alias("user_id"),
        F.col("movieId").alias("movie_id"),
        "rating",
        "ts",
    )


def invalid_reason() -> F.Column:
    """'null_rating', 'out_of_range' (outside 0.5..5.0 or not a half star), or null when valid."""
    return F.when(F.col("rating").isNull(), F.lit("null_rating")).when(
        ~valid_rating("rating"), F.lit("out_of_range")
    )


def start_ingest(
    stream: DataFrame,
    ratings_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    **trigger,
) -> StreamingQuery:
    """Validate and de-duplicate events; valid ones to `ratings_dir`, the rest,
    with a reason, to `quarantine_dir`."""
    events = deduplicated(stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Two writes read the batch; keep it for their duration instead of
        # reading and de-duplicating the batch's input twice.
        checked = batch.withColumn("reason", invalid_reason()).persist()
        try:
            _write_batch(_as_rating(checked.where(F.col("reason").isNull())), ratings_dir, batch_id)
            rejected = checked.where(F.col("reason").isNotNull())
            _write_batch(_as_rating(rejected).withColumn("reason", invalid_reason()), quarantine_dir, batch_id)
        finally:
            checked.unpersist()

    return _start(events, handle, checkpoint_dir, **trigger)


# Latest rating per user and movie ------------------------------------------------

LATEST_COLUMNS = ["user_id", "movie_id", "rating", "ts", "n_events"]


def start_latest_ratings(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    **trigger,
) -> StreamingQuery:
    """Keep, per (user, movie), the valid event with the greatest (ts, event_id).

    Late older events cannot win because the choice is by event time, not by
    arrival. Changed keys are written per batch (update mode).
    """
    valid = deduplicated(stream).where(valid_rating("rating"))
    latest = valid.groupBy(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id")).agg(
        F.max_by(F.struct("rating", "ts"), F.struct("ts", "event_id")).alias("e"),
        F.count(F.lit(1)).alias("n_events"),
    ).select("user_id", "movie_id", F.col("e.rating").alias("rating"), F.col("e.ts").alias("ts"), "n_events")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, table_dir, batch_id)

    return _start(latest, handle, checkpoint_dir, output_mode="update", **trigger)


def read_latest_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_keyed(spark, table_dir, ["user_id", "movie_id"], LATEST_COLUMNS)


# Running per-movie statistics -------------------------------------------------------

PAIR_COLUMNS = ["movie_id", "user_id", "n", "rating_sum", "last_ts"]


def start_movie_user_totals(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    **trigger,
) -> StreamingQuery:
    """Running (movie, user) partial sums of valid events, the state behind the
    per-movie statistics. Keying by user as well spreads a hot movie's state
    over many keys and makes distinct users a count of keys."""
    valid = deduplicated(stream).where(valid_rating("rating"))
    totals = valid.groupBy(F.col("movieId").alias("movie_id"), F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"), F.max("ts").alias("last_ts")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, table_dir, batch_id)

    return _start(totals, handle, checkpoint_dir, output_mode="update", **trigger)


def read_movie_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per movie: distinct valid events, distinct users, mean rating and latest ts."""
    pairs = read_keyed(spark, table_dir, ["movie_id", "user_id"], PAIR_COLUMNS)
    return pairs.groupBy("movie_id").agg(
        F.sum("n").alias("n_events"),
        F.count(F.lit(1)).alias("n_users"),
        F.round(F.sum("rating_sum") / F.sum("n"), 6).alias("mean_rating"),
        F.max("last_ts").alias("last_ts"),
    )


# Hourly event-time counts with allowed lateness ----------------------------------------

HOURLY_COLUMNS = ["window_start", "movie_id", "n", "rating_sum"]


def is_late(lateness_seconds: int = HOUR) -> F.Column:
    """An event is late when it arrives more than `lateness_seconds` after the end
    of the UTC hour holding its event time."""
    hour_end = F.unix_micros(utc_hour_start("ts")) + F.lit(MICROS_PER_HOUR)
    return F.unix_micros("ingested_at") > hour_end + F.lit(lateness_seconds * 1_000_000)


def start_hourly_movie_counts(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    lateness_seconds: int = HOUR,
    **trigger,
) -> StreamingQuery:
    """Hourly per-movie sums of valid events that are not late, each batch's part appended.

    Lateness is decided per event from its own ingestion time, so the result
    does not depend on how the log is cut into batches or ordered.
    """
    counted = deduplicated(stream.where(valid_rating("rating") & ~is_late(lateness_seconds))).select(
        utc_hour_start("ts").alias("window_start"), F.col("movieId").alias("movie_id"), "rating"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("window_start", "movie_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum")
        )
        _write_batch(sums, table_dir, batch_id)

    return _start(counted, handle, checkpoint_dir, **trigger)


def read_hourly_movie_counts(
    spark: SparkSession, table_dir: str, complete_until: datetime | None = None, lateness_seconds: int = HOUR
) -> DataFrame:
    """The final hourly windows, one row per hour and movie.

    A window is final once everything ingested up to its end plus the allowed
    lateness has been read. `complete_until` says up to which ingestion time
    that holds; without it the log has ended and every window is final.
    """
    parts = read_appended(spark, table_dir, HOURLY_COLUMNS)
    if complete_until is not None:
        allowed = F.make_dt_interval(secs=F.lit(HOUR + lateness_seconds))
        parts = parts.where(F.col("window_start") + allowed <= F.lit(complete_until))
    sums = parts.groupBy("window_start", "movie_id").agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum"))
    return sums.select(
        "window_start", "movie_id", "n", F.round(F.col("rating_sum") / F.col("n"), 6).alias("mean_rating")
    )


# Late events ----------------------------------------------------------------------------

LATE_COLUMNS = ["event_id", "user_id", "movie_id", "ts", "ingested_at", "delay_seconds"]


def start_late_events(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    lateness_seconds: int = HOUR,
    **trigger,
) -> StreamingQuery:
    """Events (valid or not) that arrive after their hour's allowed lateness, with the delay."""
    late = deduplicated(stream).where(is_late(lateness_seconds)).select(
        "event_id",
        F.col("userId").alias("user_id"),
        F.col("movieId").alias("movie_id"),
        "ts",
        "ingested_at",
        F.floor((F.unix_micros("ingested_at") - F.unix_micros("ts")) / 1_000_000).cast("bigint").alias(
            "delay_seconds"
        ),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, table_dir, batch_id)

    return _start(late, handle, checkpoint_dir, **trigger)


# Daily trending movies ----------------------------------------------------------------------

RATER_COLUMNS = ["day", "movie_id", "user_id"]


def start_daily_raters(stream: DataFrame, table_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Distinct (day, movie, user) triples of valid events, appended as first seen.

    Late rows count toward the day of their ts, however late they are.
    """
    triples = (
        stream.where(valid_rating("rating"))
        .select(
            utc_date("ts").alias("day"),
            F.col("movieId").alias("movie_id"),
            F.col("userId").alias("user_id"),
        )
        .dropDuplicates(RATER_COLUMNS)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, table_dir, batch_id)

    return _start(triples, handle, checkpoint_dir, **trigger)


def read_trending_movies(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Per day, the k movies with the most distinct raters (ties by movie id)."""
    raters = read_appended(spark, table_dir, RATER_COLUMNS).distinct()
    counts = raters.groupBy("day", "movie_id").agg(F.count(F.lit(1)).alias("n_users"))
    w = Window.partitionBy("day").orderBy(F.desc("n_users"), F.asc("movie_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "rank", "movie_id", "n_users")
    )


# User activity sessions ----------------------------------------------------------------------

ACTIVITY_COLUMNS = ["event_id", "user_id", "ts"]


def start_activity_log(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    **trigger,
) -> StreamingQuery:
    """Distinct events (valid or not) as (event_id, user_id, ts), appended."""
    activity = deduplicated(stream).select("event_id", F.col("userId").alias("user_id"), "ts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, table_dir, batch_id)

    return _start(activity, handle, checkpoint_dir, **trigger)


def user_sessions(activity: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each user's events: a gap longer than `gap_seconds` starts a new one.

    Two levels keep a very active user from landing in one task: sessions are
    first cut within (user, UTC hour), then the per-hour pieces, far fewer
    than events, are chained per user across hour boundaries.
    """
    gap = gap_seconds * 1_000_000
    events = activity.select("event_id", "user_id", "ts").distinct().withColumn(
        "t", F.unix_micros("ts")
    ).withColumn("hour", utc_hour_start("ts"))
    w1 = Window.partitionBy("user_id", "hour").orderBy("t", "event_id")
    cut = F.coalesce((F.col("t") - F.lag("t").over(w1)) > gap, F.lit(True)).cast("int")
    pieces = (
        events.withColumn("new", cut)
        .withColumn("piece", F.sum("new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "hour", "piece")
        .agg(F.min("t").alias("lo"), F.max("t").alias("hi"), F.count(F.lit(1)).alias("n"))
    )
    w2 = Window.partitionBy("user_id").orderBy("lo", "hi")
    cut2 = F.coalesce((F.col("lo") - F.lag("hi").over(w2)) > gap, F.lit(True)).cast("int")
    return (
        pieces.withColumn("new", cut2)
        .withColumn("session", F.sum("new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "session")
        .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("n_events"))
        .select(
            "user_id",
            F.timestamp_micros("lo").alias("session_start"),
            F.timestamp_micros("hi").alias("session_end"),
            F.col("n_events").cast("bigint").alias("n_events"),
        )
    )


# DuckDB SQL stating the final tables after the whole log is read -----------------

_VALID_SQL = "rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND floor(rating * 2) = rating * 2"

INGESTED_RATINGS_SQL = f"""
SELECT DISTINCT event_id, userId AS user_id, movieId AS movie_id, rating, ts
FROM rating_events WHERE {_VALID_SQL}
"""

QUARANTINED_RATINGS_SQL = f"""
SELECT DISTINCT event_id, userId AS user_id, movieId AS movie_id, rating, ts,
       CASE WHEN rating IS NULL THEN 'null_rating' ELSE 'out_of_range' END AS reason
FROM rating_events WHERE NOT coalesce({_VALID_SQL}, false)
"""

LATEST_RATINGS_SQL = f"""
WITH v AS (SELECT DISTINCT event_id, userId, movieId, rating, ts FROM rating_events WHERE {_VALID_SQL})
SELECT user_id, movie_id, rating, ts, n_events FROM (
  SELECT userId AS user_id, movieId AS movie_id, rating, ts,
         count(*) OVER (PARTITION BY userId, movieId) AS n_events,
         row_number() OVER (PARTITION BY userId, movieId ORDER BY ts DESC, event_id DESC) AS r
  FROM v) WHERE r = 1
"""

MOVIE_COUNTS_SQL = f"""
WITH v AS (SELECT DISTINCT event_id, userId, movieId, rating, ts FROM rating_events WHERE {_VALID_SQL})
SELECT movieId AS movie_id, count(*) AS n_events, count(DISTINCT userId) AS n_users,
       round(avg(rating), 6) AS mean_rating, max(ts) AS last_ts
FROM v GROUP BY 1
"""

HOURLY_MOVIE_COUNTS_SQL = f"""
WITH v AS (SELECT DISTINCT event_id, movieId, rating, ts, ingested_at FROM rating_events WHERE {_VALID_SQL})
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, movieId AS movie_id,
       count(*) AS n, round(avg(rating), 6) AS mean_rating
FROM v
WHERE ingested_at AT TIME ZONE 'UTC' <= date_trunc('hour', ts AT TIME ZONE 'UTC') + INTERVAL 2 HOUR
GROUP BY 1, 2
"""

LATE_EVENTS_SQL = """
SELECT DISTINCT event_id, userId AS user_id, movieId AS movie_id, ts, ingested_at,
       (epoch_us(ingested_at) - epoch_us(ts)) // 1000000 AS delay_seconds
FROM rating_events
WHERE ingested_at AT TIME ZONE 'UTC' > date_trunc('hour', ts AT TIME ZONE 'UTC') + INTERVAL 2 HOUR
"""

TRENDING_MOVIES_SQL = f"""
WITH v AS (SELECT DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, movieId, userId
           FROM rating_events WHERE {_VALID_SQL}),
c AS (SELECT day, movieId, count(*) AS n_users FROM v GROUP BY 1, 2)
SELECT day, CAST(rk AS INTEGER) AS rank, movieId AS movie_id, n_users FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_users DESC, movieId) AS rk FROM c)
WHERE rk <= 10
"""

USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, userId, ts FROM rating_events),
g AS (SELECT *, CASE WHEN epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY userId ORDER BY ts, event_id)
                     <= 1800000000 THEN 0 ELSE 1 END AS new FROM e),
s AS (SELECT *, sum(new) OVER (PARTITION BY userId ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT userId AS user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events
FROM s GROUP BY userId, sid
"""
