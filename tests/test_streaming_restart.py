"""Stopping and restarting the streamed ingestion loses and duplicates nothing."""

import fnmatch
import glob
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cinelytics.plans import jobs
from cinelytics.sources.schemas import RATING_EVENTS
from cinelytics.streaming import ratings as streaming
from tests.oracle import assert_same, duck


def _split_log(spark, source: str, folder: str, parts: int) -> list[str]:
    """Write the log as `parts` files in arrival order, one per slice of ingested_at."""
    log = spark.read.schema(RATING_EVENTS).parquet(source)
    ranked = log.withColumn("slice", F.ntile(parts).over(Window.orderBy("ingested_at", "event_id")))
    names = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:02d}")
        ranked.where(F.col("slice") == i).drop("slice").coalesce(1).write.parquet(path)
        names.append(path)
    return names


def test_ingest_resumes_without_loss_or_duplicates(spark, data_root):
    base = f"{data_root}/odd"
    work = tempfile.mkdtemp(prefix="stream-restart-")
    staged = os.path.join(work, "staged")
    source = os.path.join(work, "source")
    os.makedirs(source)
    parts = _split_log(spark, f"{base}/rating_events.parquet", staged, 4)
    ratings_dir, quarantine_dir, ckpt = (os.path.join(work, d) for d in ("ratings", "quarantine", "ckpt"))

    def run() -> None:
        stream = streaming.read_rating_stream(spark, source + "/*")
        streaming.start_ingest(stream, ratings_dir, quarantine_dir, ckpt).awaitTermination()

    # The first half of the log arrives, the job runs and stops.
    for p in parts[:2]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    run()
    # Forget the last commit, as if the job died after writing but before committing.
    commits = sorted(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        if os.path.exists(os.path.join(ckpt, "commits", name)):
            os.remove(os.path.join(ckpt, "commits", name))
    # The rest arrives; the job resumes from its checkpoint.
    for p in parts[2:]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    run()

    replayed = [b for b in os.listdir(ratings_dir)
                if len([a for a in os.listdir(os.path.join(ratings_dir, b)) if a.startswith("attempt=")]) > 1]
    assert replayed, "the forgotten batch should have been written a second time"
    con = duck(base)
    got = streaming.read_appended(spark, ratings_dir, streaming.RATING_COLUMNS)
    assert got.count() == got.select("event_id").distinct().count()
    assert_same(got, con, streaming.INGESTED_RATINGS_SQL)
    bad = streaming.read_appended(spark, quarantine_dir, streaming.QUARANTINE_COLUMNS)
    assert_same(bad, con, streaming.QUARANTINED_RATINGS_SQL)


def test_keyed_table_compaction_keeps_the_latest_row_per_key(spark):
    work = tempfile.mkdtemp(prefix="keyed-")
    table = os.path.join(work, "table")
    first = spark.createDataFrame([(1, 10, 3.0), (1, 11, 4.0)], "user_id bigint, movie_id bigint, rating double")
    second = spark.createDataFrame([(1, 10, 5.0)], "user_id bigint, movie_id bigint, rating double")
    streaming._write_batch(first, table, 0)
    streaming._write_batch(second, table, 1)
    streaming._write_batch(second, table, 1)  # a replayed batch leaves a second attempt
    cols = ["user_id", "movie_id", "rating"]
    compacted = streaming.compact_keyed(spark, table, ["user_id", "movie_id"], cols, os.path.join(work, "snapshot"))
    assert sorted(tuple(r) for r in compacted.collect()) == [(1, 10, 5.0), (1, 11, 4.0)]


def test_patterns_name_exactly_the_greater_numbers():
    for n in [-1, 0, 7, 9, 10, 19, 90, 99, 100, 109, 989, 999, 1099]:
        inside = streaming.numbers_above(n).strip("{}").split(",")
        assert [m for m in range(3000) if any(fnmatch.fnmatchcase(str(m), p) for p in inside)] == list(range(n + 1, 3000))


def test_merged_batches_are_read_once_and_instead_of_their_parts(spark, tmp_path):
    table = str(tmp_path / "table")

    def write(batch: int) -> None:
        streaming._write_batch(spark.createDataFrame([(batch % 3, batch)], "k bigint, v bigint"), table, batch)

    def check(upto: int) -> None:
        assert sorted(r.v for r in streaming.read_appended(spark, table, ["v"]).collect()) == list(range(upto + 1))
        latest = {r.k: r.v for r in streaming.read_keyed(spark, table, ["k"], ["k", "v"]).collect()}
        assert latest == {v % 3: v for v in range(upto + 1)}

    for batch in range(9):
        write(batch)
    assert streaming.merge_batches(spark, table) == 9 and streaming.merge_batches(spark, table) == 0
    check(8)
    write(8)  # replayed after the merge
    for batch in range(9, 12):
        write(batch)
    check(11)
    assert len(streaming.completed_attempts(spark, table, 8)) == 3
    # Two merges at once, the second seeing one batch more; and one that never completed.
    streaming._read_attempts(spark, table, streaming.completed_attempts(spark, table, 8)[:2]).write.parquet(f"{table}/merged/after=8/upto=10/attempt=a")
    assert streaming.merge_batches(spark, table) == 1
    streaming._read_attempts(spark, table, streaming.completed_attempts(spark, table, 8)).write.parquet(f"{table}/merged/after=8/upto=11/attempt=b")
    os.makedirs(f"{table}/merged/after=11/upto=20/attempt=c")
    check(11)
    write(12)
    check(12)
    files = {f.split("/attempt=")[0].split("/table/")[1] for f in streaming.read_appended(spark, table, ["v"]).inputFiles()}
    assert files == {"merged/after=-1/upto=8", "merged/after=8/upto=11", "batch_id=12"}


STREAM_JOBS = {
    "stream_ingest_ratings": streaming.INGESTED_RATINGS_SQL,
    "stream_quarantine_ratings": streaming.QUARANTINED_RATINGS_SQL,
    "stream_latest_ratings": streaming.LATEST_RATINGS_SQL,
    "stream_movie_counts": streaming.MOVIE_COUNTS_SQL,
    "stream_hourly_movie_counts": streaming.HOURLY_MOVIE_COUNTS_SQL,
    "stream_late_events": streaming.LATE_EVENTS_SQL,
    "stream_trending_movies": streaming.TRENDING_MOVIES_SQL,
    "stream_user_sessions": streaming.USER_SESSIONS_SQL,
}


@pytest.mark.parametrize("name", sorted(STREAM_JOBS))
def test_jobs_resume_and_lose_nothing_when_the_newest_part_arrives_first(spark, data_root, tmp_path, name):
    base = f"{data_root}/odd"
    parts = _split_log(spark, f"{base}/rating_events.parquet", str(tmp_path / "staged"), 3)
    log = tmp_path / "in" / "rating_events.parquet"
    log.mkdir(parents=True)
    job = getattr(jobs, name)
    for part in reversed(parts):
        (file,) = glob.glob(f"{part}/*.parquet")
        os.rename(file, log / f"{os.path.basename(part)}.parquet")
        result = job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_same(result, duck(base), STREAM_JOBS[name])


def _forget_last_commit(ckpt: str) -> None:
    commits = sorted(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        if os.path.exists(os.path.join(ckpt, "commits", name)):
            os.remove(os.path.join(ckpt, "commits", name))


def test_keyed_jobs_resume_to_the_same_tables(spark, data_root):
    base = f"{data_root}/odd"
    work = tempfile.mkdtemp(prefix="stream-keyed-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    parts = _split_log(spark, f"{base}/rating_events.parquet", os.path.join(work, "staged"), 4)
    jobs = {
        "latest": (streaming.start_latest_ratings, streaming.read_latest_ratings, streaming.LATEST_RATINGS_SQL),
        "totals": (streaming.start_movie_user_totals, streaming.read_movie_counts, streaming.MOVIE_COUNTS_SQL),
    }

    def run() -> None:
        for name, (start, _, _) in jobs.items():
            stream = streaming.read_rating_stream(spark, source + "/*", max_files_per_trigger=1)
            start(stream, os.path.join(work, name), os.path.join(work, f"ckpt-{name}")).awaitTermination()

    for p in parts[:2]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    run()
    for name in jobs:
        _forget_last_commit(os.path.join(work, f"ckpt-{name}"))
    for p in parts[2:]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    run()
    con = duck(base)
    for name, (_, read, sql) in jobs.items():
        assert_same(read(spark, os.path.join(work, name)), con, sql)


def test_log_stream_reads_a_folder_or_a_single_file(spark, data_root):
    base = f"{data_root}/odd"
    work = tempfile.mkdtemp(prefix="stream-source-")
    folder = os.path.join(work, "rating_events.parquet")
    spark.read.parquet(f"{base}/rating_events.parquet").repartition(3).write.parquet(folder)
    for source in (folder, f"{base}/rating_events.parquet"):
        out = os.path.join(tempfile.mkdtemp(prefix="stream-out-"), "activity")
        stream = streaming.read_log_stream(spark, source)
        streaming.start_activity_log(stream, out, out + "-ckpt").awaitTermination()
        got = streaming.read_appended(spark, out, streaming.ACTIVITY_COLUMNS)
        assert got.count() == spark.read.parquet(f"{base}/rating_events.parquet").select("event_id").distinct().count()
