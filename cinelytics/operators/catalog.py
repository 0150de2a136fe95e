"""Linking the movie catalog to external ids and enriching it from metadata responses.

The metadata service's raw responses arrive as a request log (one row per
request). Every operator here reads that log as a table: a response is chosen
per external id with a partial (map-side) `max_by` aggregation, decoded once
with JVM-side JSON functions, and joined to the catalog by id. No operator
fetches while it reads; `fetch_payloads` is the one job that talks to the
service, and it writes its results to the log first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.functions.columns import (
    description_from_parsed,
    is_json_object,
    null_description,
    parse_body,
)
from cinelytics.operators.reshape import link_movies, linked_filter


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Decode every status-200 response: (tmdbId, fetched_at, description, error).

    Repeated log rows stay repeated. A body that is null or not a JSON object
    gives a null description and error 'malformed'.
    """
    ok = payloads.where(F.col("status") == 200).withColumn("_v", parse_body("body"))
    return ok.select(
        "tmdbId",
        "fetched_at",
        description_from_parsed("_v").alias("description"),
        F.when(F.col("_v").isNull(), F.lit("malformed")).alias("error"),
    )


def latest_success(payloads: DataFrame, require_object: bool = False) -> DataFrame:
    """Per tmdbId, the body and fetched_at of its latest status-200 response.

    With `require_object`, only bodies that are JSON objects compete. Copies of a
    log row are identical, so ties at one fetched_at do not matter.
    """
    ok = payloads.where(F.col("status") == 200)
    if require_object:
        ok = ok.where(is_json_object("body"))
    return (
        ok.groupBy("tmdbId")
        .agg(F.max_by(F.struct("fetched_at", "body"), F.col("fetched_at")).alias("latest"))
        .select("tmdbId", "latest.fetched_at", "latest.body")
    )


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """Latest successful response per id, with attempt and failure counts.

    Attempts are distinct (tmdbId, fetched_at) log rows of any status; failures
    those whose status is not 200 (a timed-out null included).
    """
    attempts = (
        payloads.select(
            "tmdbId",
            "fetched_at",
            F.coalesce(F.col("status") != 200, F.lit(True)).alias("failed"),
        )
        .distinct()
        .groupBy("tmdbId")
        .agg(F.count(F.lit(1)).alias("n_attempts"), F.count_if("failed").alias("n_failed"))
    )
    return latest_success(payloads).join(attempts, "tmdbId", "inner").select(
        "tmdbId", "fetched_at", "body", "n_attempts", "n_failed"
    )


LATEST_PAYLOADS_SQL = """
WITH ok AS (
  SELECT tmdbId, fetched_at, body,
         row_number() OVER (PARTITION BY tmdbId ORDER BY fetched_at DESC) AS r
  FROM tmdb_payloads WHERE status = 200),
att AS (
  SELECT tmdbId, count(*) AS n_attempts,
         count(*) FILTER (WHERE status IS NULL OR status <> 200) AS n_failed
  FROM (SELECT DISTINCT tmdbId, fetched_at, status FROM tmdb_payloads) GROUP BY tmdbId)
SELECT ok.tmdbId, ok.fetched_at, ok.body, att.n_attempts, att.n_failed
FROM ok JOIN att USING (tmdbId) WHERE ok.r = 1
"""


def decoded_latest(payloads: DataFrame) -> DataFrame:
    """Latest status-200 response per tmdbId, decoded once: (tmdbId, description, error)."""
    latest = latest_success(payloads).withColumn("_v", parse_body("body"))
    return latest.select(
        "tmdbId",
        description_from_parsed("_v").alias("description"),
        F.when(F.col("_v").isNull(), F.lit("malformed")).alias("error"),
    )


def attach_descriptions(linked: DataFrame, decoded: DataFrame) -> DataFrame:
    """Left-join decoded responses to linked movies by exact tmdbId text.

    Rows without a response get a null description and error 'no_payload'.
    """
    return linked.join(decoded, "tmdbId", "left").select(
        "_id",
        "title",
        "genres",
        "tmdbId",
        F.coalesce(F.col("description"), null_description()).alias("description"),
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("description").isNull(), F.lit("no_payload"))
        .alias("error"),
    )


def enriched_catalog(movies: DataFrame, links: DataFrame, payloads: DataFrame) -> DataFrame:
    """Linked movies with the decoded latest successful response and an error column."""
    return attach_descriptions(link_movies(movies, links), decoded_latest(payloads))


def enrich_movies(movies: DataFrame, links: DataFrame, payloads: DataFrame) -> DataFrame:
    """Linked movies with their description (null when none); no error column."""
    return enriched_catalog(movies, links, payloads).drop("error")


def _is_object_sql(body: str) -> str:
    """DuckDB test that a text is a JSON object (json_type is only reached for valid JSON)."""
    return f"coalesce(CASE WHEN json_valid({body}) THEN json_type({body}) = 'OBJECT' END, false)"


def _description_sql(body: str) -> str:
    """DuckDB expression decoding a response body with strict JSON typing."""

    def typed(key: str, kinds: list[str], cast: str) -> str:
        allowed = ", ".join(f"'{k}'" for k in kinds)
        return (
            f"CASE WHEN json_type({body}, '$.{key}') IN ({allowed}) "
            f"THEN TRY_CAST(json_extract({body}, '$.{key}') AS {cast}) END"
        )

    def text(key: str) -> str:
        return (
            f"CASE WHEN json_type({body}, '$.{key}') = 'VARCHAR' "
            f"THEN json_extract_string({body}, '$.{key}') END"
        )

    fields = {
        "overview": text("overview"),
        "tag_line": text("tagline"),
        "adult": typed("adult", ["BOOLEAN"], "BOOLEAN"),
        "original_language": text("original_language"),
        "release_date": text("release_date"),
        "vote_count": f"TRY_CAST({typed('vote_count', ['BIGINT', 'UBIGINT'], 'HUGEINT')} AS INTEGER)",
        "vote_average": typed("vote_average", ["BIGINT", "UBIGINT", "DOUBLE"], "DOUBLE"),
    }
    packed = ", ".join(f"{name} := {expr}" for name, expr in fields.items())
    return (
        f"CASE WHEN {_is_object_sql(body)} "
        f"THEN struct_pack({packed}) END"
    )


LATEST_DECODED_SQL = f"""
SELECT tmdbId,
       {_description_sql('body')} AS description,
       CASE WHEN NOT {_is_object_sql('body')} THEN 'malformed' END AS error
FROM (SELECT tmdbId, body, row_number() OVER (PARTITION BY tmdbId ORDER BY fetched_at DESC) AS r
      FROM tmdb_payloads WHERE status = 200)
WHERE r = 1
"""

BUILD_CATALOG_SQL = f"""
WITH d AS ({LATEST_DECODED_SQL})
SELECT m._id, m.title, m.genres, l.tmdbId, d.description,
       CASE WHEN d.tmdbId IS NULL THEN 'no_payload' ELSE d.error END AS error
FROM movies m JOIN movies_id l ON m._id = l.movieId
LEFT JOIN d ON d.tmdbId = l.tmdbId
WHERE l.tmdbId IS NOT NULL AND l.tmdbId <> ''
"""

ENRICH_MOVIES_SQL = f"""
SELECT _id, title, genres, tmdbId, description FROM ({BUILD_CATALOG_SQL})
"""

FLATTEN_DESCRIPTION_SQL = f"""
SELECT _id, title, genres, tmdbId, error,
       description.overview AS overview, description.tag_line AS tag_line,
       description.adult AS adult, description.original_language AS original_language,
       description.release_date AS release_date, description.vote_count AS vote_count,
       description.vote_average AS vote_average
FROM ({BUILD_CATALOG_SQL})
"""

PARSE_PAYLOADS_SQL = f"""
SELECT tmdbId, fetched_at, {_description_sql('body')} AS description,
       CASE WHEN NOT {_is_object_sql('body')} THEN 'malformed' END AS error
FROM tmdb_payloads WHERE status = 200
"""


def fetch_failures(links: DataFrame, payloads: DataFrame) -> DataFrame:
    """External ids whose metadata could not be obtained, with a reason and last status.

    reason: 'never_requested' (no log row), 'malformed' (a 200 came back but no
    200 body is a JSON object), 'not_found' (latest row is a 404), else 'failed'.
    """
    candidates = linked_filter(links).select("tmdbId").distinct()
    per_id = payloads.groupBy("tmdbId").agg(
        F.max((F.col("status") == 200) & is_json_object("body")).alias("has_good"),
        F.max(F.col("status") == 200).alias("has_200"),
        F.max_by(F.struct("status", "fetched_at"), F.col("fetched_at")).alias("last"),
    )
    joined = candidates.join(per_id, "tmdbId", "left")
    reason = (
        F.when(F.col("last").isNull(), F.lit("never_requested"))
        .when(F.col("has_200"), F.lit("malformed"))
        .when(F.col("last.status") == 404, F.lit("not_found"))
        .otherwise(F.lit("failed"))
    )
    return joined.where(~F.coalesce(F.col("has_good"), F.lit(False))).select(
        "tmdbId",
        reason.alias("reason"),
        F.col("last.status").alias("last_status"),
        F.col("last.fetched_at").alias("last_fetched_at"),
    )


FETCH_FAILURES_SQL = f"""
WITH c AS (SELECT DISTINCT tmdbId FROM movies_id WHERE tmdbId IS NOT NULL AND tmdbId <> ''),
p AS (
  SELECT tmdbId,
         bool_or(status = 200 AND {_is_object_sql('body')}) AS has_good,
         bool_or(status = 200) AS has_200,
         arg_max(status, fetched_at) AS last_status,
         max(fetched_at) AS last_fetched_at,
         count(*) AS n
  FROM tmdb_payloads GROUP BY tmdbId)
SELECT c.tmdbId,
       CASE WHEN p.tmdbId IS NULL THEN 'never_requested'
            WHEN p.has_200 THEN 'malformed'
            WHEN p.last_status = 404 THEN 'not_found' ELSE 'failed' END AS reason,
       p.last_status, p.last_fetched_at
FROM c LEFT JOIN p USING (tmdbId)
WHERE NOT coalesce(p.has_good, false)
"""


def parse_release_date(payloads: DataFrame) -> DataFrame:
    """Release date of each id's latest JSON-object 200 response, parsed as a date.

    Only 'YYYY-MM-DD' texts that name a real calendar date parse; anything else
    gives null, never an error.
    """
    latest = latest_success(payloads, require_object=True).withColumn("_v", parse_body("body"))
    text = description_from_parsed("_v").getField("release_date")
    parsed = F.when(
        F.regexp_like(F.col("release_text"), F.lit("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")),
        F.try_to_date(F.col("release_text"), "yyyy-MM-dd"),
    )
    return (
        latest.select("tmdbId", text.alias("release_text"))
        .withColumn("release_date", parsed)
        .withColumn("release_year", F.year("release_date"))
    )


PARSE_RELEASE_DATE_SQL = f"""
WITH l AS (
  SELECT tmdbId, body FROM (
    SELECT tmdbId, body, row_number() OVER (PARTITION BY tmdbId ORDER BY fetched_at DESC) AS r
    FROM tmdb_payloads
    WHERE status = 200 AND {_is_object_sql('body')}) WHERE r = 1),
t AS (
  SELECT tmdbId,
         CASE WHEN json_type(body, '$.release_date') = 'VARCHAR'
              THEN json_extract_string(body, '$.release_date') END AS release_text
  FROM l)
SELECT tmdbId, release_text,
       CASE WHEN regexp_full_match(release_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(release_text, '%Y-%m-%d') AS DATE) END AS release_date,
       CAST(year(CASE WHEN regexp_full_match(release_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(try_strptime(release_text, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS release_year
FROM t
"""


def orphan_links(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Link documents whose non-null movieId names no movie, all columns as stored."""
    ids = movies.select(F.col("_id").alias("movieId"))
    return links.where(F.col("movieId").isNotNull()).join(ids, "movieId", "left_anti").select(
        "_id", "movieId", "imdbId", "tmdbId"
    )


ORPHAN_LINKS_SQL = """
SELECT l._id, l.movieId, l.imdbId, l.tmdbId FROM movies_id l
WHERE l.movieId IS NOT NULL AND l.movieId NOT IN (SELECT _id FROM movies)
"""


def link_quality_report(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Count link defects by kind; all eight issues are always present."""
    known = movies.select(F.col("_id").alias("movieId")).distinct().withColumn("known", F.lit(True))
    flagged = links.join(known, "movieId", "left")
    tmdb = F.col("tmdbId")
    row_issues = flagged.agg(
        F.count_if(F.col("movieId").isNull()).alias("null_movie_id"),
        F.count_if(F.col("movieId").isNotNull() & F.col("known").isNull()).alias("orphan"),
        F.count_if(tmdb.isNull()).alias("null_external_id"),
        F.count_if(tmdb == "").alias("empty_external_id"),
        F.count_if((tmdb != "") & ~F.regexp_like(tmdb, F.lit(r"^[0-9]+\z"))).alias(
            "non_numeric_external_id"
        ),
        F.count(F.lit(1)).alias("n_rows"),
    )
    distinct_pairs = links.select("movieId", "tmdbId").distinct().agg(F.count(F.lit(1))).scalar()
    shared = (
        links.where(tmdb.isNotNull() & (tmdb != ""))
        .groupBy("tmdbId")
        .agg(F.count_distinct("movieId").alias("k"), F.count("movieId").alias("rows"))
        .agg(F.coalesce(F.sum(F.when(F.col("k") >= 2, F.col("rows"))), F.lit(0)).cast("bigint"))
        .scalar()
    )
    unlinked = (
        movies.select("_id")
        .join(links.select(F.col("movieId").alias("_id")), "_id", "left_anti")
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    wide = row_issues.select(
        "*",
        (F.col("n_rows") - distinct_pairs).alias("repeated_link"),
        shared.alias("shared_external_id"),
        unlinked.alias("movie_without_link"),
    )
    issues = [
        "null_movie_id",
        "orphan",
        "null_external_id",
        "empty_external_id",
        "non_numeric_external_id",
        "repeated_link",
        "shared_external_id",
        "movie_without_link",
    ]
    stack_args = ", ".join(f"'{i}', CAST(`{i}` AS BIGINT)" for i in issues)
    return wide.selectExpr(f"stack({len(issues)}, {stack_args}) AS (issue, n)")


LINK_QUALITY_REPORT_SQL = """
SELECT 'null_movie_id' AS issue, count(*) FILTER (WHERE movieId IS NULL) AS n FROM movies_id
UNION ALL SELECT 'orphan', count(*) FROM movies_id
  WHERE movieId IS NOT NULL AND movieId NOT IN (SELECT _id FROM movies)
UNION ALL SELECT 'null_external_id', count(*) FILTER (WHERE tmdbId IS NULL) FROM movies_id
UNION ALL SELECT 'empty_external_id', count(*) FILTER (WHERE tmdbId = '') FROM movies_id
UNION ALL SELECT 'non_numeric_external_id',
  count(*) FILTER (WHERE tmdbId <> '' AND NOT regexp_full_match(tmdbId, '[0-9]+')) FROM movies_id
UNION ALL SELECT 'repeated_link',
  (SELECT count(*) FROM movies_id) - (SELECT count(*) FROM (SELECT DISTINCT movieId, tmdbId FROM movies_id))
UNION ALL SELECT 'shared_external_id', CAST(coalesce(sum(rws), 0) AS BIGINT) FROM (
  SELECT count(DISTINCT movieId) AS k, count(movieId) AS rws FROM movies_id
  WHERE tmdbId IS NOT NULL AND tmdbId <> '' GROUP BY tmdbId) WHERE k >= 2
UNION ALL SELECT 'movie_without_link', count(*) FROM movies
  WHERE _id NOT IN (SELECT movieId FROM movies_id WHERE movieId IS NOT NULL)
"""


def catalog_rating_summary(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each enriched-catalog row with its community rating count and mean.

    `ratings` holds (movie_id, rating). Ratings are aggregated per movie before
    the join, so a heavily rated movie never concentrates rows in one task.
    """
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    joined = catalog.join(per_movie, catalog["_id"] == per_movie["movie_id"], "left")
    return joined.select(
        "_id",
        "tmdbId",
        "title",
        F.coalesce(F.col("n_ratings"), F.lit(0)).alias("n_ratings"),
        F.round("mean_rating", 6).alias("mean_rating"),
        F.col("description.vote_count").alias("vote_count"),
        F.col("description.vote_average").alias("vote_average"),
    )


CATALOG_RATING_SUMMARY_SQL = f"""
WITH r AS (
  SELECT m.movieId AS movie_id, count(*) AS n, avg(m.rating) AS mean
  FROM (SELECT unnest(movies) AS m FROM users)
  WHERE m.movieId IS NOT NULL AND m.rating IS NOT NULL GROUP BY 1),
c AS ({BUILD_CATALOG_SQL})
SELECT c._id, c.tmdbId, c.title, coalesce(r.n, 0) AS n_ratings, round(r.mean, 6) AS mean_rating,
       c.description.vote_count AS vote_count, c.description.vote_average AS vote_average
FROM c LEFT JOIN r ON r.movie_id = c._id
"""

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("tmdbId", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)

# A fetch function takes (external id, attempt number from 1, the request row as a
# dict) and returns (status or None on time-out, body or None).
Fetcher = Callable[[str, int, dict[str, Any]], tuple[int | None, str | None]]

RETRYABLE = {None, 429, 500, 502, 503, 504}


def http_fetcher(
    url_template: str, connect_timeout: float = 5.0, read_timeout: float = 5.0
) -> Fetcher:
    """A fetch function doing one GET per call with the given timeouts.

    `url_template` holds '{id}' for the external id; credentials belong in the
    template's query string and never enter a result column. file:// URLs
    read mirrored responses from shared storage (a missing file is a 404).
    """

    def fetch(tmdb_id: str, attempt: int, row: dict[str, Any]) -> tuple[int | None, str | None]:
        import urllib.error
        import urllib.parse
        import urllib.request

        url = url_template.format(id=urllib.parse.quote(tmdb_id.strip(), safe=""))
        try:
            with urllib.request.urlopen(url, timeout=max(connect_timeout, read_timeout)) as resp:
                # Responses read from files (file:// mirrors) carry no status code.
                status = getattr(resp, "status", None) or 200
                return status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, None
        except urllib.error.URLError as e:
            return (404 if isinstance(e.reason, FileNotFoundError) else None), None
        except (TimeoutError, OSError):
            return None, None

    return fetch


def fetch_payloads(
    requests: DataFrame,
    fetch: Fetcher,
    max_attempts: int = 3,
    backoff_seconds: float = 0.0,
    partitions: int | None = None,
) -> DataFrame:
    """Request one document per distinct tmdbId of `requests`, with bounded retries.

    Ids are de-duplicated first, then spread over `partitions` tasks, which
    bounds concurrent requests. Each task calls `fetch` per id and retries a
    time-out, 429 or 5xx up to `max_attempts`; a failure becomes a row with an
    error instead of failing the job. The result should be written once (to the
    response log) before anything reads it, because a retried task repeats its
    requests.
    """
    extra = [c for c in requests.columns if c != "tmdbId"]
    ids = requests.groupBy("tmdbId").agg(*[F.first(c).alias(c) for c in extra]) if extra else (
        requests.select("tmdbId").distinct()
    )
    if partitions:
        ids = ids.repartition(partitions, "tmdbId")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                tmdb_id = row["tmdbId"]
                status, body, error, attempt = None, None, None, 0
                while attempt < max_attempts:
                    attempt += 1
                    try:
                        status, body = fetch(tmdb_id, attempt, row)
                        error = None
                    except Exception as e:  # a fetcher bug must not fail the whole job
                        status, body, error = None, None, type(e).__name__
                    if status not in RETRYABLE:
                        break
                    if backoff_seconds:
                        time.sleep(backoff_seconds * attempt)
                if status is None and error is None:
                    error = "timeout"
                elif status is not None and status != 200:
                    error = f"http_{status}"
                out.append(
                    {
                        "tmdbId": tmdb_id,
                        "fetched_at": pd.Timestamp.now(tz="UTC"),
                        "status": status,
                        "body": body,
                        "attempts": attempt,
                        "error": error,
                    }
                )
            frame = pd.DataFrame(out, columns=FETCH_SCHEMA.fieldNames())
            frame["status"] = frame["status"].astype("Int32")
            frame["attempts"] = frame["attempts"].astype("Int32")
            yield frame

    return ids.mapInPandas(run, FETCH_SCHEMA)


def fetch_retry_report(log: DataFrame) -> DataFrame:
    """Per fetch run: ids asked for, requests, retries and how the ids' latest requests ended.

    Rows that repeat a request_id are one request. A null status is a timeout.
    """
    per_id = log.groupBy("run_id", "tmdbId").agg(
        F.count_distinct("request_id").alias("attempts"),
        F.max_by("status", F.struct("requested_at", "request_id")).alias("final"),
    )
    final = F.col("final")
    return per_id.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.sum("attempts").alias("n_attempts"),
        (F.sum("attempts") - F.count(F.lit(1))).alias("n_retries"),
        F.count_if(final == 200).alias("n_ok"),
        F.count_if(final == 404).alias("n_not_found"),
        F.count_if(final.isNull()).alias("n_timed_out"),
        F.count_if(~final.isin(200, 404)).alias("n_failed"),
    )


FETCH_RETRY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT run_id, request_id, tmdbId, requested_at, status FROM fetch_log),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, tmdbId ORDER BY requested_at DESC, request_id DESC) AS n FROM r)
SELECT run_id, count(DISTINCT tmdbId) AS n_ids, count(*) AS n_attempts, count(*) - count(DISTINCT tmdbId) AS n_retries,
       count(*) FILTER (n = 1 AND status = 200) AS n_ok, count(*) FILTER (n = 1 AND status = 404) AS n_not_found,
       count(*) FILTER (n = 1 AND status IS NULL) AS n_timed_out,
       count(*) FILTER (n = 1 AND status NOT IN (200, 404)) AS n_failed
FROM ranked GROUP BY run_id
"""


def fetch_requests(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct linked external ids to request."""
    return link_movies(movies, links).select("tmdbId").distinct()


def refresh_catalog(stored: DataFrame, new_payloads: DataFrame) -> DataFrame:
    """Merge newly arrived responses into a stored enriched catalog.

    A row is replaced when its tmdbId has a status-200 response among
    `new_payloads` (all later than what built `stored`): its description and
    error are recomputed from the latest such response. Other rows are kept as
    stored; repeated link rows stay repeated. Applying the same responses again
    gives the same table. Write the result to a new location.
    """
    changed = decoded_latest(new_payloads).select("tmdbId", F.struct("description", "error").alias("new"))

    def current(column: str) -> F.Column:
        return F.when(F.col("new").isNotNull(), F.col("new")[column]).otherwise(F.col(column)).alias(column)

    merged = stored.join(changed, "tmdbId", "left")
    return merged.select(*(current(c) if c in ("description", "error") else c for c in stored.columns))


def description_history(payloads: DataFrame) -> DataFrame:
    """Every version of each id's description: (tmdbId, version, valid_from, valid_to, description).

    A successful response starts a version if any description field differs from
    the response before it; other keys of the body don't matter. A version holds
    until the next one, the last one has no end.
    """
    by_time = Window.partitionBy("tmdbId").orderBy("fetched_at")
    described = parse_payloads(payloads).where("error IS NULL").dropDuplicates(["tmdbId", "fetched_at"])
    before = described.select(
        "tmdbId", F.col("fetched_at").alias("valid_from"), "description",
        F.row_number().over(by_time).alias("n"), F.lag("description").over(by_time).alias("before"),
    )
    versions = Window.partitionBy("tmdbId").orderBy("valid_from")
    return before.where((F.col("n") == 1) | ~F.col("description").eqNullSafe(F.col("before"))).select(
        "tmdbId", F.row_number().over(versions).alias("version"), "valid_from",
        F.lead("valid_from").over(versions).alias("valid_to"), "description",
    )


DESCRIPTION_HISTORY_SQL = f"""
WITH p AS (SELECT DISTINCT tmdbId, fetched_at, description FROM ({PARSE_PAYLOADS_SQL}) WHERE error IS NULL),
b AS (
  SELECT *, row_number() OVER t AS n, lag(description) OVER t AS before
  FROM p WINDOW t AS (PARTITION BY tmdbId ORDER BY fetched_at))
SELECT tmdbId, CAST(row_number() OVER v AS INTEGER) AS version, fetched_at AS valid_from,
       lead(fetched_at) OVER v AS valid_to, description
FROM b WHERE n = 1 OR description IS DISTINCT FROM before WINDOW v AS (PARTITION BY tmdbId ORDER BY fetched_at)
"""
