"""Statistics over embedded ratings and the rating log.

Patterns used throughout, chosen for skewed data (one movie holds about a
tenth of the log; a few users hold several percent each):

* Log rows repeating an event_id are copies, so de-duplication is a `distinct`
  over only the needed columns: its shuffle is keyed by the event and spreads
  evenly, and it carries no unused column.
* After de-duplication every aggregate is additive (count, sum, min, max), so
  map-side partial aggregation collapses a hot key to one row per task before
  the shuffle.
* A distinct-user count is two additive levels, (key, user) then key, never a
  `count(DISTINCT)` that would ship a hot key's raw rows to one task.
* Ratings are aggregated per movie before joining the catalog, so the join
  sees one row per movie on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.columns import split_genres, utc_date
from cinelytics.operators.reshape import titles_for_few


def distinct_events(events: DataFrame, columns: list[str]) -> DataFrame:
    """The log's distinct events, projected to `columns` (which must include event_id)."""
    return events.select(*columns).distinct()


def rating_elements(users: DataFrame) -> DataFrame:
    """Every element of users.movies with its user: (user_id, movie_id, rating, rated_at)."""
    return users.select(F.col("_id").alias("user_id"), F.inline("movies")).select(
        "user_id",
        F.col("movieId").alias("movie_id"),
        "rating",
        F.col("ratedAt").alias("rated_at"),
    )


def rating_histogram(users: DataFrame) -> DataFrame:
    """Elements per rating value (null its own group) and their share of all elements."""
    counts = rating_elements(users).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("rating", "n", F.round(F.col("n") / total, 6).alias("share"))


RATING_HISTOGRAM_SQL = """
SELECT rating, n, round(n / sum(n) OVER (), 6) AS share FROM (
  SELECT m.rating AS rating, count(*) AS n FROM (SELECT unnest(movies) AS m FROM users) GROUP BY 1)
"""


def rating_activity_monthly(users: DataFrame, events: DataFrame) -> DataFrame:
    """Ratings and distinct active users per UTC calendar month, snapshot and log together."""
    snapshot = rating_elements(users).where(F.col("rated_at").isNotNull()).select(
        F.col("rated_at").alias("t"), "user_id"
    )
    log = distinct_events(events, ["event_id", "userId", "ts"]).select(
        F.col("ts").alias("t"), F.col("userId").alias("user_id")
    )
    per_user = (
        snapshot.unionByName(log)
        .select(F.trunc(utc_date("t"), "month").alias("month"), "user_id")
        .groupBy("month", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_user.groupBy("month").agg(
        F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users")
    )


RATING_ACTIVITY_MONTHLY_SQL = """
WITH r AS (
  SELECT m.ratedAt AS t, _id AS user_id FROM (SELECT _id, unnest(movies) AS m FROM users)
  WHERE m.ratedAt IS NOT NULL
  UNION ALL
  SELECT ts, userId FROM (SELECT DISTINCT event_id, userId, ts FROM rating_events))
SELECT CAST(date_trunc('month', t AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM r GROUP BY 1
"""


def user_retention(users: DataFrame, events: DataFrame) -> DataFrame:
    """Per month in which users began and number of months after it, the share of them who rated then.

    Ratings are those of `rating_activity_monthly`. Months without active users give no row.
    """
    snapshot = rating_elements(users).where(F.col("rated_at").isNotNull()).select("user_id", F.col("rated_at").alias("t"))
    log = events.select(F.col("userId").alias("user_id"), F.col("ts").alias("t"))
    day = utc_date("t")
    # Months since year 0; distinct pairs, so copies of an event change nothing.
    active = snapshot.unionByName(log).select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).distinct()
    began = active.groupBy("user_id").agg(F.min("month").alias("began"), F.collect_set("month").alias("months"))
    counts = began.select("began", F.explode("months").alias("month")).groupBy("began", "month").agg(F.count(F.lit(1)).alias("n_active"))
    sizes = counts.where("month = began").select("began", F.col("n_active").alias("n_users"))
    year, month = F.floor(F.col("began") / 12).cast("int"), (F.col("began") % 12 + 1).cast("int")
    return counts.join(sizes, "began").select(
        F.make_date(year, month, F.lit(1)).alias("cohort"), (F.col("month") - F.col("began")).alias("months_after"),
        "n_users", "n_active", (F.col("n_active") / F.col("n_users")).alias("share"),
    )


USER_RETENTION_SQL = """
WITH r AS (
  SELECT m.ratedAt AS t, _id AS u FROM (SELECT _id, unnest(movies) AS m FROM users) WHERE m.ratedAt IS NOT NULL
  UNION ALL SELECT ts, userId FROM rating_events),
a AS (SELECT DISTINCT u, CAST(date_trunc('month', t AT TIME ZONE 'UTC') AS DATE) AS month FROM r),
c AS (SELECT u, min(month) AS cohort FROM a GROUP BY u),
n AS (SELECT cohort, count(*) AS n_users FROM c GROUP BY cohort),
m AS (SELECT cohort, month, count(*) AS n_active FROM a JOIN c USING (u) GROUP BY cohort, month)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, n_users, n_active,
       n_active / n_users AS share
FROM m JOIN n USING (cohort)
"""


def _valid_sorted_by_movie(users: DataFrame) -> F.Column:
    """A user's elements with non-null movie and rating, sorted by movie id.

    Elements are structs led by movieId, so their natural order is by movie.
    """
    valid = F.filter(
        F.coalesce(F.col("movies"), F.array()),
        lambda e: e["movieId"].isNotNull() & e["rating"].isNotNull(),
    )
    return F.sort_array(valid)


def per_movie_ratings(users: DataFrame) -> DataFrame:
    """Per rated movie: n_ratings, rating_sum and n_users (distinct raters).

    User ids are unique, so a user's distinct movies are found inside the
    document: its valid elements are sorted by movie and each element that
    starts a new movie is flagged. One shuffle by movie with map-side combine
    then yields all three sums, with no (movie, user) shuffle level.
    """
    staged = users.select(_valid_sorted_by_movie(users).alias("s"))
    flagged = staged.select(
        F.explode(
            F.transform(
                "s",
                lambda e, i: F.struct(
                    e["movieId"].alias("movie_id"),
                    e["rating"].alias("rating"),
                    ((i == 0) | (F.element_at(F.col("s"), i)["movieId"] != e["movieId"])).alias("first"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    return flagged.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
        F.count_if("first").alias("n_users"),
    )


def movie_rating_stats(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie with ratings: count, distinct users, mean, and its title and genres."""
    stats = per_movie_ratings(users)
    catalog = movies.select(F.col("_id").alias("movie_id"), "title", "genres")
    return stats.join(catalog, "movie_id", "left").select(
        "movie_id",
        "title",
        "genres",
        "n_ratings",
        "n_users",
        F.round(F.col("rating_sum") / F.col("n_ratings"), 6).alias("mean_rating"),
    )


MOVIE_RATING_STATS_SQL = """
WITH r AS (
  SELECT _id AS user_id, m.movieId AS movie_id, m.rating AS rating
  FROM (SELECT _id, unnest(movies) AS m FROM users)
  WHERE m.movieId IS NOT NULL AND m.rating IS NOT NULL)
SELECT r.movie_id, mv.title, mv.genres, count(*) AS n_ratings,
       count(DISTINCT r.user_id) AS n_users, round(avg(r.rating), 6) AS mean_rating
FROM r LEFT JOIN movies mv ON mv._id = r.movie_id
GROUP BY r.movie_id, mv.title, mv.genres
"""


def user_rating_stats(users: DataFrame) -> DataFrame:
    """Per user, computed inside each document's array (no shuffle)."""
    m = F.coalesce(F.col("movies"), F.array())
    rated = F.filter(m, lambda e: e["rating"].isNotNull())
    n_rated = F.size(rated)
    total = F.aggregate(rated, F.lit(0).cast("bigint"), lambda acc, e: acc + e["rating"])
    movie_ids = F.filter(F.transform(m, lambda e: e["movieId"]), lambda x: x.isNotNull())
    times = F.filter(F.transform(m, lambda e: e["ratedAt"]), lambda x: x.isNotNull())
    return users.select(
        F.col("_id").alias("user_id"),
        F.size(m).alias("n_elements"),
        n_rated.alias("n_rated"),
        F.size(F.array_distinct(movie_ids)).alias("n_movies"),
        F.when(n_rated > 0, F.round(total / n_rated, 6)).alias("mean_rating"),
        F.array_min(times).alias("first_rated_at"),
        F.array_max(times).alias("last_rated_at"),
    )


USER_RATING_STATS_SQL = """
WITH e AS (SELECT _id, unnest(movies) AS m FROM users)
SELECT u._id AS user_id, CAST(coalesce(len(u.movies), 0) AS INTEGER) AS n_elements,
       CAST(coalesce(s.n_rated, 0) AS INTEGER) AS n_rated,
       CAST(coalesce(s.n_movies, 0) AS INTEGER) AS n_movies,
       round(s.mean_rating, 6) AS mean_rating, s.first_rated_at, s.last_rated_at
FROM users u LEFT JOIN (
  SELECT _id, count(m.rating) AS n_rated, count(DISTINCT m.movieId) AS n_movies,
         avg(m.rating) AS mean_rating, min(m.ratedAt) AS first_rated_at, max(m.ratedAt) AS last_rated_at
  FROM e GROUP BY _id) s ON s._id = u._id
"""


def _movie_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre) for each distinct '|' piece of a movie's genres, as stored."""
    return movies.select(
        F.col("_id").alias("movie_id"),
        "title",
        F.explode(F.array_distinct(split_genres("genres"))).alias("genre"),
    )


def genre_rating_stats(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: ratings its movies received, distinct rated movies, mean rating."""
    stats = per_movie_ratings(users)
    return (
        stats.join(_movie_genres(movies), "movie_id", "inner")
        .groupBy("genre")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.count(F.lit(1)).alias("n_movies"),
            F.round(F.sum("rating_sum") / F.sum("n_ratings"), 6).alias("mean_rating"),
        )
    )


GENRE_RATING_STATS_SQL = """
WITH r AS (
  SELECT m.movieId AS movie_id, m.rating AS rating
  FROM (SELECT unnest(movies) AS m FROM users)
  WHERE m.movieId IS NOT NULL AND m.rating IS NOT NULL),
g AS (SELECT DISTINCT _id, genre FROM (
  SELECT _id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL))
SELECT g.genre, count(*) AS n_ratings, count(DISTINCT r.movie_id) AS n_movies,
       round(avg(r.rating), 6) AS mean_rating
FROM r JOIN g ON g._id = r.movie_id GROUP BY g.genre
"""


def top_movies_per_genre(users: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k most-rated movies of each genre (ties by movie id).

    The rank filter becomes a WindowGroupLimit, so each task forwards only its
    local top k per genre before the shuffle on genre.
    """
    counts = per_movie_ratings(users).select("movie_id", "n_ratings")
    w = Window.partitionBy("genre").orderBy(F.desc("n_ratings"), F.asc("movie_id"))
    return (
        counts.join(_movie_genres(movies), "movie_id", "inner")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("genre", "rank", "movie_id", "title", "n_ratings")
    )


TOP_MOVIES_PER_GENRE_SQL = """
WITH r AS (
  SELECT m.movieId AS movie_id, count(*) AS n_ratings
  FROM (SELECT unnest(movies) AS m FROM users)
  WHERE m.movieId IS NOT NULL AND m.rating IS NOT NULL GROUP BY 1),
g AS (SELECT DISTINCT _id, title, genre FROM (
  SELECT _id, title, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL))
SELECT genre, CAST(rk AS INTEGER) AS rank, movie_id, title, n_ratings FROM (
  SELECT g.genre, r.movie_id, g.title, r.n_ratings,
         row_number() OVER (PARTITION BY g.genre ORDER BY r.n_ratings DESC, r.movie_id) AS rk
  FROM r JOIN g ON g._id = r.movie_id)
WHERE rk <= 10
"""


def ratings_by_demographic(users: DataFrame) -> DataFrame:
    """Mean rating and volume per (gender, age), summed from per-user partials.

    Each user has one gender and age, so per-user sums computed inside the
    document make the distinct-user count a plain count.
    """
    valid = F.filter(
        F.coalesce(F.col("movies"), F.array()),
        lambda e: e["movieId"].isNotNull() & e["rating"].isNotNull(),
    )
    per_user = users.select(
        "gender",
        "age",
        F.size(valid).alias("n"),
        F.aggregate(valid, F.lit(0).cast("bigint"), lambda acc, e: acc + e["rating"]).alias("s"),
    ).where(F.col("n") > 0)
    return per_user.groupBy("gender", "age").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("n").alias("n_ratings"),
        F.round(F.sum("s") / F.sum("n"), 6).alias("mean_rating"),
    )


RATINGS_BY_DEMOGRAPHIC_SQL = """
SELECT gender, age, count(DISTINCT _id) AS n_users, count(*) AS n_ratings,
       round(avg(m.rating), 6) AS mean_rating
FROM (SELECT _id, gender, age, unnest(movies) AS m FROM users)
WHERE m.movieId IS NOT NULL AND m.rating IS NOT NULL
GROUP BY gender, age
"""


def rating_cube(users: DataFrame) -> DataFrame:
    """Users, ratings and mean rating by gender, age and occupation, with all subtotals.

    `by` names the columns a row is grouped by; the others are null there. Case
    and outer spaces of gender and occupation don't matter, and empty is null.
    Each user's ratings are summed inside the document, so eight rows a user,
    not a rating, are added up before the shuffle.
    """
    rated = F.filter("movies", lambda e: e["movieId"].isNotNull() & e["rating"].isNotNull())
    per_user = users.select(
        F.nullif(F.upper(F.trim("gender")), F.lit("")).alias("gender"), "age",
        F.nullif(F.lower(F.trim("occupation")), F.lit("")).alias("occupation"),
        F.size(rated).alias("n"), F.aggregate(rated, F.lit(0).cast("bigint"), lambda total, e: total + e["rating"]).alias("total"),
    ).where("n > 0")
    names = ["gender", "age", "occupation"]
    by = F.concat_ws(",", *(F.when(F.grouping(name) == 0, name) for name in names))
    return per_user.cube(*names).agg(
        by.alias("by"), F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating")
    )


RATING_CUBE_SQL = """
WITH r AS (
  SELECT _id, nullif(upper(trim(gender)), '') AS gender, age, nullif(lower(trim(occupation)), '') AS occupation, m.rating AS rating
  FROM (SELECT *, unnest(movies) AS m FROM users) WHERE m.movieId IS NOT NULL AND m.rating IS NOT NULL)
SELECT gender, age, occupation,
       concat_ws(',', CASE WHEN grouping(gender) = 0 THEN 'gender' END, CASE WHEN grouping(age) = 0 THEN 'age' END,
                 CASE WHEN grouping(occupation) = 0 THEN 'occupation' END) AS by,
       count(DISTINCT _id) AS n_users, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM r GROUP BY CUBE (gender, age, occupation)
"""


def unknown_movie_ratings(users: DataFrame, events: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings (embedded or logged) naming movies absent from the catalog, per source and movie."""
    snapshot = rating_elements(users).where(F.col("movie_id").isNotNull()).select(
        F.lit("snapshot").alias("source"), "movie_id", "user_id"
    )
    log = distinct_events(events, ["event_id", "userId", "movieId"]).select(
        F.lit("log").alias("source"),
        F.col("movieId").alias("movie_id"),
        F.col("userId").alias("user_id"),
    )
    per_user = (
        snapshot.unionByName(log)
        .groupBy("source", "movie_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Down to one row per movie first: a hot movie's raters never meet in the join.
    per_movie = per_user.groupBy("source", "movie_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_users"))
    return per_movie.join(movies.select(F.col("_id").alias("movie_id")), "movie_id", "left_anti").select(
        "source", "movie_id", "n", "n_users"
    )


UNKNOWN_MOVIE_RATINGS_SQL = """
WITH r AS (
  SELECT 'snapshot' AS source, m.movieId AS movie_id, _id AS user_id
  FROM (SELECT _id, unnest(movies) AS m FROM users) WHERE m.movieId IS NOT NULL
  UNION ALL
  SELECT 'log', movieId, userId FROM (SELECT DISTINCT event_id, userId, movieId FROM rating_events))
SELECT source, movie_id, count(*) AS n, count(DISTINCT user_id) AS n_users
FROM r WHERE movie_id NOT IN (SELECT _id FROM movies)
GROUP BY source, movie_id
"""


def duplicate_user_ratings(users: DataFrame) -> DataFrame:
    """(user, movie) pairs named by two or more elements of one user's array.

    Found inside each document without a shuffle: the array is sorted by movie,
    movies equal to their predecessor are the repeated ones, and only those
    (rare) movies are expanded into rows.
    """
    by_movie = F.sort_array(
        F.filter(F.coalesce(F.col("movies"), F.array()), lambda e: e["movieId"].isNotNull())
    )
    staged = users.select(F.col("_id").alias("user_id"), "movies", by_movie.alias("s"))
    repeated = F.array_distinct(
        F.transform(
            F.filter(
                F.sequence(F.lit(1), F.greatest(F.size("s") - 1, F.lit(1))),
                lambda i: (i < F.size("s"))
                & (F.element_at(F.col("s"), i + 1)["movieId"] == F.element_at(F.col("s"), i)["movieId"]),
            ),
            lambda i: F.element_at(F.col("s"), i)["movieId"],
        )
    )
    pairs = staged.select("user_id", "movies", F.explode(repeated).alias("movie_id"))
    # Sort key: ratedAt ascending, then rating ascending, nulls last in both.
    keyed = F.transform(
        F.filter(F.col("movies"), lambda e: e["movieId"] == F.col("movie_id")),
        lambda e: F.struct(
            e["ratedAt"].isNull().alias("t_null"),
            e["ratedAt"].alias("ratedAt"),
            e["rating"].isNull().alias("r_null"),
            e["rating"].alias("rating"),
        ),
    )
    grouped = pairs.select("user_id", "movie_id", F.sort_array(keyed).alias("items"))
    latest = F.array_max(F.transform("items", lambda e: F.struct(e["ratedAt"].alias("t"), e["rating"].alias("r"))))
    return grouped.select(
        "user_id",
        "movie_id",
        F.size("items").alias("n_elements"),
        F.transform("items", lambda e: e["rating"]).alias("ratings"),
        latest["r"].alias("latest_rating"),
    )


DUPLICATE_USER_RATINGS_SQL = """
SELECT _id AS user_id, m.movieId AS movie_id, CAST(count(*) AS INTEGER) AS n_elements,
       list(m.rating ORDER BY m.ratedAt ASC NULLS LAST, m.rating ASC NULLS LAST) AS ratings,
       arg_max_null(m.rating, m.ratedAt) AS latest_rating
FROM (SELECT _id, unnest(movies) AS m FROM users)
WHERE m.movieId IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def new_user_activity(users: DataFrame, events: DataFrame) -> DataFrame:
    """Log activity of user ids absent from the user collection."""
    per_pair = (
        distinct_events(events, ["event_id", "userId", "movieId", "ts"])
        .groupBy("userId", "movieId")
        .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    )
    known = users.select(F.col("_id").alias("userId"))
    return (
        per_pair.join(known, "userId", "left_anti")
        .groupBy("userId")
        .agg(
            F.sum("n").alias("n_events"),
            F.count(F.lit(1)).alias("n_movies"),
            F.min("lo").alias("first_ts"),
            F.max("hi").alias("last_ts"),
        )
        .withColumnRenamed("userId", "user_id")
    )


NEW_USER_ACTIVITY_SQL = """
SELECT userId AS user_id, count(*) AS n_events, count(DISTINCT movieId) AS n_movies,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT event_id, userId, movieId, ts FROM rating_events)
WHERE userId NOT IN (SELECT _id FROM users)
GROUP BY userId
"""


def popular_movies(users: DataFrame, min_count: int = 100) -> DataFrame:
    """Movies named by more than `min_count` elements of users.movies.

    Null ratings and repeats count; null movie ids are ignored. Aggregated with
    map-side combine, so a very popular movie costs one row per task.
    """
    return (
        users.select(F.explode("movies.movieId").alias("movie_id"))
        .where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > min_count)
    )


POPULAR_MOVIES_SQL = """
SELECT m.movieId AS movie_id, count(*) AS n
FROM (SELECT unnest(movies) AS m FROM users) WHERE m.movieId IS NOT NULL
GROUP BY 1 HAVING count(*) > 100
"""


def smallest_user_id(users: DataFrame) -> int | None:
    """The smallest _id, read from the _id column alone (one number to the driver).

    Resolving it before the main query lets the user filter reach the Parquet
    scan as a literal, so row groups of other users are skipped.
    """
    return users.agg(F.min("_id")).first()[0]


def user_ranked_ratings(
    users: DataFrame,
    movies: DataFrame,
    user_id: int,
    n: int = 20,
    ascending: bool = True,
) -> DataFrame:
    """A user's n lowest (or highest) rated movies with titles and genres.

    The user's array is sorted and cut inside its own row: ratings by direction
    with nulls last, then movieId, then ratedAt. No shuffle is needed until the
    n chosen ids pick up their titles.
    """
    sign = 1 if ascending else -1
    keyed = F.transform(
        F.col("movies"),
        lambda e: F.struct(
            e["rating"].isNull().alias("k0"),
            (e["rating"] * F.lit(sign)).alias("k1"),
            e["movieId"].isNull().alias("k2"),
            e["movieId"].alias("k3"),
            e["ratedAt"].isNull().alias("k4"),
            e["ratedAt"].alias("k5"),
            e["rating"].alias("rating"),
        ),
    )
    top = users.where(F.col("_id") == F.lit(user_id)).select(
        F.posexplode(F.slice(F.sort_array(keyed), 1, n)).alias("pos", "e")
    )
    ranked = top.select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.k3").alias("movie_id"),
        F.col("e.rating").alias("rating"),
    )
    return (
        titles_for_few(movies, ranked)
        .select("rank", "movie_id", "rating", "title", "genres")
        .orderBy("rank")
    )


def _user_ranked_sql(direction: str) -> str:
    return f"""
WITH u AS (SELECT * FROM users WHERE _id = (SELECT min(_id) FROM users)),
e AS (SELECT m.movieId AS movie_id, m.rating AS rating, m.ratedAt AS rated_at
      FROM (SELECT unnest(movies) AS m FROM u))
SELECT CAST(rk AS INTEGER) AS rank, movie_id, rating, mv.title, mv.genres FROM (
  SELECT *, row_number() OVER (ORDER BY rating {direction} NULLS LAST, movie_id ASC NULLS LAST,
                                        rated_at ASC NULLS LAST) AS rk FROM e) x
LEFT JOIN movies mv ON mv._id = x.movie_id
WHERE rk <= 20
"""


USER_PREFERENCES_SQL = _user_ranked_sql("ASC")
USER_FAVOURITES_SQL = _user_ranked_sql("DESC")


def liked_movies(users: DataFrame, liked_from: float = 4) -> DataFrame:
    """(_id, movie_id), once for each movie that a user rated `liked_from` or more."""
    good = F.filter("movies", lambda r: r["movieId"].isNotNull() & (r["rating"] >= liked_from))
    return users.select("_id", F.explode(F.array_distinct(good["movieId"])).alias("movie_id"))


PAIRED_AT_ONCE = 256  # liked movies of one user


def movies_liked_together(users: DataFrame, liked_from: float = 4, per_thousand: int = 1) -> DataFrame:
    """Ordered pairs of movies that the same users like, with confidence and lift.

    A user likes a movie rated `liked_from` or more. Pairs liked by at least
    `per_thousand` of 1000 users are kept; only movies that reach this alone
    can form one, so all others leave before pairs are built. A long list is
    cut into blocks, and pairs of blocks are dealt over all tasks.
    """
    n_users = users.agg(F.count(F.lit(1))).scalar()
    likes = liked_movies(users, liked_from)
    fans = likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("fans")).where(F.col("fans") * 1000 >= per_thousand * n_users)
    lists = likes.join(fans, "movie_id").groupBy("_id").agg(F.collect_list("movie_id").alias("liked"))
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("liked") - 1) / PAIRED_AT_ONCE).cast("int")),
        lambda i: F.slice("liked", i * PAIRED_AT_ONCE + 1, F.lit(PAIRED_AT_ONCE)),
    )
    cut = lists.select("_id", blocks.alias("blocks"))
    pairs = (
        cut.select("_id", "blocks", F.posexplode("blocks").alias("i", "own"))
        .select("_id", "i", "own", F.posexplode("blocks").alias("j", "liked"))
        .repartition("_id", "i", "j")
        .select("liked", F.explode("own").alias("movie_id"))
        .select("movie_id", F.explode("liked").alias("other_id"))
        .where("movie_id <> other_id")
        .groupBy("movie_id", "other_id")
        .agg(F.count(F.lit(1)).alias("n_both"))
        .where(F.col("n_both") * 1000 >= per_thousand * n_users)
    )
    others = fans.select(F.col("movie_id").alias("other_id"), F.col("fans").alias("other_fans"))
    return pairs.join(fans, "movie_id").join(others, "other_id").select(
        "movie_id", "other_id", "n_both", (F.col("n_both") / F.col("fans")).alias("confidence"),
        (F.col("n_both") * n_users / (F.col("fans") * F.col("other_fans"))).alias("lift"),
    )


def explain_recommendations(recommended: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """For each recommendation (user_id, rank, movie_id), the liked movie whose admirers most often like it too.

    Adds title, because_id, because_title and the pair's confidence. Ties go to the
    pair with more common admirers, then to the smaller id. Without a pair of
    `movies_liked_together` the reason is null.
    """
    likes = liked_movies(users).select(F.col("_id").alias("user_id"), F.col("movie_id").alias("because_id"))
    pairs = movies_liked_together(users).select(
        F.col("movie_id").alias("because_id"), F.col("other_id").alias("movie_id"), "n_both", "confidence"
    )
    best = F.max(F.struct("confidence", "n_both", -F.col("because_id")))
    reasons = (
        recommended.select("user_id", "rank", "movie_id").join(likes, "user_id").join(pairs, ["because_id", "movie_id"])
        .groupBy("user_id", "rank").agg(best.alias("best"))
        .select("user_id", "rank", (-F.col("best")["col3"]).alias("because_id"), "best.confidence")
    )
    titles = movies.select(F.col("_id").alias("movie_id"), "title")
    return (
        recommended.select("user_id", "rank", "movie_id").join(reasons, ["user_id", "rank"], "left").join(titles, "movie_id", "left")
        .join(titles.toDF("because_id", "because_title"), "because_id", "left")
        .select("user_id", "rank", "movie_id", "title", "because_id", "because_title", "confidence")
    )


MOVIES_LIKED_TOGETHER_SQL = """
WITH l AS (
  SELECT DISTINCT _id, m.movieId AS movie FROM (SELECT _id, unnest(movies) AS m FROM users)
  WHERE m.rating >= 4 AND m.movieId IS NOT NULL),
f AS (SELECT movie, count(*) AS fans FROM l GROUP BY movie),
p AS (
  SELECT a.movie AS movie_id, b.movie AS other_id, count(*) AS n_both
  FROM l a JOIN l b ON a._id = b._id AND a.movie <> b.movie GROUP BY ALL),
u AS (SELECT count(*) AS n FROM users)
SELECT movie_id, other_id, n_both, n_both / a.fans AS confidence, (n_both / a.fans) / (b.fans / u.n) AS lift
FROM p JOIN f a ON a.movie = movie_id JOIN f b ON b.movie = other_id, u WHERE n_both * 1000 >= u.n
"""
