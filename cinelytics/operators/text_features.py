"""Feature vectors of catalog entries: TF-IDF, assembled features and learned word vectors.

An entry is a movie with one external id: `_id`, `tmdbId`, `title`, `genres`
and the decoded `description`. Each (_id, tmdbId) must occur once.
"""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators.catalog import BUILD_CATALOG_SQL
from cinelytics.operators.cluster import GENRE_MULTI_HOT_SQL, genre_multi_hot

ENTRY = ["_id", "tmdbId"]
NUMBERS = ["year", "vote_count", "vote_average"]


def text_terms() -> Column:
    """Runs of letters, marks and digits in an entry's title, overview and tagline, in lower case."""
    text = F.concat_ws(" ", "title", "description.overview", "description.tag_line")
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{N}]+)"), 1)


def term_weights(entries: DataFrame) -> DataFrame:
    """(_id, tmdbId, term, weight), one row per distinct term of an entry.

    weight = occurrences * ln((entries + 1) / (entries with the term + 1)). An
    entry without terms has one row, with nulls.
    """
    counted = (
        entries.select(*ENTRY, F.explode_outer(text_terms()).alias("term"))
        .groupBy(*ENTRY, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    spread = counted.where("term IS NOT NULL").groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    total = entries.agg(F.count(F.lit(1))).scalar()
    weight = F.col("tf") * F.log((total + 1) / (F.col("df") + 1))
    return counted.join(spread, "term", "left").select(*ENTRY, "term", weight.alias("weight"))


def tfidf(entries: DataFrame) -> DataFrame:
    """Per entry: its distinct terms in code point order and their weights."""
    pair = F.when(F.col("term").isNotNull(), F.struct("term", "weight"))
    vectors = term_weights(entries).groupBy(*ENTRY).agg(F.array_sort(F.collect_list(pair)).alias("pairs"))
    return vectors.select(*ENTRY, F.col("pairs.term").alias("terms"), F.col("pairs.weight").alias("weights"))


TFIDF_SQL = rf"""
WITH e AS (
  SELECT DISTINCT ON (_id, tmdbId) _id, tmdbId, regexp_extract_all(
    lower(concat_ws(' ', title, description.overview, description.tag_line)), '[\p{{L}}\p{{M}}\p{{N}}]+') AS words
  FROM ({BUILD_CATALOG_SQL})),
t AS (SELECT _id, tmdbId, term, count(*) AS tf FROM (SELECT _id, tmdbId, unnest(words) AS term FROM e) GROUP BY ALL),
d AS (SELECT term, count(*) AS df FROM t GROUP BY term),
w AS (
  SELECT _id, tmdbId, list(term ORDER BY term) AS terms,
         list(tf * ln(((SELECT count(*) FROM e) + 1) / (df + 1)) ORDER BY term) AS weights
  FROM t JOIN d USING (term) GROUP BY _id, tmdbId)
SELECT e._id, e.tmdbId, coalesce(w.terms, []) AS terms, coalesce(w.weights, []) AS weights
FROM e LEFT JOIN w ON e._id = w._id AND e.tmdbId = w.tmdbId
"""


def numbered(values: DataFrame, column: str) -> DataFrame:
    """`values` (distinct, one column) with `index`: its place in ascending order, from 0.

    Sorted in ranges; only the ranges' sizes meet in one task.
    """
    # Saved once, because a second run of the sort may cut the ranges elsewhere.
    placed = values.orderBy(column).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.select(column, F.shiftright("_at", 33).alias("_range"), F.col("_at").bitwiseAND((1 << 33) - 1).alias("_at"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    ranges = ranges.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return placed.join(ranges, "_range").select(column, (F.col("_before") + F.col("_at")).cast("int").alias("index"))


def release_year() -> Column:
    """The year of a release date that is a valid YYYY-MM-DD date, else null."""
    date = F.col("description.release_date")
    return F.when(date.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.year(date.try_cast("date")))


def assembled_features(entries: DataFrame, movies: DataFrame) -> DataFrame:
    """One sparse vector per entry: (_id, tmdbId, size, indices, values).

    Elements, in order: 0/1 per genre of all `movies`; release year, vote count
    and vote average, each standardised over the entries that have it (0 where
    missing or all equal); per term of all entries its weight, with the
    entry's term part scaled to length 1.
    """
    weights = term_weights(entries)
    vocabulary = numbered(weights.select("term").where("term IS NOT NULL").distinct(), "term")
    pair = F.when(F.col("index").isNotNull(), F.struct("index", "weight"))
    texts = weights.join(vocabulary, "term", "left").groupBy(*ENTRY).agg(
        F.array_sort(F.collect_list(pair)).alias("terms"), F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    genres = genre_multi_hot(movies).select("_id", F.col("features").alias("genres"))
    numbers = entries.select(
        *ENTRY, release_year().cast("double").alias("year"),
        *(F.col(f"description.{n}").cast("double").alias(n) for n in NUMBERS[1:]),
    )
    spread = numbers.agg(F.struct(*(
        F.struct(F.avg(n).alias("mean"), F.stddev_samp(n).alias("deviation"), (F.min(n) < F.max(n)).alias("varies")).alias(n)
        for n in NUMBERS
    ))).scalar()
    rows = numbers.withColumn("spread", spread).join(genres, "_id").join(texts, ENTRY)

    def standard(n: str) -> Column:
        s = F.col("spread")[n]
        return F.coalesce(F.when(s["varies"], (F.col(n) - s["mean"]) / s["deviation"]), F.lit(0.0))

    first = F.size("genres")
    has_genre = F.filter(F.transform("genres", lambda x, i: F.when(x == 1, i)), lambda i: i.isNotNull())
    scaled = F.transform("terms", lambda t: F.when(F.col("length") > 0, t["weight"] / F.col("length")).otherwise(0.0))
    values = F.concat(F.transform(has_genre, lambda i: F.lit(1.0)), F.array(*map(standard, NUMBERS)), scaled)
    n_terms = vocabulary.agg(F.count(F.lit(1))).scalar()
    return rows.select(
        *ENTRY, (first + len(NUMBERS) + n_terms).cast("int").alias("size"),
        F.concat(
            has_genre, F.array(*(first + i for i in range(len(NUMBERS)))),
            F.transform("terms", lambda t: t["index"] + first + len(NUMBERS)),
        ).alias("indices"),
        F.transform(values, lambda v: F.round(v, 6)).alias("values"),
    )


ASSEMBLED_FEATURES_SQL = rf"""
WITH w AS ({TFIDF_SQL}),
g AS (SELECT _id, features FROM ({GENRE_MULTI_HOT_SQL})),
s AS (SELECT coalesce(max(len(features)), 0) AS first FROM g),
v AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS i FROM (SELECT DISTINCT unnest(terms) AS term FROM w)),
n AS (
  SELECT DISTINCT ON (_id, tmdbId) _id, tmdbId,
         CASE WHEN regexp_full_match(description.release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN year(TRY_CAST(description.release_date AS DATE)) END::DOUBLE AS y,
         description.vote_count::DOUBLE AS c, description.vote_average::DOUBLE AS a
  FROM ({BUILD_CATALOG_SQL})),
z AS (
  SELECT _id, tmdbId,
         CASE WHEN min(y) OVER () < max(y) OVER () THEN (y - avg(y) OVER ()) / stddev_samp(y) OVER () END AS y,
         CASE WHEN min(c) OVER () < max(c) OVER () THEN (c - avg(c) OVER ()) / stddev_samp(c) OVER () END AS c,
         CASE WHEN min(a) OVER () < max(a) OVER () THEN (a - avg(a) OVER ()) / stddev_samp(a) OVER () END AS a
  FROM n),
t AS (
  SELECT _id, tmdbId, unnest(terms) AS term, unnest(weights) AS weight,
         sqrt(list_sum(list_transform(weights, lambda x: x * x))) AS length
  FROM w),
x AS (
  SELECT _id, tmdbId, i, 1.0::DOUBLE AS value
  FROM (SELECT _id, unnest(range(len(features))) AS i, unnest(features) AS f FROM g) JOIN z USING (_id) WHERE f = 1
  UNION ALL SELECT _id, tmdbId, first, coalesce(y, 0) FROM z, s
  UNION ALL SELECT _id, tmdbId, first + 1, coalesce(c, 0) FROM z, s
  UNION ALL SELECT _id, tmdbId, first + 2, coalesce(a, 0) FROM z, s
  UNION ALL SELECT _id, tmdbId, first + 3 + i, CASE WHEN length > 0 THEN weight / length ELSE 0 END
            FROM t JOIN v USING (term), s)
SELECT _id, tmdbId, CAST((SELECT first FROM s) + 3 + (SELECT count(*) FROM v) AS INTEGER) AS size,
       list(i::INTEGER ORDER BY i) AS indices, list(round(value, 6) ORDER BY i) AS "values"
FROM x GROUP BY _id, tmdbId
"""


def word_vectors(
    entries: DataFrame, size: int = 100, min_count: int = 5, seed: int = 1, partitions: int = 8
) -> DataFrame:
    """(_id, tmdbId, n_terms, vector): the mean of the vectors learned for an entry's terms.

    Terms seen fewer than `min_count` times have no vector; `n_terms` counts
    the occurrences that have one. Without any, the vector is all zeros.
    Learning runs in `partitions` tasks, with as many passes to bring them together.
    """
    words = entries.select(*ENTRY, text_terms().alias("words"))
    occurrences = words.select(*ENTRY, F.explode("words").alias("word"))
    zeros = F.array_repeat(F.lit(0.0), size)
    if occurrences.groupBy("word").count().where(F.col("count") >= min_count).isEmpty():
        return entries.select(*ENTRY, F.lit(0).cast("long").alias("n_terms"), zeros.alias("vector"))
    learner = Word2Vec(
        vectorSize=size, minCount=min_count, seed=seed, numPartitions=partitions, maxIter=partitions,
        inputCol="words", outputCol="vector",
    )
    learned = learner.fit(words).getVectors()
    means = occurrences.join(learned, "word").groupBy(*ENTRY).agg(
        F.count(F.lit(1)).alias("n_terms"), vector_to_array(Summarizer.mean(F.col("vector"))).alias("vector")
    )
    return entries.select(*ENTRY).join(means, ENTRY, "left").select(
        *ENTRY, F.coalesce("n_terms", F.lit(0)).alias("n_terms"), F.coalesce("vector", zeros).alias("vector")
    )
