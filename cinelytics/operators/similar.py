"""The catalog movies whose texts are most alike, for movies that nobody has rated yet.

Entries are cut into blocks; each pair of blocks is one task, which keeps the
best few movies per entry, so no pair of movies becomes a row of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators.text_features import ENTRY, TFIDF_SQL, numbered, term_weights

ENTRIES_PER_BLOCK = 4096


def unit_vectors(entries: DataFrame) -> DataFrame:
    """(_id, tmdbId, terms, weights): each entry's term weights scaled to length 1, terms as numbers.

    Entries whose weights are all 0 are like nothing else and have no row.
    """
    weights = term_weights(entries).where("weight > 0")
    vocabulary = numbered(weights.select("term").distinct(), "term")
    vectors = weights.join(vocabulary, "term").groupBy(*ENTRY).agg(
        F.collect_list(F.struct("index", "weight")).alias("pairs"), F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    return vectors.select(
        *ENTRY, F.col("pairs.index").alias("terms"),
        F.transform("pairs.weight", lambda w: w / F.col("length")).alias("weights"),
    )


def _best_in_block(k: int):
    """Compare the entries of one block with the movies of another; keep k movies per entry."""

    def run(entries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(entries) and len(others):
            others = others.sort_values("similar_id")
            ids, first = np.unique(others["similar_id"].to_numpy(), return_index=True)
            terms = np.concatenate(others["terms"].to_list())
            by_term = np.argsort(terms, kind="stable")
            terms = terms[by_term]
            holder = np.repeat(np.arange(len(others)), others["terms"].map(len))[by_term]
            weights = np.concatenate(others["weights"].to_list())[by_term]
            for own, own_terms, own_weights in zip(entries["_id"], entries["terms"], entries["weights"]):
                start = np.searchsorted(terms, own_terms)
                n = np.searchsorted(terms, own_terms, side="right") - start
                at = np.arange(n.sum()) + np.repeat(start - (np.cumsum(n) - n), n)
                cosines = np.bincount(holder[at], np.repeat(own_weights, n) * weights[at], len(others))
                # A movie with several entries counts by its most similar one.
                score = np.round(np.maximum.reduceat(cosines, first), 6)
                score[ids == own] = 0
                top = np.argsort(-score, kind="stable")[:k]
                top = top[score[top] > 0]
                found.append(pd.DataFrame({"_id": own, "similar_id": ids[top], "similarity": score[top]}))
        return pd.concat(found) if found else pd.DataFrame({"_id": [], "similar_id": [], "similarity": []})

    return run


def similar_movies(entries: DataFrame, k: int = 10, blocks: int | None = None) -> DataFrame:
    """(_id, rank, similar_id, similarity): per movie the k others with the greatest cosine of their text weights.

    Ties go to the smaller id. Only similarities above 0 are listed.
    """
    if blocks is None:
        cores = entries.sparkSession.sparkContext.defaultParallelism
        blocks = max(math.ceil(entries.count() / ENTRIES_PER_BLOCK), math.ceil(math.sqrt(cores)))
    vectors = unit_vectors(entries)
    # All entries of a movie share a block, so that a block's best movies are final for it.
    block = F.pmod(F.xxhash64("_id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = vectors.withColumn("own", block).withColumn("other", every)
    right = vectors.withColumn("other", block).withColumn("own", every).toDF(
        "similar_id", "similar_tmdbId", "terms", "weights", "other", "own"
    )
    pairs = (
        left.groupBy("own", "other")
        .cogroup(right.groupBy("own", "other"))
        .applyInPandas(_best_in_block(k), "_id bigint, similar_id bigint, similarity double")
    )
    order = Window.partitionBy("_id").orderBy(F.desc("similarity"), "similar_id")
    return (
        pairs.groupBy("_id", "similar_id").agg(F.max("similarity").alias("similarity"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("_id", "rank", "similar_id", "similarity")
    )


SIMILAR_MOVIES_SQL = f"""
WITH t AS (SELECT _id, tmdbId, unnest(terms) AS term, unnest(weights) AS weight FROM ({TFIDF_SQL})),
l AS (SELECT _id, tmdbId, sqrt(sum(weight * weight)) AS length FROM t GROUP BY ALL),
u AS (SELECT _id, tmdbId, term, weight / length AS weight FROM t JOIN l USING (_id, tmdbId) WHERE length > 0),
p AS (
  SELECT a._id, b._id AS similar_id, round(sum(a.weight * b.weight), 6) AS similarity
  FROM u a JOIN u b ON a.term = b.term AND a._id <> b._id
  GROUP BY a._id, a.tmdbId, b._id, b.tmdbId),
m AS (SELECT _id, similar_id, max(similarity) AS similarity FROM p GROUP BY ALL)
SELECT _id, CAST(row_number() OVER (PARTITION BY _id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank,
       similar_id, similarity
FROM m WHERE similarity > 0 QUALIFY rank <= 10
"""
