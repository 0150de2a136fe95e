"""Taste factors for users whom a trained model doesn't know, without training it again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_in(ratings: DataFrame, movies_f: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """(user_id, features) for the users of `ratings` (user_id, movie_id, rating) against fixed movie factors.

    A user's factors minimise the squared error of their n ratings whose movies
    have factors, plus `reg_param` * n times the factors' squared norm, as in
    ALS training. Users without such a rating get no row. The sums of each
    user's equations are aggregated by Spark, so an active user is spread over
    tasks; Python only solves one small system per user, a batch at a time.
    """
    first = movies_f.select(F.size("features").alias("rank")).first()
    rank = first["rank"] if first else 1
    x = F.transform("features", lambda v: v.cast("double"))
    known = ratings.select("user_id", "movie_id", F.col("rating").cast("double").alias("rating")).join(
        movies_f.select("movie_id", x.alias("x")), "movie_id"
    )
    pairs = [(i, j) for i in range(rank) for j in range(i, rank)]
    sums = known.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*(F.sum(F.get("x", F.lit(i)) * F.get("x", F.lit(j))) for i, j in pairs)).alias("products"),
        F.array(*(F.sum(F.get("x", F.lit(i)) * F.col("rating")) for i in range(rank))).alias("target"),
    )
    row, column = np.array(pairs).T

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch.column("n").to_numpy()
            products, target = (
                batch.column(c).flatten().to_numpy(zero_copy_only=False).reshape(len(n), -1) for c in ("products", "target")
            )
            system = np.empty((len(n), rank, rank))
            system[:, row, column] = system[:, column, row] = products
            system[:, range(rank), range(rank)] += reg_param * n[:, None]
            solved = np.linalg.solve(system, target[:, :, None])[:, :, 0]
            yield pa.record_batch([batch.column("user_id"), pa.array(list(solved), pa.list_(pa.float64()))], ["user_id", "features"])

    return sums.mapInArrow(solve, f"user_id {ratings.schema['user_id'].dataType.simpleString()}, features array<double>")
