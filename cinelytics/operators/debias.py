"""Movie ratings corrected for harsh or mild raters and for having few ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.reshape import rated_elements

DAMPING = 5.0


def debiased_ratings(users: DataFrame, damping: float = DAMPING, tolerance: float = 1e-6, max_rounds: int = 60) -> DataFrame:
    """(movie_id, n_ratings, mean_rating, adjusted_rating) of every rated movie.

    The offsets of all users and movies from the overall mean together minimise
    the squared error of all ratings plus `damping` times the squared offsets.
    User offsets follow from movie offsets, which leaves one linear system over
    the movies. It is solved by conjugate gradients: each round is one pass over
    the ratings, and only sums of the vectors reach the driver. Stops once the
    squared error left is `tolerance` squared of the first.
    """
    ratings = (
        rated_elements(users).groupBy("user_id", "movie_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")).checkpoint()
    )
    whole = ratings.agg(F.sum("total") / F.sum("n")).first()[0]
    weights = ratings.groupBy("user_id").agg((F.sum("n") + damping).alias("weight"), F.sum(F.col("total") - F.col("n") * F.lit(whole)).alias("above"))
    # Each rating pair knows its user's weight, so a round joins movie values only.
    pairs = ratings.join(weights, "user_id").select(
        "user_id", "movie_id", "n", (F.col("n") / F.col("weight")).alias("share"), (F.col("above") / F.col("weight")).alias("offset")
    ).checkpoint()

    def through_users(vector: DataFrame, column: str) -> DataFrame:
        """(movie_id, back): a movie vector carried to the users who rated the movies, and back."""
        sums = pairs.join(vector.select("movie_id", column), "movie_id").groupBy("user_id").agg(F.sum(F.col("n") * F.col(column)).alias("sum"))
        return pairs.join(sums, "user_id").groupBy("movie_id").agg(F.sum(F.col("share") * F.col("sum")).alias("back"))

    counts = ratings.groupBy("movie_id").agg(F.sum("n").alias("n_ratings"), F.sum("total").alias("total"))
    carried = pairs.groupBy("movie_id").agg(F.sum(F.col("n") * F.col("offset")).alias("carried"))
    # x: offsets; r: what is left of the equations; d: direction. Scaled by the diagonal.
    state = counts.join(carried, "movie_id").select(
        "movie_id", "n_ratings", "total", F.lit(0.0).alias("x"),
        (F.col("total") - F.col("n_ratings") * F.lit(whole) - F.col("carried")).alias("r"),
    ).withColumn("d", F.col("r") / (F.col("n_ratings") + damping)).checkpoint()
    scaled = F.col("r") * F.col("r") / (F.col("n_ratings") + damping)
    left = first = state.agg(F.sum(scaled)).first()[0] or 0.0
    for _ in range(max_rounds):
        if left <= first * tolerance**2:
            break
        moved = state.join(through_users(state, "d"), "movie_id").withColumn(
            "moved", (F.col("n_ratings") + damping) * F.col("d") - F.col("back")
        ).checkpoint()
        step = left / moved.agg(F.sum(F.col("d") * F.col("moved"))).first()[0]
        state = moved.withColumn("x", F.col("x") + step * F.col("d")).withColumn("r", F.col("r") - step * F.col("moved"))
        before, left = left, state.agg(F.sum(scaled)).first()[0]
        state = state.withColumn("d", F.col("r") / (F.col("n_ratings") + damping) + left / before * F.col("d")).drop("back", "moved")
    return state.select(
        "movie_id", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("mean_rating"),
        (F.lit(whole) + F.col("x")).alias("adjusted_rating"),
    )
