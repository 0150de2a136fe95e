"""Rating models: ALS training, scoring, evaluation, grid search and top-k recommendation.

Factor tables are DataFrames (id, features array) so that scoring is plain
joins plus a JVM-side dot product. Ranking every user against every candidate
is done block-wise: users and candidate movies are hashed into blocks, each
(user block, movie block) pair meets in one task that scores the block with
numpy and keeps only each user's top k, and a per-user `row_number` merges
the blocks' winners. No (user, movie) pair ever becomes a row.
"""

from __future__ import annotations

import itertools
import json
import math
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.functions.columns import dot, hash_bucket
from cinelytics.operators.als_paths import RatingBlocks
from cinelytics.operators.reshape import TRAIN_TEST_SPLIT_SQL, titles_for_few


class AlsParams(NamedTuple):
    rank: int = 10
    max_iter: int = 10
    reg_param: float = 0.1
    seed: int = 1
    # Block counts change the result slightly, so they belong to the model and
    # never follow the cluster. Raise them for more cores.
    user_blocks: int = 10
    item_blocks: int = 10


# The search grid: every combination of these ranks, iteration counts and
# regularisation strengths is fitted and scored.
GRID_RANKS = (5, 7, 10)
GRID_MAX_ITERS = (4, 10, 15)
GRID_REG_PARAMS = (0.001, 0.01, 0.1)


def als_estimator(p: AlsParams) -> ALS:
    """Explicit-feedback ALS over (user_id, movie_id, rating); cold pairs are dropped."""
    return ALS(
        rank=p.rank,
        maxIter=p.max_iter,
        regParam=p.reg_param,
        seed=p.seed,
        numUserBlocks=p.user_blocks,
        numItemBlocks=p.item_blocks,
        implicitPrefs=False,
        nonnegative=False,
        userCol="user_id",
        itemCol="movie_id",
        ratingCol="rating",
        coldStartStrategy="drop",
        checkpointInterval=5,
    )


def als_fit(triples: DataFrame, params: AlsParams = AlsParams()) -> ALSModel:
    return als_estimator(params).fit(triples)


def user_factors(model: ALSModel) -> DataFrame:
    return model.userFactors.select(
        F.col("id").cast("bigint").alias("user_id"), F.col("features")
    )


def movie_factors(model: ALSModel) -> DataFrame:
    return model.itemFactors.select(
        F.col("id").cast("bigint").alias("movie_id"), F.col("features")
    )


def factor_table(model: ALSModel) -> DataFrame:
    """Both factor sets as (side, id, features array<float>)."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("bigint").alias("id"), "features")
    items = model.itemFactors.select(F.lit("movie").alias("side"), F.col("id").cast("bigint").alias("id"), "features")
    return users.unionByName(items)


def score_pairs(pairs: DataFrame, users_f: DataFrame, movies_f: DataFrame) -> DataFrame:
    """Add `score`, the dot product of the pair's factors; pairs missing a factor drop out."""
    u = users_f.select("user_id", F.col("features").alias("uf"))
    m = movies_f.select("movie_id", F.col("features").alias("mf"))
    return (
        pairs.join(u, "user_id", "inner")
        .join(m, "movie_id", "inner")
        .withColumn("score", dot("uf", "mf"))
        .drop("uf", "mf")
    )


def predict_distinct_pairs(ratings: DataFrame, users_f: DataFrame, movies_f: DataFrame) -> DataFrame:
    """Score each distinct rated (user, movie) pair, rounded to 6 places."""
    pairs = ratings.select("user_id", "movie_id").distinct()
    return score_pairs(pairs, users_f, movies_f).select(
        "user_id", "movie_id", F.round("score", 6).alias("score")
    )


def rmse(df: DataFrame, label: str = "rating", prediction: str = "score") -> DataFrame:
    """One row: root mean squared difference of two columns over rows where both exist."""
    diff = F.col(label).cast("double") - F.col(prediction).cast("double")
    return df.agg(F.sqrt(F.avg(diff * diff)).alias("rmse"))


def evaluate(test: DataFrame, users_f: DataFrame, movies_f: DataFrame, round_scores: bool = True) -> DataFrame:
    """Held-out RMSE with the number of rows scored and dropped (missing factors).

    Every test row counts once, repeated pairs included.
    """
    u = users_f.select("user_id", F.col("features").alias("uf"))
    m = movies_f.select("movie_id", F.col("features").alias("mf"))
    joined = test.join(u, "user_id", "left").join(m, "movie_id", "left")
    score = dot("uf", "mf")
    if round_scores:
        score = F.round(score, 6)
    scored = joined.select(
        F.col("rating").cast("double").alias("rating"),
        F.when(F.col("uf").isNotNull() & F.col("mf").isNotNull(), score).alias("score"),
    )
    return scored.agg(
        F.round(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("score"), 2))), 6).alias("rmse"),
        F.count("score").alias("n_scored"),
        F.count_if(F.col("score").isNull()).alias("n_dropped"),
    )


def split_rows(triples: DataFrame, seed: str, train_share: int = 80) -> tuple[DataFrame, DataFrame]:
    bucket = hash_bucket(seed, "user_id", "movie_id")
    return triples.where(bucket < train_share), triples.where(bucket >= train_share)


def grid_search(
    train: DataFrame,
    ranks: Iterable[int] = GRID_RANKS,
    max_iters: Iterable[int] = GRID_MAX_ITERS,
    reg_params: Iterable[float] = GRID_REG_PARAMS,
    inner_seed: str = "7",
    base: AlsParams = AlsParams(),
    parallelism: int = 1,
) -> tuple[DataFrame, AlsParams | None]:
    """Fit every combination on an inner split of `train` and score it on the rest.

    Returns the trial table (rank, max_iter, reg_param, rmse, is_best) and the
    winning parameters: the lowest finite RMSE, ties to the earliest in grid
    order. Models that differ only in their number of iterations share one run
    of them, which is scored on the way; `parallelism` runs are made at once as
    separate Spark jobs. The ratings are kept in blocks meanwhile.
    """
    ranks, max_iters, reg_params = list(ranks), list(max_iters), list(reg_params)
    combos = list(itertools.product(ranks, max_iters, reg_params))
    fit_rows, _ = split_rows(train, inner_seed)
    rows = train.withColumn("train", hash_bucket(inner_seed, "user_id", "movie_id") < 80)
    blocks = RatingBlocks(rows)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        try:
            # Without iterations, ALS gives the factors from which all models of a rank begin.
            begins = dict(zip(ranks, pool.map(lambda r: als_fit(fit_rows, base._replace(rank=r, max_iter=0)).userFactors, ranks)))
            runs = list(itertools.product(ranks, reg_params))
            errors = dict(zip(runs, pool.map(lambda run: blocks.errors(begins[run[0]], run[1], max_iters), runs)))
        finally:
            blocks.unpersist()
    scores = [errors[rank, reg][max_iter] for rank, max_iter, reg in combos]

    best_index = None
    for i, s in enumerate(scores):
        if s is not None and math.isfinite(s) and (best_index is None or s < scores[best_index]):
            best_index = i
    rows = [
        (int(r), int(it), float(reg), s, i == best_index)
        for i, ((r, it, reg), s) in enumerate(zip(combos, scores))
    ]
    table = train.sparkSession.createDataFrame(
        rows, "rank int, max_iter int, reg_param double, rmse double, is_best boolean"
    )
    best = None
    if best_index is not None:
        r, it, reg = combos[best_index]
        best = base._replace(rank=int(r), max_iter=int(it), reg_param=float(reg))
    return table, best


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class FitOrLoad(NamedTuple):
    model: ALSModel
    params: AlsParams
    loaded: bool
    trials: DataFrame | None


def fit_or_load(
    triples: DataFrame,
    model_path: str,
    outer_seed: str = "42",
    inner_seed: str = "7",
    base: AlsParams = AlsParams(),
    parallelism: int = 1,
    **grid: Iterable,
) -> FitOrLoad:
    """Load the model saved at `model_path`, or search, refit the winner on the
    outer training split, and save it there.

    A folder without the metadata and both factor sets is an error rather
    than a model.
    """
    spark = triples.sparkSession
    if _fs_exists(spark, model_path):
        parts = ["metadata", "userFactors", "itemFactors", "search.json"]
        missing = [p for p in parts if not _fs_exists(spark, f"{model_path}/{p}")]
        if missing:
            raise FileNotFoundError(f"incomplete saved model at {model_path}: missing {missing}")
        model = ALSModel.load(model_path)
        meta = json.loads(
            "".join(r.value for r in spark.read.text(f"{model_path}/search.json").collect())
        )
        return FitOrLoad(model, base._replace(**meta), True, None)

    train, _ = split_rows(triples, outer_seed)
    trials, best = grid_search(train, inner_seed=inner_seed, base=base, parallelism=parallelism, **grid)
    if best is None:
        raise ValueError("no grid trial produced a finite RMSE")
    model = als_fit(train, best)
    model.write().save(model_path)
    meta = best._asdict()
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(
        f"{model_path}/search.json"
    )
    return FitOrLoad(model, best, False, trials)


def popular_candidates(popular: DataFrame, movies_f: DataFrame) -> DataFrame:
    """Popular movies that have factors: (movie_id, features)."""
    return movies_f.join(popular.select("movie_id"), "movie_id", "left_semi")


def recommend_for_user(
    user_id: int,
    candidates_f: DataFrame,
    users_f: DataFrame,
    k: int = 7,
    seen: DataFrame | None = None,
) -> DataFrame:
    """One user's k best-scored candidates: (rank, movie_id, score).

    The user's factors are a scalar subquery, so candidates are scored without a
    join; a sorted limit keeps only k rows. A user without factors gets no rows.
    """
    own = users_f.where(F.col("user_id") == F.lit(user_id).cast("bigint")).agg(F.first("features")).scalar()
    pairs = candidates_f.select("movie_id", F.col("features").alias("mf"), own.alias("uf")).where("uf IS NOT NULL")
    if seen is not None:
        pairs = pairs.join(seen.select("movie_id"), "movie_id", "left_anti")
    scored = pairs.withColumn("score", dot("uf", "mf"))
    top = scored.select("movie_id", F.round("score", 6).alias("score")).orderBy(
        F.desc("score"), F.asc("movie_id")
    ).limit(k)
    w = Window.orderBy(F.desc("score"), F.asc("movie_id"))
    return top.select(F.row_number().over(w).alias("rank"), "movie_id", "score")


def with_titles(movies: DataFrame, ranked: DataFrame) -> DataFrame:
    """Title and genres for a ranked top-k list, in rank order."""
    return titles_for_few(movies, ranked).select("rank", "movie_id", "title", "genres", "score").orderBy("rank")


TOPK_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def _block_top_k(k: int, chunk_rows: int):
    """Score one (user block, movie block) cell and keep each user's top k.

    The k-th best rounded score per user is found with a vectorised partial
    sort; only movies at or above it (ties at the boundary included) are then
    ordered by (score descending, movie id ascending), so ties break exactly.
    """

    def run(users: pd.DataFrame, movies: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"user_id": [], "movie_id": [], "score": []}).astype(
            {"user_id": "int64", "movie_id": "int64", "score": "float64"}
        )
        if users.empty or movies.empty:
            return empty
        mids = movies["movie_id"].to_numpy(dtype=np.int64)
        mf = np.stack(movies["features"].map(lambda a: np.asarray(a, dtype=np.float64)).to_numpy())
        position = pd.Index(mids)
        take = min(k, len(mids))
        out_u, out_m, out_s = [], [], []
        has_seen = "seen" in users.columns
        rows = max(1, min(chunk_rows, SCORES_AT_ONCE // len(mids)))
        for start in range(0, len(users), rows):
            part = users.iloc[start : start + rows]
            uf = np.stack(part["features"].map(lambda a: np.asarray(a, dtype=np.float64)).to_numpy())
            # Accumulate the products column by column, in order, as the JVM dot does.
            scores = np.zeros((len(part), len(mids)))
            for j in range(uf.shape[1]):
                scores += uf[:, j : j + 1] * mf[:, j][None, :]
            if has_seen:
                for row, seen in enumerate(part["seen"].to_numpy()):
                    if seen is not None and len(seen):
                        cols = position.get_indexer(np.asarray(seen, dtype=np.int64))
                        scores[row, cols[cols >= 0]] = -np.inf
            keyed = np.round(scores, 6)
            kth = np.partition(keyed, len(mids) - take, axis=1)[:, len(mids) - take].copy()
            for row, uid in enumerate(part["user_id"].to_numpy()):
                cand = np.nonzero((keyed[row] >= kth[row]) & np.isfinite(keyed[row]))[0]
                best = cand[np.lexsort((mids[cand], -keyed[row, cand]))][:take]
                out_u.append(np.full(len(best), uid, dtype=np.int64))
                out_m.append(mids[best])
                out_s.append(scores[row, best])
        if not out_u:
            return empty
        return pd.DataFrame(
            {"user_id": np.concatenate(out_u), "movie_id": np.concatenate(out_m), "score": np.concatenate(out_s)}
        )

    return run


# Target sizes of one scoring cell: users scored together, and candidate movies
# each of them is scored against. A cell's score matrix is built for at most
# `chunk_rows` users and SCORES_AT_ONCE scores at a time, whatever the cell's size;
# a task holds about four such matrices.
USERS_PER_CELL = 20000
MOVIES_PER_CELL = 8192
SCORES_AT_ONCE = 1 << 19


def recommend_for_all(
    users_f: DataFrame,
    candidates_f: DataFrame,
    k: int = 7,
    seen: DataFrame | None = None,
    user_blocks: int | None = None,
    movie_blocks: int | None = None,
    chunk_rows: int = 512,
) -> DataFrame:
    """Every user's k best-scored candidates: (user_id, rank, movie_id, score).

    Users are hashed into `user_blocks` and candidates into `movie_blocks`;
    each user row is copied once per movie block and each candidate once per
    user block, and each (user block, movie block) cell is one task that
    scores its users against its candidates in numpy and keeps each user's top
    k. `seen` (user_id, seen: movie ids without nulls, one row per user) lists the
    movies that a user is not to be shown; they are left out inside the task.
    Scores are rounded to 6 places; ties go to the smaller movie id.

    Without explicit block counts, the two inputs are counted and cut into
    cells of about USERS_PER_CELL users and MOVIES_PER_CELL movies, with at
    least as many user blocks as the session has cores. A small candidate set
    thus becomes a single movie block, which copies candidates to every user
    block much as a broadcast would, without copying users at all.
    """
    spark = users_f.sparkSession
    users = users_f.select("user_id", F.col("features")).where(F.col("features").isNotNull())
    candidates_f = candidates_f.where(F.col("features").isNotNull())
    if movie_blocks is None:
        movie_blocks = max(1, math.ceil(candidates_f.count() / MOVIES_PER_CELL))
    if user_blocks is None:
        user_blocks = max(spark.sparkContext.defaultParallelism, math.ceil(users.count() / USERS_PER_CELL))
    if seen is not None:
        users = users.join(seen.select("user_id", "seen"), "user_id", "left")
    # Both sides must key cells with the same types, or hash partitioning would
    # send matching cells to different tasks.
    users = users.withColumn("ub", F.pmod(F.xxhash64("user_id"), F.lit(user_blocks)).cast("int")).withColumn(
        "mb", F.explode(F.sequence(F.lit(0), F.lit(movie_blocks - 1)))
    )
    movies = candidates_f.select("movie_id", "features").withColumn(
        "mb", F.pmod(F.xxhash64("movie_id"), F.lit(movie_blocks)).cast("int")
    ).withColumn("ub", F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))))
    cells = (
        users.groupBy("ub", "mb")
        .cogroup(movies.groupBy("ub", "mb"))
        .applyInPandas(_block_top_k(k, chunk_rows), TOPK_SCHEMA)
    )
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("movie_id"))
    return (
        cells.select("user_id", "movie_id", F.round("score", 6).alias("score"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "movie_id", "score")
    )


# Judging lists -----------------------------------------------------------------


def list_quality(lists: DataFrame, liked: DataFrame, k: int = 7) -> DataFrame:
    """One row (n_users, precision, recall, ndcg): how well lists of k movies find liked ones.

    `lists` is (user_id, rank, movie_id); `liked` (user_id, movie_id) holds each
    pair once and names the users to judge. The measures are means over them.
    """
    gains = [1 / math.log2(position + 1) for position in range(1, k + 1)]
    best_gain = F.array(*map(F.lit, itertools.accumulate(gains)))
    per_user = liked.join(lists, ["user_id", "movie_id"], "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_liked"),
        F.count("rank").alias("hits"),
        F.coalesce(F.sum(1 / F.log2(F.col("rank") + 1)), F.lit(0.0)).alias("gain"),
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg(F.col("hits") / k).alias("precision"),
        F.avg(F.col("hits") / F.col("n_liked")).alias("recall"),
        F.avg(F.col("gain") / best_gain[F.least("n_liked", F.lit(k)).cast("int") - 1]).alias("ndcg"),
    )


def evaluate_recommendations(
    triples: DataFrame, k: int = 7, min_count: int = 100, min_liked: float = 4, seed: str = "42"
) -> DataFrame:
    """Top-k lists of a model and of plain popularity, judged on held-out ratings.

    Both choose from the movies with more than `min_count` training ratings
    that the user has no training rating for. Judged are users with a training
    rating and a held-out rating of at least `min_liked`.
    """
    train, test = split_rows(triples, seed)
    seen = train.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
    liked = test.where(F.col("rating") >= min_liked).select("user_id", "movie_id").distinct()
    liked = liked.join(seen, "user_id", "left_semi")
    judged = liked.select("user_id").distinct()
    popular = train.groupBy("movie_id").count().where(F.col("count") > min_count)
    model = als_fit(train)
    by_model = recommend_for_all(
        user_factors(model).join(judged, "user_id", "left_semi"),
        popular_candidates(popular, movie_factors(model)), k, seen=seen,
    )
    # With one factor, a movie's score is its number of ratings for every user.
    by_count = recommend_for_all(
        judged.withColumn("features", F.array(F.lit(1.0))),
        popular.select("movie_id", F.array(F.col("count").cast("double")).alias("features")), k, seen=seen,
    )
    rows = [
        list_quality(lists, liked, k).select(F.lit(method).alias("method"), "*")
        for method, lists in (("model", by_model), ("popularity", by_count))
    ]
    return rows[0].unionByName(rows[1])


POPULARITY_LISTS_SQL = f"""
WITH r AS ({TRAIN_TEST_SPLIT_SQL}),
train AS (SELECT user_id, movie_id FROM r WHERE split = 'train'),
liked AS (
  SELECT DISTINCT user_id, movie_id FROM r
  WHERE split = 'test' AND rating >= 4 AND user_id IN (SELECT user_id FROM train)),
popular AS (SELECT movie_id, count(*) AS n FROM train GROUP BY movie_id HAVING count(*) > 100),
lists AS (
  SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) AS rank
  FROM (SELECT DISTINCT user_id FROM liked), popular
  WHERE (user_id, movie_id) NOT IN (SELECT (user_id, movie_id) FROM train)
  QUALIFY rank <= 7),
u AS (
  SELECT user_id, count(*) AS n_liked, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
  FROM liked LEFT JOIN lists USING (user_id, movie_id) GROUP BY user_id)
SELECT 'popularity' AS method, count(*) AS n_users, avg(hits / 7) AS precision, avg(hits / n_liked) AS recall,
       avg(gain / list_sum(list_transform(range(1, least(7, n_liked) + 1), lambda i: 1 / log2(i + 1)))) AS ndcg
FROM u
"""


# Replacing a model in use ----------------------------------------------------------


def publish_model(model: ALSModel, store: str) -> None:
    """Make `model` the current one of the folder `store`; earlier ones stay beside it."""
    path = f"{store}/models/{uuid.uuid4().hex}"
    model.write().save(path)
    # Listed only once complete, so readers never meet half a model.
    published = model.userFactors.sparkSession.range(1).select(
        F.current_timestamp().alias("published_at"), F.lit(path).alias("path")
    )
    published.write.mode("append").parquet(f"{store}/published")


def current_model(spark: SparkSession, store: str) -> ALSModel | None:
    """The model published last in the folder `store`, if any."""
    if not _fs_exists(spark, f"{store}/published"):
        return None
    return ALSModel.load(spark.read.parquet(f"{store}/published").orderBy(F.desc("published_at")).first().path)


def refresh_model(old: DataFrame, new: DataFrame, test: DataFrame, store: str) -> DataFrame:
    """Fit a model to the `new` ratings; publish it if it predicts `test` better than the current one.

    All three hold (user_id, movie_id, rating). Without a current model, one is
    fitted to the `old` ratings and published first. Test ratings count if
    their user and movie occur in `old`. One row: n_old, n_new, n_test,
    stored_rmse, new_rmse, baseline_rmse (always predicting the mean of `old`), replaced.
    """
    stored = current_model(old.sparkSession, store)
    if stored is None:
        stored = als_fit(old)
        publish_model(stored, store)
    fresh = als_fit(new)
    known = test.join(old.select("user_id").distinct(), "user_id", "left_semi")
    known = known.join(old.select("movie_id").distinct(), "movie_id", "left_semi")
    scored = fresh.setPredictionCol("fresh").transform(stored.setPredictionCol("stored").transform(known))
    scored = scored.withColumn("mean", old.agg(F.avg("rating")).scalar())

    def error(prediction: str) -> F.Column:
        return F.sqrt(F.avg((F.col("rating").cast("double") - F.col(prediction)) ** 2))

    errors = scored.agg(
        F.count(F.lit(1)).alias("n_test"), error("stored").alias("stored_rmse"),
        error("fresh").alias("new_rmse"), error("mean").alias("baseline_rmse"),
    ).first()
    replaced = errors.n_test > 0 and errors.new_rmse < errors.stored_rmse
    if replaced:
        publish_model(fresh, store)
    return old.sparkSession.createDataFrame(
        [(old.count(), new.count(), *errors, replaced)],
        "n_old bigint, n_new bigint, n_test bigint, stored_rmse double, new_rmse double, baseline_rmse double, replaced boolean",
    )
