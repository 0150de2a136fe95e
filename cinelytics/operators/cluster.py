"""K-means clustering of feature vectors, assignment to centres, and silhouettes.

The squared-Euclidean silhouette is computed exactly without pairing points:
the mean squared distance from x to the points of cluster C is
(n_C * |x|^2 - 2 x . S_C + Q_C) / n_C, where S_C is the sum of C's vectors and
Q_C the sum of their squared norms. One aggregation gives (n_C, S_C, Q_C) per
cluster; each point then needs only k dot products. Centres and cluster sums
are k rows, which tasks get as data, as MLlib's own models broadcast their
centres.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.functions.columns import hash_bucket, split_genres

def clean_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """(id, features array<double>) for rows whose vector is usable.

    Dropped: a null vector, one holding a null or NaN, or one whose length
    differs from the most common length (ties to the shorter length).
    """
    v = F.col(vec_col)
    ok = v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x))
    usable = df.where(ok).select(
        F.col(id_col), F.transform(v, lambda x: x.cast("double")).alias("features")
    )
    common = (
        usable.groupBy(F.size("features").alias("len"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("len"))
        .limit(1)
        .select("len")
        .scalar()
    )
    return usable.where(F.size("features") == common)


def kmeans_fit(
    vectors: DataFrame, k: int = 2, seed: int = 1, max_iter: int = 20, tol: float = 1e-4
) -> KMeansModel:
    """Fit k-means (squared Euclidean cost, k-means|| seeding) on `features`."""
    data = vectors.select(array_to_vector("features").alias("features"))
    return KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", distanceMeasure="euclidean"
    ).fit(data)


def _as_value(spark: SparkSession, value: list, ddl: str) -> Column:
    """A list (centres, cluster sums) as one value that tasks get as data, whatever its size."""
    return spark.createDataFrame([(value,)], f"value {ddl}").scalar()


def _sq_norm(v: Column) -> Column:
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def assign_nearest(vectors: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Add `cluster` (nearest centre, ties to the lower index) and `distance` (squared)."""
    dists = F.transform(
        "_centers",
        lambda c: F.aggregate(
            F.zip_with(F.col("features"), c, lambda x, y: (x - y) * (x - y)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        ),
    )
    value = _as_value(vectors.sparkSession, centers, "array<array<double>>")
    with_d = vectors.withColumn("_centers", value).withColumn("_d", dists).drop("_centers")
    best = F.array_min("_d")
    return with_d.withColumn("distance", best).withColumn(
        "cluster", (F.array_position("_d", best) - 1).cast("int")
    ).drop("_d")


class ClusterStats(NamedTuple):
    clusters: list[int]
    counts: list[int]
    sums: list[list[float]]
    sq_norms: list[float]


def cluster_stats(labelled: DataFrame, label_col: str = "cluster") -> ClusterStats:
    """Per cluster: size, vector sum and sum of squared norms (k rows to the driver)."""
    rows = (
        labelled.groupBy(label_col)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(_sq_norm(F.col("features"))).alias("q"),
            vector_to_array(Summarizer.sum(array_to_vector("features"))).alias("v"),
        )
        .orderBy(label_col)
        .collect()
    )
    return ClusterStats(
        [r[label_col] for r in rows],
        [int(r["n"]) for r in rows],
        [list(r["v"]) for r in rows],
        [float(r["q"]) for r in rows],
    )


def point_silhouettes(labelled: DataFrame, label_col: str = "cluster") -> DataFrame:
    """Add `silhouette` per point under squared Euclidean distance.

    a = mean distance to the other points of its cluster, b = least mean
    distance to another cluster's points; s = (b - a) / max(a, b), and 0 for a
    point alone in its cluster. With fewer than two clusters it is null.
    """
    st = cluster_stats(labelled, label_col)
    if len(st.clusters) < 2:
        return labelled.withColumn("silhouette", F.lit(None).cast("double"))
    spark = labelled.sparkSession
    label_type = labelled.schema[label_col].dataType.simpleString()
    stats = {
        "_labels": _as_value(spark, st.clusters, f"array<{label_type}>"),
        "_counts": _as_value(spark, [float(n) for n in st.counts], "array<double>"),
        "_sums": _as_value(spark, st.sums, "array<array<double>>"),
        "_qs": _as_value(spark, st.sq_norms, "array<double>"),
    }
    labels, counts, sums, qs = map(F.col, stats)
    x = F.col("features")
    xx = _sq_norm(x)
    # Sum of squared distances from x to every point of each cluster.
    totals = F.transform(
        sums, lambda s, i: counts[i] * xx - F.lit(2.0) * _dot(x, s) + qs[i]
    )
    own = F.array_position(labels, F.col(label_col)) - 1
    with_t = labelled.withColumns(stats).withColumn("_t", totals).withColumn("_own", own.cast("int"))
    n_own = counts[F.col("_own")]
    a = F.col("_t")[F.col("_own")] / (n_own - F.lit(1.0))
    others = F.filter(
        F.transform(F.col("_t"), lambda t, i: F.when(i != F.col("_own"), t / counts[i])),
        lambda v: v.isNotNull(),
    )
    b = F.array_min(others)
    s = F.when(n_own <= 1, F.lit(0.0)).otherwise(
        F.when(F.greatest(a, b) == 0, F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    )
    return with_t.withColumn("silhouette", s).drop("_t", "_own", *stats)


def mean_silhouette(labelled: DataFrame, label_col: str = "cluster") -> DataFrame:
    """One row: mean silhouette (null under two clusters), rows and clusters used."""
    scored = point_silhouettes(labelled, label_col)
    return scored.agg(
        F.round(F.avg("silhouette"), 6).alias("silhouette"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(label_col).cast("int").alias("n_clusters"),
    )


def center_lists(model: KMeansModel) -> list[list[float]]:
    """The model's k centres as plain lists (k is a parameter, so this is small)."""
    return [[float(x) for x in c] for c in model.clusterCenters()]


def cluster_centers(spark: SparkSession, centers: list[list[float]]) -> DataFrame:
    """Centres as rows (cluster, center array<double>), cluster numbered from 0."""
    return spark.createDataFrame(list(enumerate(centers)), "cluster int, center array<double>")


def kmeans_summary(model: KMeansModel, vectors: DataFrame) -> DataFrame:
    """Per cluster: centre, size and cost (sum of squared distances of its rows)."""
    centers = center_lists(model)
    assigned = assign_nearest(vectors, centers)
    per_cluster = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("distance").alias("cost")
    )
    centre_rows = cluster_centers(vectors.sparkSession, centers)
    return centre_rows.join(per_cluster, "cluster", "left").select(
        "cluster",
        "center",
        F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"),
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
    )


def cluster_report(
    vectors: DataFrame, id_col: str = "vec_id", k: int = 2, seed: int = 1, split_seed: str = "1"
) -> DataFrame:
    """Split by hash, fit on the training part, label and score the held-out part.

    One row per cluster: centre, held-out rows assigned, and the held-out mean
    silhouette (the same on every row; null with fewer than two clusters).
    """
    bucket = hash_bucket(split_seed, id_col)
    train = vectors.where(bucket < 80)
    test = vectors.where(bucket >= 80)
    # Until the centres stand still, not for a fixed number of steps.
    model = kmeans_fit(train, k=k, seed=seed, max_iter=500, tol=1e-6)
    centers = center_lists(model)
    labelled = assign_nearest(test, centers)
    sil = mean_silhouette(labelled).select("silhouette")
    counts = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_test"))
    centre_rows = cluster_centers(vectors.sparkSession, centers)
    silhouette = sil.scalar()
    return centre_rows.join(counts, "cluster", "left").select(
        "cluster",
        "center",
        F.coalesce(F.col("n_test"), F.lit(0)).cast("bigint").alias("n_test"),
        silhouette.alias("silhouette"),
    )


def sparse_vectors(features: DataFrame) -> DataFrame:
    """Replace the columns size, indices and values by one vector column, `features`."""
    vector = F.udf(lambda size, indices, values: Vectors.sparse(size, indices, values), VectorUDT(), useArrow=True)
    return features.withColumn("features", vector("size", "indices", "values")).drop("size", "indices", "values")


def cluster_entries(
    vectors: DataFrame, keys: list[str], k: int = 2, seed: int = 1, split_seed: str = "1"
) -> tuple[DataFrame, KMeansModel]:
    """Fit k-means on the hash-split training part of `vectors` (keys, features) and label every row.

    Returns (keys, held_out, cluster, silhouette) and the model. The silhouette
    is the mean of the held-out rows, the same on every row; it is null if they
    leave a cluster empty.
    """
    split = vectors.withColumn("held_out", hash_bucket(split_seed, *keys) >= 80)
    # Until the centres stand still, not for a fixed number of steps.
    model = KMeans(k=k, seed=seed, maxIter=500, tol=1e-6, predictionCol="cluster").fit(split.where("NOT held_out"))
    labelled = model.transform(split)
    held_out = labelled.where("held_out")
    silhouette = None
    if held_out.select("cluster").distinct().count() == k:
        silhouette = ClusteringEvaluator(predictionCol="cluster").evaluate(held_out)
    return labelled.select(*keys, "held_out", "cluster", F.lit(silhouette).cast("double").alias("silhouette")), model


# Genre pieces that carry no genre.
NO_GENRE = "(no genres listed)"


def genre_pieces(genres: Column) -> Column:
    """Trimmed, non-empty genre pieces, case kept, without the no-genre marker."""
    trimmed = F.transform(
        split_genres(genres), lambda g: F.regexp_replace(g, r"(?U)^\s+|\s+$", "")
    )
    return F.filter(trimmed, lambda g: (g != "") & (g != NO_GENRE))


def genre_multi_hot(movies: DataFrame) -> DataFrame:
    """(_id, features, n_genres): a 0/1 vector over the sorted genre vocabulary.

    The vocabulary (distinct trimmed pieces, numbered in code point order) is
    a small table joined to each movie's pieces; the vector length is a
    scalar subquery, so every row has the same layout.
    """
    pieces = movies.select("_id", F.explode(F.array_distinct(genre_pieces(F.col("genres")))).alias("g"))
    vocab = pieces.select("g").distinct()
    vocab = vocab.select("g", (F.row_number().over(Window.orderBy("g")) - 1).alias("idx"))
    size = vocab.agg(F.count(F.lit(1))).scalar()
    hot = pieces.join(vocab, "g", "inner").groupBy("_id").agg(F.collect_set("idx").alias("idx"))
    per_movie = movies.select("_id").join(hot, "_id", "left").select(
        "_id",
        F.coalesce(F.col("idx"), F.array().cast("array<int>")).alias("idx"),
        F.when(size > 0, F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)).cast("int"))).alias("positions"),
    )
    features = F.transform(
        "positions", lambda i: F.when(F.array_contains("idx", i), 1.0).otherwise(0.0)
    )
    return per_movie.select(
        "_id", F.coalesce(features, F.array().cast("array<double>")).alias("features"),
        F.size("idx").alias("n_genres"),
    )


def kmeans_labels(model: KMeansModel, vectors: DataFrame, id_col: str) -> DataFrame:
    """(id, cluster) by the model's own nearest-centre rule."""
    data = vectors.select(id_col, array_to_vector("features").alias("features"))
    return model.transform(data).select(id_col, F.col("prediction").cast("int").alias("cluster"))


__all__ = [
    "assign_nearest",
    "clean_vectors",
    "cluster_entries",
    "cluster_report",
    "genre_multi_hot",
    "kmeans_fit",
    "kmeans_labels",
    "kmeans_summary",
    "mean_silhouette",
    "point_silhouettes",
    "sparse_vectors",
]


GENRE_MULTI_HOT_SQL = r"""
WITH p AS (
  SELECT _id, list_filter(
           list_transform(string_split(genres, '|'),
                          lambda g: regexp_replace(g, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')),
           lambda g: g <> '' AND g <> '(no genres listed)') AS pieces
  FROM movies),
v AS (SELECT list_sort(list_distinct(flatten(list(coalesce(pieces, []))))) AS vocab FROM p)
SELECT p._id,
       list_transform(v.vocab, lambda g: CASE WHEN list_contains(coalesce(p.pieces, []), g) THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS features,
       CAST(len(list_distinct(coalesce(p.pieces, []))) AS INTEGER) AS n_genres
FROM p, v
"""
