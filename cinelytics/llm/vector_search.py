"""Exact nearest neighbours by inner product, searched dimension block by block.

Vectors are held by column, the dimensions that differ most first. Scores grow
one block of dimensions at a time, and after each a query's candidates that can't
reach its best scores, whatever their remaining dimensions hold, are dropped and
the rest moved together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 8
CANDIDATES = 4096
CELL_QUERIES = 4096
CELL_VECTORS = 1 << 16
LEAST_VECTORS = 4096  # in a cell, so that small tables are spread too
AT_ONCE = 512  # queries of a cell whose scores are held at once
EXACT = float(1 << 53)


def search(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The `k` best other vectors for every row of (vec_id, embedding) chosen by `is_query`.

    A component x counts as floor(scale * x); scores are inner products of
    these integers, ties go to the smaller vec_id. Returns query_id, rank,
    vec_id, score. Rows with a null id, a null vector or a null or non-finite
    component take no part; vectors of different length don't meet. Of repeated
    ids every row is a candidate (but never for a query of its id).

    Queries and candidates are dealt to a grid of cells of bounded size, each
    searched on its own; only a cell's best rows go on to the final ranking.
    """
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    usable = vectors.where(f"vec_id IS NOT NULL AND embedding IS NOT NULL AND {finite}").select(
        F.col("vec_id").cast("long"),
        F.expr(f"transform(embedding, x -> double(floor({scale} * double(x))))").alias("x"),
        is_query.alias("asks"),
        F.xxhash64("vec_id", "embedding").alias("dealt"),
    )
    counts = usable.agg(F.count("*"), F.count_if("asks")).first()
    rows = -(-counts[1] // CELL_QUERIES) or 1
    slots = vectors.sparkSession.sparkContext.defaultParallelism
    columns = max(-(-counts[0] // CELL_VECTORS), min(slots // rows, counts[0] // LEAST_VECTORS), 1)
    across = F.explode(F.sequence(F.lit(0), F.lit(columns - 1)))
    down = F.explode(F.sequence(F.lit(0), F.lit(rows - 1)))
    length = F.size("x").alias("length")
    queries = usable.where("asks").select(
        "vec_id", "x", length, F.pmod("dealt", F.lit(rows)).cast("int").alias("row"), across.alias("column")
    )
    candidates = usable.select(
        "vec_id", "x", length, F.pmod("dealt", F.lit(columns)).cast("int").alias("column"), down.alias("row")
    )
    keys = ("length", "row", "column")

    def cell(asked: pa.Table, held: pa.Table) -> pa.Table:
        (query_ids, queries), (ids, x) = _matrix(asked), _matrix(held)
        parts = [slice(i, i + AT_ONCE) for i in range(0, len(query_ids), AT_ONCE)] or [slice(0)]
        found = [best(query_ids[p], queries[p], ids, x, k) for p in parts]
        query, vec, score = (np.concatenate(f) for f in zip(*found))
        return pa.table({"query_id": query, "vec_id": vec, "score": score})

    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        cell, "query_id long, vec_id long, score long"
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    flat = table.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, flat.reshape(len(ids), -1) if len(ids) else np.empty((0, 0))


def _tiles(n: int) -> Iterator[slice]:
    """Candidates in growing tiles: the first, small ones set the scores to beat."""
    begin, size = 0, 256
    while begin < n:
        yield slice(begin, begin + size)
        begin, size = begin + size, min(2 * size, CANDIDATES)


def best(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of each query's `k` best vectors with another id."""
    nothing = np.empty(0, np.int64)
    if not len(query_ids) or not len(ids):
        return nothing, nothing, nothing
    reach = np.sqrt((queries**2).sum(1).max() * (vectors**2).sum(1).max())
    if not reach < EXACT:  # beyond exact doubles: whole Python integers, no bounds
        scores = queries.astype(object).dot(vectors.T.astype(object)) if queries.size else np.zeros((len(ids),) * 2)
        at, vec = np.nonzero(query_ids[:, None] != ids)
        limits = np.iinfo(np.int64)
        return _top(query_ids, at, ids[vec], np.clip(scores[at, vec], limits.min, limits.max).astype(np.int64), k)
    spread = np.argsort(-vectors.var(axis=0), kind="stable")
    columns, queries = np.ascontiguousarray(vectors.T[spread]), queries[:, spread]
    blocks = [slice(d, d + DIMENSIONS) for d in range(0, queries.shape[1], DIMENSIONS)]
    to_beat = np.full(len(query_ids), -np.inf)
    at, vec, score = nothing, nothing, nothing.astype(float)
    for tile in _tiles(len(ids)):
        q, c, found = surviving(queries, columns[:, tile], blocks, to_beat)
        c += tile.start
        other = query_ids[q] != ids[c]
        at, vec, score = np.append(at, q[other]), np.append(vec, ids[c[other]]), np.append(score, found[other])
        order, rank = _ranked(at, vec, score)
        order = order[rank < k]
        at, vec, score = at[order], vec[order], score[order]
        full = np.flatnonzero(np.bincount(at, minlength=len(query_ids)) == k)
        last = np.searchsorted(at, full, side="right") - 1
        to_beat[full] = score[last]
    return query_ids[at], vec, score.astype(np.int64)


def surviving(
    queries: np.ndarray, columns: np.ndarray, blocks: list[slice], to_beat: np.ndarray, left: list[int] | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, candidate, score) of the pairs that reach the query's score to beat.

    All pairs of a tile go through matrix products while most of them are open;
    then the open ones alone go on. `left`, if given, gets the number of open pairs after each block.
    """
    scores = np.zeros((len(queries), columns.shape[1]))
    q = c = score = None
    for block in blocks:
        rest = slice(block.stop, None)
        own, other = np.sqrt((queries[:, rest] ** 2).sum(1)), np.sqrt((columns[rest] ** 2).sum(0)) * (1 + 1e-9)
        if q is None:
            scores += queries[:, block] @ columns[block]
            able = scores + own[:, None] * other >= to_beat[:, None]
            count = np.count_nonzero(able)
            if count < able.size / 4:
                q, c = np.nonzero(able)
                score = scores[q, c]
        else:
            for i in range(0, len(q), 1 << 16):
                some = slice(i, i + (1 << 16))
                score[some] += np.einsum("ij,ji->i", queries[q[some], block], columns[block, c[some]])
            able = score + own[q] * other[c] >= to_beat[q]
            q, c, score = q[able], c[able], score[able]
            count = len(q)
        if left is not None:
            left.append(int(count))
    if q is None:
        q, c = np.nonzero(scores >= to_beat[:, None])
        score = scores[q, c]
    return q, c, score


def _ranked(at: np.ndarray, vec: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by query, best score and smallest id, and each row's rank in its query from 0."""
    order = np.lexsort((vec, -score, at))
    begins = np.searchsorted(at[order], at[order])
    return order, np.arange(len(order)) - begins


def _top(query_ids, at, vec, score, k):
    order = np.lexsort((vec, [-int(s) for s in score], at)) if len(at) else at
    begins = np.searchsorted(at[order], at[order])
    order = order[np.arange(len(order)) - begins < k]
    return query_ids[at[order]], vec[order], score[order]
