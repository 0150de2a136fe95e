"""Hard negatives: for an anchor and a positive, vectors of other labels that score almost as high.

Both searches are joins above a threshold. An inverted index over the dimensions
leaves out a vector's first ones as long as their norm keeps it under the
threshold; scores add up over the indexed dimensions, and a pair goes as soon as
the norms of what remains can't lift it over the threshold. Thresholds start high
and are lowered, for the anchors that need it, until every window of scores holds
enough vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.session import fresh_path

BLOCK = 8  # dimensions that are added up at once
TILE = 2048
CELL_ANCHORS = 1024
CELL_VECTORS = 1 << 15
LEAST_VECTORS = 2048  # in a cell, so that small tables are spread too
LEVELS = (0.7, 0.5, 0.35, 0.25, 0.15, 0.05)  # thresholds, as cosines
EXACT = float(1 << 53)
SLACK = 1 + 1e-9  # for rounding in the norms


@dataclass
class Vectors:
    """Ids, labels and integer components (a row each) of a cell's vectors."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Vectors:
        flat = table.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        n = table.num_rows
        return cls(table.column("vec_id").to_numpy(), table.column("label").to_numpy(), flat.reshape(n, -1 if len(flat) else 0))


def _prefix_norms(x: np.ndarray) -> np.ndarray:
    """Norm of the first `BLOCK` * j components of every row, in column j."""
    squares = np.add.reduceat(x**2, np.arange(0, x.shape[1], BLOCK), axis=1) if x.size else np.zeros((len(x), 0))
    return np.sqrt(np.cumsum(np.pad(squares, ((0, 0), (1, 0))), axis=1))


class Index:
    """An inverted index of vectors for one set of anchors and thresholds.

    A vector's entries begin at the first block whose prefix could reach a threshold.
    Vectors are sorted by that block, so each block's entries are the first so many vectors.
    """

    def __init__(self, x: np.ndarray, norms: np.ndarray, least: np.ndarray):
        """`least[j]`: the norm that the first j blocks must reach for any anchor to come over its threshold."""
        begins = np.maximum((norms * SLACK < least).sum(axis=1) - 1, 0)  # norms grow with j, `least` falls
        self.order = np.argsort(begins, kind="stable")
        self.order = self.order[begins[self.order] < norms.shape[1] - 1]
        self.begins = begins[self.order]
        self.columns = np.ascontiguousarray(x[self.order].T)
        self.norms = norms[self.order]

    def entries(self, block: int) -> int:
        return int(np.searchsorted(self.begins, block, side="right"))


def pairs_above(asked: np.ndarray, thresholds: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, vector, score) of all pairs of rows whose inner product reaches the anchor's threshold."""
    blocks = -(-asked.shape[1] // BLOCK)
    if not blocks:  # vectors without components score 0
        anchor, vector = np.nonzero(np.repeat(thresholds[:, None] <= 0, len(x), axis=1))
        return anchor, vector, np.zeros(len(anchor), np.int64)
    asked_norms, norms = _prefix_norms(asked), _prefix_norms(x)
    least = np.full(blocks + 1, -1.0)
    if (thresholds > 0).all():
        with np.errstate(divide="ignore"):
            least = (thresholds[:, None] / asked_norms).min(axis=0)
    index = Index(x, norms, least)

    def able(anchor, vector, score, block: np.ndarray | int) -> np.ndarray:
        """Whether the blocks before `block` can still lift these scores to the threshold."""
        return score + asked_norms[anchor, block] * index.norms[vector, block] * SLACK >= thresholds[anchor]

    # All anchors with all entries, from the last block on, until few pairs are left.
    scores = np.zeros((len(asked), len(index.order)))
    every = np.arange(len(asked))[:, None], np.arange(len(index.order))
    for left in range(blocks - 1, -1, -1):
        part, n = slice(left * BLOCK, (left + 1) * BLOCK), index.entries(left)
        scores[:, :n] += asked[:, part] @ index.columns[part, :n]
        if left <= blocks // 2:
            alive = able(*every, scores, np.maximum(left, index.begins))
            if not left or np.count_nonzero(alive) < 0.1 * alive.size:
                break
    anchor, vector = np.nonzero(alive) if scores.size else (np.empty(0, np.int64),) * 2
    score = scores[anchor, vector]
    # The rest pair by pair: blocks not reached yet, and those that the index left out.
    for block in range(blocks - 1, -1, -1):
        lacking = np.flatnonzero(block < np.maximum(left, index.begins[vector]))
        part = slice(block * BLOCK, (block + 1) * BLOCK)
        for i in range(0, len(lacking), 1 << 16):
            some = lacking[i : i + (1 << 16)]
            score[some] += np.einsum("ij,ji->i", asked[anchor[some], part], index.columns[part, vector[some]])
        keep = np.ones(len(anchor), bool)
        keep[lacking] = able(anchor[lacking], vector[lacking], score[lacking], block)
        anchor, vector, score = anchor[keep], vector[keep], score[keep]
    reached = score >= thresholds[anchor]
    return anchor[reached], index.order[vector[reached]], score[reached].astype(np.int64)


def _all_pairs(asked: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `pairs_above` without thresholds, in whole Python integers held within 64 bits."""
    anchor, vector = (i.ravel() for i in np.indices((len(asked), len(x))))
    limits = np.iinfo(np.int64)
    whole = [[int(c) for c in row] for row in asked], [[int(c) for c in row] for row in x]
    scores = [min(max(sum(map(int.__mul__, q, v)), limits.min), limits.max) for q in whole[0] for v in whole[1]]
    return anchor, vector, np.array(scores, np.int64)


def _first(k: int, window: np.ndarray, ids: np.ndarray, score: np.ndarray) -> np.ndarray:
    """The rows with the `k` highest scores of each window, in that order; ties go to the smaller id."""
    order = np.lexsort((ids, -score, window))
    window = window[order]
    return order[np.arange(len(order)) - np.searchsorted(window, window) < k]


def fill_windows(
    anchors: Vectors, low: list[np.ndarray], high: list[np.ndarray], held: Vectors, k: int, same_label: bool
) -> tuple[np.ndarray, ...]:
    """(anchor row, window, vector row, score): the `k` best vectors in every window of every anchor.

    Windows are closed ranges of scores. Ties go to the smaller id. Vectors of the
    anchor's label count, or with `same_label` false those of the others; never the anchor's own id.
    """
    norm, longest = np.sqrt((anchors.x**2).sum(1)), np.sqrt((held.x**2).sum(1)).max(initial=0)
    exact = norm.max(initial=0) * longest < EXACT
    sizes = np.array([len(w) for w in low], np.int64)
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    low, high = (np.concatenate([*w, np.empty(0)]) for w in (low, high))
    is_open = low <= high
    found: list[np.ndarray] = []
    for level in (*LEVELS, -np.inf) if exact else (-np.inf,):
        asked = np.unique(owner[is_open])
        lowest = np.full(len(sizes), np.inf)
        np.minimum.at(lowest, owner[is_open], low[is_open])
        thresholds = np.maximum(level * np.maximum(norm * longest, 1), lowest)
        best = np.empty((3, 0), np.int64)  # window, vector, score
        for at in range(0, len(held.ids) if len(asked) else 0, TILE):
            x = held.x[at : at + TILE]
            a, v, score = pairs_above(anchors.x[asked], thresholds[asked], x) if exact else _all_pairs(anchors.x[asked], x)
            a, v = asked[a], v + at
            fits = ((anchors.labels[a] == held.labels[v]) == same_label) & (anchors.ids[a] != held.ids[v])
            a, v, score = a[fits], v[fits], score[fits]
            pair = np.repeat(np.arange(len(a)), sizes[a])  # once for each window of its anchor
            window = np.arange(len(pair)) - np.repeat(np.cumsum(sizes[a]) - sizes[a], sizes[a]) + begins[a[pair]]
            inside = is_open[window] & (score[pair] >= low[window]) & (score[pair] <= high[window])
            best = np.append(best, np.stack((window, v[pair], score[pair]))[:, inside], axis=1)
            best = best[:, _first(k, best[0], held.ids[best[1]], best[2])]
        # A window is done when it is full, or when the threshold has reached its lower end.
        full = is_open & ((np.bincount(best[0], minlength=len(low)) >= k) | (thresholds[owner] <= low))
        found.append(best[:, full[best[0]]])
        is_open &= ~full
    window, vector, score = np.concatenate(found, axis=1)
    return owner[window], window - begins[owner[window]], vector, score


def _best(anchors: DataFrame, vectors: DataFrame, sizes: tuple[int, int], k: int, same_label: bool) -> DataFrame:
    """(anchor_id, window, rank, vec_id, score): the `k` best of all `vectors` in every window of `anchors`.

    Anchors and vectors are dealt by a hash to a grid of cells of bounded size;
    only the best of a cell go on to the final ranking.
    """
    slots = vectors.sparkSession.sparkContext.defaultParallelism
    rows = -(-sizes[0] // CELL_ANCHORS) or 1
    columns = max(-(-sizes[1] // CELL_VECTORS), min(slots // rows, sizes[1] // LEAST_VECTORS), 1)

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(n)).cast("int")

    def copied(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ("length", "row", "column")
    asked = anchors.select(*anchors.columns, F.size("x").alias("length"), dealt(rows).alias("row"), copied(columns).alias("column"))
    held = vectors.select("vec_id", "label", "x", F.size("x").alias("length"), dealt(columns).alias("column"), copied(rows).alias("row"))

    def cell(asked: pa.Table, held: pa.Table) -> pa.Table:
        anchors, vectors = Vectors.of(asked), Vectors.of(held)
        low, high = ([np.array(w, float) for w in asked.column(c).to_pylist()] for c in ("low", "high"))
        a, window, v, score = fill_windows(anchors, low, high, vectors, k, same_label)
        return pa.table({
            "anchor_id": anchors.ids[a], "window": pa.array(window, pa.int32()), "vec_id": vectors.ids[v], "score": score,
        })

    asked = asked.toDF(*asked.columns)  # columns of its own, as anchors are derived from vectors
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(cell, "anchor_id long, window int, vec_id long, score long")
    ranked = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
    lowest: int = 50, highest: int = 95, scale: int = 256,
) -> DataFrame:
    """Hard negatives for the rows of (vec_id, embedding, label) that `is_anchor` chooses.

    A component x counts as floor(scale * x); scores are inner products of these
    integers, ties go to the smaller vec_id. An anchor's positives are its
    `positives` best vectors of the same label; for each, the `negatives` best of
    other labels that score from `lowest` to `highest` percent of the positive's
    score are returned: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score.

    Rows with a null id, label or vector or a null or non-finite component take no
    part, and vectors of different length don't meet. Of repeated ids every row is
    a candidate; an anchor's id is asked for once, with its smallest vector.
    """
    spark = vectors.sparkSession
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    usable = vectors.where(f"vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL AND {finite}").select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), is_anchor.alias("asks"),
        F.expr(f"transform(embedding, x -> double(floor({scale} * double(x))))").alias("x"),
    )
    anchors = usable.where("asks").groupBy("vec_id").agg(F.min(F.struct("x", "label")).alias("v")).select("vec_id", "v.label", "v.x")
    counts = usable.agg(F.count_if("asks"), F.count("*")).first()
    everything = [F.array(F.lit(sign * float("inf"))) for sign in (-1, 1)]
    path = fresh_path(spark, "positives")
    _best(anchors.withColumns(dict(zip(("low", "high"), everything))), usable, counts, positives, True).write.parquet(path)
    found = spark.read.parquet(path)
    # Percentages in decimals: exact, and without overflow.
    share = lambda percent: F.col("score").cast("decimal(20,0)") * percent / 100
    listed = found.select(
        F.col("anchor_id").alias("vec_id"),
        F.struct("rank", F.ceil(share(lowest)).cast("double").alias("low"), F.floor(share(highest)).cast("double").alias("high")).alias("w"),
    ).groupBy("vec_id").agg(F.array_sort(F.collect_list("w")).alias("w"))  # `positives` at most
    asked = anchors.join(listed, "vec_id").select("vec_id", "label", "x", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    hard = _best(asked, usable, counts, negatives, False).select(
        "anchor_id", (F.col("window") + 1).alias("positive"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    known = found.select("anchor_id", F.col("rank").alias("positive"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(known, ["anchor_id", "positive"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
