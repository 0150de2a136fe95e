"""Held-out errors of many ALS models, with each model's iterations run only once.

A model of 15 iterations passes through those of 4 and 10 with the same rank,
regularisation and seed, so one path gives the errors of all three. Ratings are
cut once into blocks of users and blocks of movies, which all paths share. In
each iteration a task gets the factors that its blocks need, each factor once, and
solves them one after the other.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Factors are sent to every task that needs them, so fewer tasks send less; paths run
# at once keep the other cores busy. A task holds all its ratings only while they are
# cut (13 bytes each), later one block of them at a time.
MIN_TASKS = 2
RATINGS_PER_TASK = 32_000_000
RATINGS_PER_BLOCK = 4_000_000
# Sizes of the steps in which a block is solved, which bound the memory for its equations.
IDS_AT_ONCE = 1 << 14
RATINGS_AT_ONCE = 1 << 13


class Block(NamedTuple):
    """The ratings of one block of users (or movies), its `ids` ascending.

    `others` are positions among the movies (or users) that the block's task has
    ratings with, ordered by their block and id, as their factors arrive.
    """

    number: int
    ids: np.ndarray
    starts: np.ndarray  # where each id's training ratings begin, and the end of the last
    others: np.ndarray
    ratings: np.ndarray
    held_out: tuple[np.ndarray, np.ndarray, np.ndarray]  # position in ids, in others, rating
    needed: list[np.ndarray]  # for each task of the other side, positions of the ids that it needs


def block_of(ids: np.ndarray, n_blocks: int) -> np.ndarray:
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return (mixed % np.uint64(n_blocks)).astype(np.int64)


def make_block(
    number: int, n_blocks: int, own: np.ndarray, other: np.ndarray, rating: np.ndarray, train: np.ndarray,
    other_ids: np.ndarray | None = None, n_tasks: int = 1,
) -> Block:
    """A block from its ratings; `other_ids` are those of its whole task, ascending (default: of the block)."""
    ids, row = np.unique(own, return_inverse=True)
    other_ids = np.unique(other) if other_ids is None else other_ids
    column = np.searchsorted(other_ids, other)
    blocks = block_of(other_ids, n_blocks)
    place = np.empty(len(other_ids), np.int32)
    place[np.argsort(blocks, kind="stable")] = np.arange(len(other_ids), dtype=np.int32)
    tasks = (blocks % n_tasks)[column]
    needed = [np.unique(row[tasks == task]).astype(np.int32) for task in range(n_tasks)]
    row, column = row.astype(np.int32), place[column]
    order = np.flatnonzero(train)
    order = order[np.argsort(row[order], kind="stable")]
    starts = np.concatenate(([0], np.cumsum(np.bincount(row[order], minlength=len(ids)))))
    held_out = row[~train], column[~train], rating[~train]
    return Block(number, ids, starts, column[order], rating[order], held_out, needed)


def solve(block: Block, factors: np.ndarray, reg_param: float) -> np.ndarray:
    """The block's factors that fit its training ratings best, given those of the other side.

    As in MLlib, the penalty of an id grows with its number of ratings. An id
    without training ratings gets NaN.
    """
    rank = factors.shape[1]
    solved = np.full((len(block.ids), rank), np.nan, np.float32)
    for first in range(0, len(block.ids), IDS_AT_ONCE):
        starts = block.starts[first : first + IDS_AT_ONCE + 1]
        counts = np.diff(starts)
        system, target = np.zeros((len(counts), rank, rank)), np.zeros((len(counts), rank))
        for begin in range(starts[0], starts[-1], RATINGS_AT_ONCE):
            end = min(begin + RATINGS_AT_ONCE, starts[-1])
            x = factors[block.others[begin:end]].astype(np.float64)
            # Each id's part of these ratings; an active one goes on in the next step.
            low, high = np.searchsorted(starts, (begin, end - 1), "right") - 1
            ids = low + np.flatnonzero(counts[low : high + 1])
            runs = np.maximum(starts[ids], begin) - begin
            system[ids] += np.add.reduceat(x[:, :, None] * x[:, None, :], runs)
            target[ids] += np.add.reduceat(x * block.ratings[begin:end, None], runs)
        rated = np.flatnonzero(counts)
        system[:, range(rank), range(rank)] += reg_param * counts[:, None]
        solved[first + rated] = np.linalg.solve(system[rated], target[rated][:, :, None])[:, :, 0]
    return solved


def squared_error(block: Block, own: np.ndarray, others: np.ndarray) -> tuple[float, int]:
    """Sum over the block's held-out ratings whose user and movie both have factors, and their number."""
    total, n = 0.0, 0
    for begin in range(0, len(block.held_out[0]), RATINGS_AT_ONCE):
        row, column, rating = (a[begin : begin + RATINGS_AT_ONCE] for a in block.held_out)
        score = np.einsum("ij,ij->i", own[row], others[column])
        known = ~np.isnan(score)
        total += float(np.sum((rating[known].astype(np.float64) - score[known]) ** 2))
        n += int(known.sum())
    return total, n


def _received(items: Iterator[tuple]) -> tuple[np.ndarray | None, Iterator[Block]]:
    """The factors sent to a task, in the order of the blocks that sent them, and its blocks, which follow."""
    parts, first = {}, []
    for _, value in items:
        if isinstance(value, Block):
            first.append(value)
            break
        parts[value[0]] = value[1]
    factors = np.concatenate([parts.pop(b) for b in sorted(parts)]) if parts else None
    return factors, itertools.chain(first, (block for _, block in items))


def _sent(block: Block, factors: np.ndarray) -> Iterator[tuple]:
    for to, positions in enumerate(block.needed):
        if len(positions):
            yield to, (block.number, factors[positions])


class RatingBlocks:
    """Training and held-out ratings, cut into blocks of users and of movies and kept for many paths.

    `rows` holds user_id, movie_id (32-bit), rating and train (boolean). Each task
    has every `n_tasks`-th block.
    """

    def __init__(self, rows: DataFrame):
        n_ratings = rows.count()
        self.n_tasks = max(MIN_TASKS, math.ceil(n_ratings / RATINGS_PER_TASK))
        self.n_blocks = self.n_tasks * max(1, math.ceil(n_ratings / self.n_tasks / RATINGS_PER_BLOCK))
        self.users = self._blocks(rows, "user_id", "movie_id")
        self.movies = self._blocks(rows, "movie_id", "user_id")

    def _blocks(self, rows: DataFrame, own: str, other: str) -> RDD:
        n_blocks, n_tasks = self.n_blocks, self.n_tasks
        types = {"own": np.int32, "other": np.int32, "rating": np.float32, "train": np.bool_}

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                blocks = block_of(columns[0], n_blocks)
                for b in np.unique(blocks).tolist():
                    values = [pa.array([c[blocks == b].tobytes()], pa.binary()) for c in columns]
                    yield pa.record_batch([pa.array([b], pa.int32()), *values], ["block", *types])

        def join(pieces: Iterator[tuple]) -> Iterator[tuple]:
            by_block = defaultdict(list)
            for number, values in pieces:
                by_block[number].append(values)
            others = [np.unique(np.frombuffer(b"".join(v[1] for v in values), np.int32)) for values in by_block.values()]
            other_ids = np.unique(np.concatenate(others)) if others else None
            for number in sorted(by_block):
                columns = zip(*by_block.pop(number))
                arrays = [np.frombuffer(b"".join(c), t) for c, t in zip(columns, types.values())]
                yield number, make_block(number, n_blocks, *arrays, other_ids, n_tasks)

        pieces = rows.select(
            F.col(own).cast("int").alias("own"), F.col(other).cast("int").alias("other"),
            F.col("rating").cast("float").alias("rating"), "train",
        ).mapInArrow(cut, "block int, own binary, other binary, rating binary, train binary")
        keyed = pieces.rdd.map(lambda r: (r[0], tuple(r[1:]))).partitionBy(n_tasks, int)
        return keyed.mapPartitions(join, True).persist(StorageLevel.MEMORY_AND_DISK)

    def _start(self, user_factors: DataFrame) -> RDD:
        """The users' first factors, sent to the tasks of movies."""
        n_blocks = self.n_blocks
        rank = user_factors.select(F.size("features")).first()[0]

        def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
            rows = list(rows)
            ids = np.array([r[0] for r in rows], np.int32)
            factors = np.array([r[1] for r in rows], np.float32).reshape(-1, rank)
            blocks = block_of(ids, n_blocks)
            for b in np.unique(blocks).tolist():
                yield b, (b, ids[blocks == b], factors[blocks == b])

        def place(items: Iterator[tuple]) -> Iterator[tuple]:
            parts = defaultdict(list)
            for _, value in items:
                if not isinstance(value, Block):
                    parts[value[0]].append(value[1:])
                    continue
                factors = np.full((len(value.ids), rank), np.nan, np.float32)
                for ids, values in parts.pop(value.number, []):
                    factors[np.searchsorted(value.ids, ids)] = values
                yield from _sent(value, factors)

        first = user_factors.select("id", "features").rdd.mapPartitions(cut).partitionBy(self.n_tasks, int)
        return first.union(self.users).mapPartitions(place).partitionBy(self.n_tasks, int)

    def errors(self, user_factors: DataFrame, reg_param: float, max_iters: Iterable[int]) -> dict[int, float | None]:
        """Held-out RMSE after each number of iterations in `max_iters`, begun from `user_factors` (id, features)."""

        def step(items: Iterator[tuple]) -> Iterator[tuple]:
            factors, blocks = _received(items)
            for block in blocks:
                yield from _sent(block, solve(block, factors, reg_param))

        def judge(items: Iterator[tuple]) -> Iterator[tuple[float, int]]:
            factors, blocks = _received(items)
            for block in blocks:
                yield squared_error(block, solve(block, factors, reg_param), factors)

        found, wanted = {}, set(max_iters)
        sent = self._start(user_factors)
        for done in range(1, max(wanted) + 1):
            # Factors come first, so that a task needs to hold only one block.
            to_users = sent.union(self.movies).mapPartitions(step).partitionBy(self.n_tasks, int)
            at_users = to_users.union(self.users)
            if done in wanted:
                # Later iterations go on from the shuffled factors of this one.
                sums = at_users.mapPartitions(judge).collect()
                n = sum(count for _, count in sums)
                error = math.sqrt(sum(total for total, _ in sums) / n) if n else math.nan
                found[done] = None if math.isnan(error) else error
            sent = at_users.mapPartitions(step).partitionBy(self.n_tasks, int)
        return found

    def unpersist(self) -> None:
        self.users.unpersist()
        self.movies.unpersist()
