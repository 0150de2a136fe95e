"""Finding test items that leaked into training documents, through spaced seeds.

A seed hashes the words at fixed positions of a mask and ignores those between,
so it survives substituted words there. Documents and test items that share a
seed are compared word by word around it.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.rolling import mixed, word_hashes
from cinelytics.llm.text import slices, utf8

OVERLAP = 13
SIMILARITY = 0.8
FILTER_BITS = 1 << 25

# Word positions that count. Between them these masks hit every stretch of
# OVERLAP words with up to two substitutions, wherever those are.
MASKS = ((0, 1, 2, 3, 4, 6), (0, 2, 3, 7, 8, 9))


def short_masks(length: int) -> list[tuple[int, ...]]:
    """Masks for items of `length` words, fewer than OVERLAP, laid at their first word.

    The words are cut into two parts more than may be substituted; some two parts
    are then untouched, and each mask is a pair of parts. Where nothing may be
    substituted the one mask is the whole item.
    """
    changed = length - math.ceil(SIMILARITY * length)
    if not changed:
        return [tuple(range(length))]
    parts = np.array_split(np.arange(length), changed + 2)
    return [tuple(np.concatenate(pair).tolist()) for pair in itertools.combinations(parts, 2)]


def _seeds(column: pa.Array, short: Sequence[int], items: bool, keep=None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, seed, surrounding word hashes) of every mask position of a batch of texts.

    `short` has the lengths of short items whose masks are used too. `items`: the
    texts are test items, so each has the masks of its own length only. `keep`
    chooses seeds before their surroundings are gathered. Surroundings are
    OVERLAP - 1 words on each side; places beyond the text are 0.
    """
    hashes, text = word_hashes(utf8(column))
    sizes = np.bincount(text, minlength=1)
    first = np.diff(text, prepend=-1) != 0
    found = []
    masks = [(0, mask) for mask in MASKS] + [(length, mask) for length in short for mask in short_masks(length)]
    for m, (length, mask) in enumerate(masks):
        reach = length - 1 if length else mask[-1]
        n = len(hashes) - reach
        if n <= 0:
            continue
        seed = np.full(n, m + 1 if not length else length << 32 | mask[0] << 16 | mask[-1], np.uint64)
        for i in mask:
            seed = mixed(seed + hashes[i : i + n])
        inside = text[:n] == text[reach:]
        if items:
            own = sizes[text[:n]]
            inside &= (own == length) & first[:n] if length else own >= OVERLAP
        at = np.flatnonzero(inside if keep is None else inside & keep(seed))
        found.append((at, seed[at]))
    at = np.concatenate([a for a, _ in found]) if found else np.empty(0, np.int64)
    seed = np.concatenate([s for _, s in found]) if found else np.empty(0, np.uint64)
    around = at[:, None] + np.arange(1 - OVERLAP, OVERLAP)
    bounded = np.clip(around, 0, max(0, len(hashes) - 1))
    same_text = (bounded == around) & (text[bounded] == text[at][:, None]) if len(at) else bounded > 0
    words = np.where(same_text, (hashes[bounded] >> np.uint64(33)) + np.uint64(1), 0) if len(at) else around
    return text[at], seed, words.astype("<u4")


def _seed_rows(table: DataFrame, key: str, short: Sequence[int], keep_bits=None) -> DataFrame:
    """(key, seed, words) of test items; with `keep_bits`, of documents, only seeds that the filter knows."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if keep_bits is None else np.frombuffer(keep_bits.value, np.uint8)
        keep = None if known is None else lambda s: _known(known, s) & _known(known, s >> np.uint64(32))
        for batch in slices(batches):
            text, seed, words = _seeds(batch.column("text"), short, keep is None, keep)
            yield pa.record_batch(
                [batch.column(key).take(pa.array(text)), pa.array(seed.view(np.int64)), pa.array([w.tobytes() for w in words], pa.binary())],
                [key, "seed", "words"],
            )

    key_type = table.schema[key].dataType.simpleString()
    return table.select(key, "text").mapInArrow(rows, f"{key} {key_type}, seed long, words binary")


def _known(bits: np.ndarray, seed: np.ndarray) -> np.ndarray:
    place = seed & np.uint64(FILTER_BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 != 0


def _filter(seeds: DataFrame) -> bytes:
    """A Bloom filter of the seeds: FILTER_BITS bits, whatever their number."""
    places = F.explode(F.array("seed", F.shiftrightunsigned("seed", 32))).alias("place")
    cells = (
        seeds.select(places)
        .select(F.col("place").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("place"))
        .groupBy(F.shiftright("place", 5).cast("int").alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 31 AS int))")).alias("bits"))
        .toArrow().to_pandas()
    )
    table = np.zeros(FILTER_BITS // 32, "<u4")
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return table.tobytes()


def leaks(docs: DataFrame, tests: DataFrame, least_words: int = 1) -> DataFrame:
    """Pairs of a document and a test item it holds a passage of: (doc_id, item_id, matched).

    A passage is OVERLAP aligned words (the whole item, if that is shorter) of
    which SIMILARITY or more are equal; `matched` is the most equal words found
    in one. Items of fewer than `least_words` words, null and empty ones never match. Repeated rows give one pair. Only a filter of fixed size is
    broadcast; document seeds that pass it meet the items' seeds in a join.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    tests = tests.where(words >= least_words)
    short = sorted(r["n"] for r in tests.select(words.alias("n")).where(F.col("n") < OVERLAP).distinct().collect())
    item_seeds = _seed_rows(tests, "item_id", short).checkpoint()
    keep = docs.sparkSession.sparkContext.broadcast(_filter(item_seeds))
    doc_seeds = _seed_rows(docs, "doc_id", short, keep)
    met = doc_seeds.join(item_seeds.withColumnRenamed("words", "item_words"), "seed")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            doc, item = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").reshape(-1, 2 * OVERLAP - 1)
                for c in ("words", "item_words")
            )
            equal = np.cumsum(np.pad((doc == item) & (item != 0), ((0, 0), (1, 0))), axis=1)
            held = np.cumsum(np.pad(item != 0, ((0, 0), (1, 0))), axis=1)
            equal, held = (x[:, OVERLAP:] - x[:, :-OVERLAP] for x in (equal, held))
            # A window that leaves the item counts only if the item has no longer one.
            equal = np.where(held == held.max(axis=1, keepdims=True), equal, 0)
            matched = equal.max(axis=1)
            leaked = np.flatnonzero(matched >= SIMILARITY * held.max(axis=1))
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(leaked)), batch.column("item_id").take(pa.array(leaked)), pa.array(matched[leaked], pa.int32())],
                ["doc_id", "item_id", "matched"],
            )

    types = ", ".join(f"{c} {met.schema[c].dataType.simpleString()}" for c in ("doc_id", "item_id"))
    return (
        met.select("doc_id", "item_id", "words", "item_words")
        .mapInArrow(verify, f"{types}, matched int")
        .groupBy("doc_id", "item_id")
        .agg(F.max("matched").alias("matched"))
    )


def without_leaks(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """The documents that hold no passage of a test item, with all their columns. Rows without doc_id stay."""
    return docs.join(leaks(docs, tests).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
