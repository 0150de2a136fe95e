"""Removing passages that occurred before, to the byte.

Every `LENGTH`-byte string of the corpus is a suffix cut at that depth, and
equal ones are repeats. They are sorted by most significant digits, each pass
over what the one before left undecided:

1. An anchor, the string's least-hashed part, is the first digit. Neighbouring
   strings with one anchor form a chunk, so a chunk is one row of the sort.
2. Inside an anchor, chunks sort by their whole content. Repeated chunks are
   decided: all their strings came before. Anchors met once are decided too.
3. Only chunks that share an anchor but differ are opened into single strings,
   which are grouped by content.

Contents are compared by 128 bits of hash, single strings by 96.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.rolling import RangeHashes
from cinelytics.llm.text import slices, utf8
from cinelytics.session import fresh_path

LENGTH = 100
ANCHOR = 50
HOT_SHARE = 64  # one document in so many is looked at for very common anchors
HOT_TIMES = 30
HOT_ANCHORS = 10_000
TILE = 1 << 19  # bytes of text whose hashes a task holds at once
POSITION_BITS = np.uint64(24)


def _tiles(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts side by side in arrays of about TILE bytes: (bytes, text indices, their places, offsets in the text).

    A longer text is cut into tiles that overlap by `length` - 1 bytes, so each string lies in one tile.
    """
    parts: list[tuple[int, int, bytes]] = []
    held = 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), TILE):
            piece = text[at : at + TILE + length - 1]
            if len(piece) >= length:
                parts.append((i, at, piece))
                held += len(piece)
            if held >= TILE:
                yield _joined(parts)
                parts, held = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts):
    sizes = np.array([len(p) for _, _, p in parts])
    return (
        np.frombuffer(b"".join(p for _, _, p in parts), np.uint8),
        np.array([i for i, _, _ in parts]), np.cumsum(sizes) - sizes, np.array([at for _, at, _ in parts]),
    )


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbouring keys."""
    done = 1
    while done < width:
        step = min(done, width - done)
        keys = np.minimum(keys[:-step], keys[step:])
        done += step
    return keys


def _chunks(texts: list[bytes], length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text index, first string's offset, strings, anchor hash, content hash) of every chunk."""
    for data, index, places, offsets in _tiles(texts, length):
        hashes = RangeHashes(data)
        keys = hashes.every(anchor)
        numbered = (keys >> POSITION_BITS << POSITION_BITS) | np.arange(len(keys), dtype=np.uint64)
        chosen = _least(numbered, length - anchor + 1) & np.uint64((1 << int(POSITION_BITS)) - 1)
        ends = np.append(places[1:], len(data))
        part = np.repeat(np.arange(len(places)), ends - places)[: len(chosen)]
        first = np.flatnonzero((np.diff(chosen, prepend=np.uint64(1 << 40)) != 0) | (np.diff(part, prepend=-1) != 0))
        last = np.append(first[1:], len(chosen)) - 1
        last = np.minimum(last, ends[part[first]] - length)
        inside = last >= first
        first, last = first[inside], last[inside]
        content = RangeHashes(data, seed=1)(first, last + length)
        yield index[part[first]], first - places[part[first]] + offsets[part[first]], last - first + 1, keys[chosen[first]], content


def chunks(docs: DataFrame, length: int, anchor: int, common=None) -> DataFrame:
    """(anchor, content, doc_id, place): the corpus as rows for the first two passes.

    `place` holds the first string's offset, the number of strings and whether
    the anchor is in `common` (a broadcast sorted array), see `_place`.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot = np.empty(0, np.int64) if common is None else common.value
        for batch in batches:
            for text, start, strings, key, content in _chunks(utf8(batch.column("text")), length, anchor):
                key = key.view(np.int64)
                place = (start * length + strings) * 2 + np.isin(key, hot)
                yield pa.record_batch(
                    [pa.array(key), pa.array(content.view(np.int64)), batch.column("doc_id").take(pa.array(text)), pa.array(place)],
                    ["anchor", "content", "doc_id", "place"],
                )

    return docs.mapInArrow(rows, "anchor long, content long, doc_id long, place long")


def common_anchors(docs: DataFrame, length: int, anchor: int) -> np.ndarray:
    """Anchors so frequent that their chunks are dealt over many tasks, from a share of the documents.

    This only places rows: what is removed doesn't depend on it.
    """
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(HOT_SHARE)) == 0)
    counted = chunks(some, length, anchor).groupBy("anchor").count().where(F.col("count") >= HOT_TIMES)
    return np.sort(counted.orderBy(F.desc("count")).limit(HOT_ANCHORS).toArrow().to_pandas()["anchor"].to_numpy(np.int64))


def undecided(sorted_batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sort out chunks in (anchor, content, doc_id, place) order.

    Yields chunks that repeat an earlier one (`repeated`) and the first of each
    content that shares its anchor with another. A common anchor may have other
    contents in other tasks, so all its contents are undecided. One row is kept
    between batches, however long a group is.
    """
    before = None  # the last row's anchor and content
    contents = 0  # of the open anchor so far
    alone: pa.RecordBatch | None = None  # the open anchor's only content, while it has no other

    def marked(batch: pa.RecordBatch, rows: np.ndarray, repeated: bool) -> pa.RecordBatch:
        place = batch.column("place").to_numpy()[rows] // 2
        return pa.record_batch({
            "doc_id": batch.column("doc_id").take(pa.array(rows)), "start": place // length,
            "strings": place % length, "repeated": np.full(len(rows), repeated),
        })

    for batch in sorted_batches:
        if not batch.num_rows:
            continue
        anchor, content, place = (batch.column(c).to_numpy() for c in ("anchor", "content", "place"))
        last_anchor, last_content = before or (~anchor[0], 0)
        new_anchor = anchor != np.append(last_anchor, anchor[:-1])
        new_content = new_anchor | (content != np.append(last_content, content[:-1]))
        group = np.cumsum(new_anchor)  # 0: the anchor left open by the batch before
        firsts = np.flatnonzero(new_content)
        count = np.bincount(group[firsts], minlength=group[-1] + 1)
        count[0] += contents
        shared = count > 1
        shared[group[place % 2 == 1]] = True
        if alone is not None and shared[0]:
            yield marked(alone, np.zeros(1, np.int64), False)
        if shared[0] or group[-1]:
            alone = None
        newest = firsts[group[firsts] == group[-1]]
        if not shared[-1] and len(newest):
            alone = batch.slice(int(newest[0]), 1)
        yield marked(batch, firsts[shared[group[firsts]]], False)
        yield marked(batch, np.flatnonzero(~new_content), True)
        before, contents = (anchor[-1], content[-1]), int(count[-1])


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Hashes and places of the single strings of undecided chunks."""
    for batch in slices(batches):
        doc_ids = batch.column("doc_id").to_numpy()
        parts: list[tuple[int, int, bytes]] = []
        held = 0
        for row, (text, marks) in enumerate(zip(batch.column("text").to_pylist(), batch.column("marks").to_pylist())):
            for begin, end in _runs([m for m in marks if not m["repeated"]]):
                for at in range(begin, end, TILE):
                    parts.append((row, at, text[at : min(at + TILE, end) + length - 1]))
                    held += len(parts[-1][2])
                    if held > TILE:
                        yield _hashed(parts, doc_ids, length)
                        parts, held = [], 0
        if parts:
            yield _hashed(parts, doc_ids, length)


def _hashed(parts: list[tuple[int, int, bytes]], doc_ids: np.ndarray, length: int) -> pa.RecordBatch:
    data, rows, places, offsets = _joined(parts)
    strings = np.array([len(p) for _, _, p in parts]) - length + 1
    step = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    at = np.repeat(places, strings) + step
    return pa.record_batch({
        "high": RangeHashes(data, 2).every(length)[at].view(np.int64),
        "low": RangeHashes(data, 3).every(length)[at].astype(np.uint32).view(np.int32),
        "doc_id": np.repeat(doc_ids[rows], strings), "start": np.repeat(offsets, strings) + step,
    })


def _runs(marks: list[dict]) -> list[tuple[int, int]]:
    """Sorted, joined [begin, end) ranges of string offsets."""
    runs: list[list[int]] = []
    for begin, end in sorted((m["start"], m["start"] + m["strings"]) for m in marks):
        if runs and begin <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([begin, end])
    return [tuple(r) for r in runs]


def remove_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Cut out every byte under a `length`-byte string that also starts earlier.

    Returns doc_id, kept (the bytes left, joined), n_bytes (before) and removed:
    sorted [begin, end) byte ranges that don't touch. Earlier means a smaller
    doc_id, or the same document and an earlier start; strings never cross
    documents and are judged on the input. A null text is empty. Every row is
    returned: rows without doc_id come first, and rows that share one are
    documents of their own, ordered by text.
    """
    spark = docs.sparkSession
    docs = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        F.col("doc_id").cast("long").alias("given"),
    )
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").limit(1).count():
        in_order = docs.repartitionByRange("given").sortWithinPartitions("given", "text")
        docs = in_order.withColumn("doc_id", F.monotonically_increasing_id()).checkpoint()
    # None is null by now. Saying so lets both joins with texts below share one shuffle.
    docs = docs.where("doc_id IS NOT NULL")
    common = spark.sparkContext.broadcast(common_anchors(docs, length, anchor))
    is_common = F.col("place") % 2 == 1
    marks_path = fresh_path(spark, "repeat_marks")
    (
        chunks(docs, length, anchor, common)
        .repartition("anchor", F.when(is_common, F.pmod("doc_id", F.lit(256))))
        .sortWithinPartitions("anchor", "content", "doc_id", "place")
        .mapInArrow(lambda b: undecided(b, length), "doc_id long, start long, strings long, repeated boolean")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "strings", "repeated")).alias("marks"))
        .write.parquet(marks_path)
    )
    marks = spark.read.parquet(marks_path)
    # Spark deletes the chunks' shuffle files, by far the largest, once the driver's JVM drops what named them.
    spark.sparkContext._jvm.System.gc()
    opened = docs.join(marks.where("exists(marks, m -> NOT m.repeated)"), "doc_id")
    firsts = (
        opened.mapInArrow(lambda b: _strings(b, length), "high long, low int, doc_id long, start long")
        .groupBy("high", "low")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"))
        .groupBy("first.doc_id")
        .agg(F.collect_list("first.start").alias("firsts"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            marks, firsts = (batch.column(c).to_pylist() for c in ("marks", "firsts"))
            removed = [_covered(m or [], f or [], len(t), length) for m, f, t in zip(marks, firsts, texts)]
            kept = []
            for text, spans in zip(texts, removed):
                edges = [0, *(e for span in spans for e in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.record_batch(
                [batch.column("given"), pa.array(kept, pa.binary()), pa.array(map(len, texts), pa.int64()), pa.array(removed, pa.list_(pa.list_(pa.int64())))],
                ["doc_id", "kept", "n_bytes", "removed"],
            )

    return (
        docs.join(marks, "doc_id", "left")
        .join(firsts, "doc_id", "left")
        .mapInArrow(cut, "doc_id long, kept binary, n_bytes long, removed array<array<bigint>>")
    )


def _covered(marks: list[dict], firsts: list[int], size: int, length: int) -> list[list[int]]:
    """Bytes under a repeated string: those of repeated chunks, and opened strings that aren't the first."""
    if not marks:
        return []
    change = np.zeros(size + 2, np.int32)
    opened = np.zeros(size + 1, bool)
    for m in marks:
        if m["repeated"]:
            change[m["start"]] += 1
            change[m["start"] + m["strings"]] -= 1
        else:
            opened[m["start"] : m["start"] + m["strings"]] = True
    opened[firsts] = False
    repeated = np.flatnonzero((np.cumsum(change[:-1]) > 0) | opened)
    cover = np.zeros(size + 1, np.int32)
    np.add.at(cover, repeated, 1)
    np.subtract.at(cover, repeated + length, 1)
    edges = np.flatnonzero(np.diff(np.cumsum(cover) > 0, prepend=False, append=False))
    return edges.reshape(-1, 2).tolist()
