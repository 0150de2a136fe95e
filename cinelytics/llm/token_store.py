"""Tokenised corpora as packed blocks of token ids.

A store is a Parquet table of segments in document order. A segment's payload
is a patched frame-of-reference encoding: ids are cut into blocks, each block
stores its minimum, packs the differences at a width that covers most of them
and keeps the rest in an exception list. The payload begins with an index of
the blocks' byte positions, so any range of ids is read without the others.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelytics.llm.text import once_per_stage, slices

BLOCK = 4096
COVERED = 0.95  # share of a block's ids that the packed width must hold
SEGMENT_TOKENS = 1 << 20
MAGIC = b"PFR1"
HEADER = struct.Struct("<4sIQ")
BLOCK_HEADER = struct.Struct("<IBH")

SEGMENTS = (
    "part int, segment int, part_start long, n_tokens long, "
    "doc_ids array<bigint>, doc_tokens array<bigint>, payload binary"
)


def pack_block(ids: np.ndarray) -> bytes:
    """One block: minimum, width and exception count; packed differences; exceptions."""
    low = int(ids.min())
    deltas = (ids - low).astype("<u4")
    widths = np.bincount(np.frexp(deltas.astype(np.float64))[1], minlength=33)
    width = int(np.searchsorted(np.cumsum(widths), COVERED * len(ids)))
    outliers = np.flatnonzero(deltas >> width) if width < 32 else np.empty(0, np.int64)
    bits = np.unpackbits(deltas.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return b"".join((
        BLOCK_HEADER.pack(low, width, len(outliers)),
        np.packbits(bits, bitorder="little").tobytes(),
        outliers.astype("<u2").tobytes(),
        deltas[outliers].astype("<u4").tobytes(),
    ))


def unpack_block(data: memoryview, n: int) -> np.ndarray:
    low, width, outliers = BLOCK_HEADER.unpack_from(data)
    at = BLOCK_HEADER.size
    packed = np.frombuffer(data, np.uint8, (n * width + 7) // 8, at)
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=n * width, bitorder="little").reshape(n, width)
    deltas = np.packbits(bits, axis=1, bitorder="little").reshape(-1).view("<u4").copy()
    at += len(packed)
    where = np.frombuffer(data, "<u2", outliers, at)
    deltas[where] = np.frombuffer(data, "<u4", outliers, at + 2 * outliers)
    return deltas + np.uint32(low)


def pack(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids: header, byte position of each block, blocks."""
    blocks = [pack_block(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    starts = np.cumsum([0] + [len(b) for b in blocks]).astype("<u8")
    return b"".join((HEADER.pack(MAGIC, BLOCK, len(ids)), starts.tobytes(), *blocks))


def unpack(payload: bytes, begin: int = 0, end: int | None = None) -> np.ndarray:
    """Ids from position `begin` up to `end`, decoding only the blocks that hold them."""
    magic, block, total = HEADER.unpack_from(payload)
    if magic != MAGIC:
        raise ValueError("not a packed token segment")
    end = total if end is None else min(end, total)
    if begin >= end:
        return np.empty(0, np.uint32)
    n_blocks = -(-total // block)
    starts = np.frombuffer(payload, "<u8", n_blocks + 1, HEADER.size)
    base = HEADER.size + starts.nbytes
    first, last = begin // block, (end - 1) // block
    view = memoryview(payload)
    ids = [
        unpack_block(view[base + int(starts[b]) : base + int(starts[b + 1])], min(block, total - b * block))
        for b in range(first, last + 1)
    ]
    return np.concatenate(ids)[begin - first * block : end - first * block]


class PieceEncoder:
    """Encodes whole texts with a `tokenizers` file, remembering the pieces it has met.

    A byte-level vocabulary splits texts before single spaces and around line
    breaks, so a text's ids are those of its pieces in order. New pieces are
    encoded together, one per line. Texts with white space beyond ASCII or with
    special tokens are given to the tokenizer as they are.
    """

    PIECES = re.compile(r" ?[^ \t-\r]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]")
    OTHER_SPACE = r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
    REMEMBERED = 150_000  # pieces; beyond that those not met since the last time are forgotten
    LINES = 500

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([self.OTHER_SPACE, *special]))
        self.line_break = self._ids("\n")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, pieces: list[str]) -> None:
        words = [p for p in pieces if not p.isspace()]
        lines = [words[i : i + self.LINES] for i in range(0, len(words), self.LINES)]
        joined = self.tokenizer.encode_batch_fast(["\n".join([*x, ""]) for x in lines], add_special_tokens=False)
        for line, encoding in zip(lines, joined):
            ids = np.array(encoding.ids, "<u4")
            ends = np.flatnonzero(ids == self.line_break[0])
            if len(self.line_break) == 1 and len(ends) == len(line):
                data, begins = ids.tobytes(), [0, *(4 * ends + 4).tolist()]
                self.known.update((p, data[a : b - 4]) for p, a, b in zip(line, begins, begins[1:]))
        for piece in pieces:
            if piece not in self.known:
                self.known[piece] = self._ids(piece).tobytes()

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        pieces = [None if self.whole.search(t) else self.PIECES.findall(t) for t in texts]
        if len(self.known) > self.REMEMBERED:
            self.known, self.older = {}, self.known
        missing = set().union(*(p for p in pieces if p)).difference(self.known)
        again = missing & self.older.keys()
        self.known.update((p, self.older[p]) for p in again)
        self._learn(list(missing - again))
        return [
            self._ids(t) if p is None else np.frombuffer(b"".join(map(self.known.__getitem__, p)), "<u4")
            for t, p in zip(texts, pieces)
        ]


def stored_order() -> tuple[Column, ...]:
    """The order in which a table read from Parquet files was written, for `write_store`."""
    return F.col("_metadata.file_name"), F.col("_metadata.row_index")


def write_store(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, order: tuple[Column, ...] | None = None
) -> None:
    """Encode every text of `docs` (doc_id, text) and write a token store to the new folder `path`.

    Documents follow each other by ascending `order` (default: doc_id; null
    first; equal ones by text), each ended by `end_id`. A null text is empty.
    Other columns are ignored. Work is cut by ranges of `order`, so no task sees
    the whole corpus.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = once_per_stage(PieceEncoder, tokenizer_file), TaskContext.get().partitionId()
        doc_ids: list[int | None] = []
        chunks: list[np.ndarray] = []
        segment, start, held = 0, 0, 0

        def flush() -> pa.RecordBatch:
            row = [part, segment, start, held, doc_ids, [len(c) for c in chunks], pack(np.concatenate(chunks))]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["part", "segment", "part_start", "n_tokens", "doc_ids", "doc_tokens", "payload"]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(texts)):
                doc_ids.append(doc_id)
                chunks.append(np.append(ids, np.uint32(end_id)))
                held += len(chunks[-1])
                if held >= SEGMENT_TOKENS:
                    yield flush()
                    segment, start, held, doc_ids, chunks = segment + 1, start + held, 0, [], []
        if chunks:
            yield flush()

    order = order or (F.col("doc_id"),)
    keys = [f"order_{i}" for i in range(len(order))]
    (
        docs.select("doc_id", "text", *(column.alias(key) for key, column in zip(keys, order)))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys, "text")
        .select("doc_id", "text")
        .mapInArrow(encode, SEGMENTS)
        .write.parquet(path)
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: its first token's position in the store, length and checksum.

    Columns: doc_id, start, n_tokens, ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers). An empty store gives no rows.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["payload"]).astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch({
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "begin": pa.array(starts + row["part_start"], pa.int64()),
                    "n_tokens": pa.array(row["doc_tokens"], pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                })

    stored = spark.read.parquet(path)
    # One row per writing task: the tokens of all tasks with smaller ids.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset"))
    documents = stored.mapInArrow(decode, "part int, doc_id long, begin long, n_tokens long, ids_crc32 long")
    return documents.join(offsets, "part").select(
        "doc_id", (F.col("offset") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32"
    )
