"""SimHash near-duplicates: fingerprints, links within a few bits, and their groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.text import slices, utf8, words
from cinelytics.operators.graph import components
from cinelytics.session import fresh_path

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if more than half of the shingles' XXH64 values have it.

    Shingles count as often as they occur. A text with fewer words is one
    shingle; a text without words has fingerprint 0.
    """
    tokens = words(text)
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    begins = ends - [len(t) + 1 for t in tokens]
    last = max(0, len(tokens) - shingle_words)
    spans = zip(begins[: last + 1].tolist(), (ends[-(last + 1) :] - 1).tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): every document's fingerprint as a signed 64-bit integer. Null text is empty."""

    def batch_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(t, shingle_words) for t in utf8(batch.column("text"))]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fp"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batch_fingerprints, f"doc_id {id_type}, fp long")


def segments(max_bits: int) -> list[tuple[int, int, int]]:
    """(first bit, bits, radius) of each segment of a fingerprint.

    If two fingerprints differ by more than its radius in every segment, they
    differ by the sum of (radius + 1) at least; three segments whose sum exceeds
    `max_bits` therefore miss no pair.
    """
    radii = [(max_bits + 1 + i) // 3 - 1 for i in (2, 1, 0)]
    return [(0, 21, radii[0]), (21, 21, radii[1]), (42, 22, radii[2])]


def links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of `node` in (node, fp), with different fp, that differ in `max_bits` bits or fewer.

    Fingerprints are tabled by each segment's value. Probes enumerate the
    segment's Hamming ball, setting bits only: of two values one bit apart,
    one reaches the other that way. Beyond one bit, bits are also cleared.
    Table matches are verified on all 64 bits. A pair may come more than once.
    The probes outnumber the nodes by far, which Spark's size estimates don't
    see, so the join asks for a shuffle instead of a broadcast.
    """
    tables, probes = [], []
    for i, (first, width, radius) in enumerate(segments(max_bits)):
        if radius < 0:
            continue
        value = F.shiftrightunsigned("fp", first).bitwiseAND(F.lit((1 << width) - 1))
        key = value.bitwiseOR(F.lit(i << 32))
        tables.append(F.array(key))
        ball = F.array(key)
        for _ in range(radius):
            near = F.transform(ball, lambda k: _flipped(k, width, setting=radius == 1))
            ball = F.array_distinct(F.concat(ball, F.flatten(near)))
        probes.append(ball)
    table = nodes.select("node", "fp", F.explode(F.concat(*tables)).alias("key"))
    probe = nodes.select(
        F.col("node").alias("other"), F.col("fp").alias("other_fp"), F.explode(F.concat(*probes)).alias("key")
    )
    differing = F.bit_count(F.col("fp").bitwiseXOR(F.col("other_fp")))
    return table.hint("merge").join(probe, "key").where(differing.between(1, max_bits)).select(
        F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")
    )


def _flipped(key, width: int, setting: bool):
    """The key with each one of its lowest `width` bits flipped (`setting`: only those that are 0)."""
    bits = F.array(*[F.lit(1 << b) for b in range(width)])
    if setting:
        bits = F.filter(bits, lambda b: key.bitwiseAND(b) == 0)
    return F.transform(bits, lambda b: key.bitwiseXOR(b))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns (doc_id, fingerprint as 16 hex digits, component_id: the smallest
    doc_id of the group). Equal fingerprints are one node, so copies cost no
    pairs. Rows without doc_id keep their group's component_id and never name
    one; repeated rows are returned as often as they come.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("node"))
    roots = components(links(nodes.where("node IS NOT NULL"), max_bits))
    labelled = nodes.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return prints.join(labelled, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of every near-duplicate group: the one with the smallest doc_id, else one without.

    Rows are told apart by a number that is saved with them, so unlike rows stay
    whether their doc_id is null or shared. Survivors are chosen among ids and
    fingerprints; the texts are only filtered.
    """
    path = fresh_path(docs.sparkSession, "numbered_documents")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    saved = docs.sparkSession.read.parquet(path)
    groups = near_duplicate_groups(saved.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words, max_bits)
    named = groups.select(F.col("doc_id").alias("row"), "component_id").join(saved.select("row", "doc.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = named.groupBy("component_id").agg(first.alias("row")).select("row")
    return saved.join(kept, "row", "left_semi").select("doc.*")
