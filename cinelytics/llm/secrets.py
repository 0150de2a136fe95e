"""Finding secrets in documents, with a random forest that drops false positives.

Candidates are long tokens with digits, values assigned to a name, and quoted
values after a word like "password". Most are hashes, ids, paths or plain words,
so a forest trained on labelled findings judges each by its shape and surroundings.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.text import slices

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}")
QUOTED = r""""(?:[^"\\\n]|\\.)+"|'(?:[^'\\\n]|\\.)+'|`[^`\n]+`"""
# A value without quotes ends at white space or where the next assignment begins.
ASSIGNED = re.compile(
    rf"""(?<=[\w"'\])}}])[ \t]*(?::=|=>|==?|:(?!//))[ \t]*(?:(?i:bearer|basic|token)[ \t]+)?({QUOTED}|(?:(?![;,&?]["']?[\w.-]+["']?[ \t]*[=:])\S)+)"""
)
IN_QUOTES = re.compile(rf"(?<!\w)(?:{QUOTED})")
AROUND = 48  # characters of surroundings that are looked at on each side
SECRET_WORDS = re.compile(r"(?i)secret|token|passw|passwd|pwd|api.?key|access.?key|private|credential|auth|bearer")
HARMLESS_WORDS = re.compile(r"(?i)commit|sha\d*|md5|checksum|digest|uuid|guid|etag|revision|build|version|image|id$")
PATH = re.compile(r"[/\\][\w.-]*$|://|\w\.\w+$")
KINDS = ("lower", "upper", "digit", "other")
DICTIONARY = 20_000
FEATURES = (
    "length", "digits", "upper", "symbols", "changes", "surprise", "entropy", "hexadecimal",
    "covered", "slashes", "in_path", "assigned", "quoted", "secret_word", "harmless_word",
)


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def features(value: str, before: str, after: str, dictionary: frozenset[str], pairs: dict[str, float]) -> list[float]:
    """Numbers that describe a candidate and the text on both sides, in the order of FEATURES."""
    n = len(value)
    kinds = [_kind(c) for c in value]
    low = value.lower()
    share = [value.count(c) / n for c in set(value)]
    covered, i = 0, 0
    while i < n:  # longest dictionary words from left to right
        step = next((k for k in range(12, 3, -1) if low[i : i + k] in dictionary and i + k <= n), 0)
        covered += step
        i += step or 1
    near = " ".join(re.split(r"[^\w-]+", before)[-4:])
    return [
        float(n), kinds.count(2) / n, kinds.count(1) / n, kinds.count(3) / n,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        -sum(pairs.get(low[i : i + 2], -12.0) for i in range(n - 1)) / max(1, n - 1),
        -sum(p * math.log2(p) for p in share), float(all(c in "0123456789abcdef-" for c in low)),
        covered / n, value.count("/") / n, float(bool(PATH.search(before)) or after[:1] == "/"),
        float(bool(re.search(r"[=:]\s*[\"']?$", before))), float(before.endswith(("'", '"'))),
        float(bool(SECRET_WORDS.search(near))), float(bool(HARMLESS_WORDS.search(near))),
    ]


def language(docs: DataFrame) -> tuple[frozenset[str], dict[str, float]]:
    """The corpus's most frequent words of four letters or more, and log-probabilities of letter pairs in words."""
    counted = (
        docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
        .where(F.length("word") >= 4)
        .groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(DICTIONARY)
        .toArrow().to_pandas()
    )
    pairs: dict[str, float] = {}
    for word, n in zip(counted["word"], counted["count"]):
        for i in range(len(word) - 1):
            pairs[word[i : i + 2]] = pairs.get(word[i : i + 2], 0) + n
    firsts: dict[str, float] = {}
    for pair, n in pairs.items():
        firsts[pair[0]] = firsts.get(pair[0], 0) + n
    return frozenset(counted["word"]), {p: math.log(n / firsts[p[0]]) for p, n in pairs.items()}


def _described(rows: DataFrame, known, extra: str) -> DataFrame:
    """Adds `features` to rows of (value, before, after) and keeps the columns named in `extra`."""
    shared = rows.sparkSession.sparkContext.broadcast(known)
    names = extra.split(", ")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (batch.column(c).to_pylist() for c in ("value", "before", "after"))
            found = [features(v, b or "", a or "", *shared.value) for v, b, a in zip(*texts)]
            yield pa.record_batch(
                [*(batch.column(n) for n in names), pa.array(found, pa.list_(pa.float64()))], [*names, "features"]
            )

    types = ", ".join(f"{n} {rows.schema[n].dataType.simpleString()}" for n in names)
    described = rows.mapInArrow(describe, f"{types}, features array<double>")
    return described.withColumn("features", array_to_vector("features"))


def train(findings: DataFrame, known) -> RandomForestClassificationModel | None:
    """Fit the forest to labelled findings (value, before, after, is_secret); incomplete ones are ignored.

    None if there aren't both secrets and harmless values to learn from.
    """
    usable = findings.where("length(value) > 0 AND is_secret IS NOT NULL").withColumn(
        "label", F.col("is_secret").cast("double")
    )
    if usable.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=11, featureSubsetStrategy="sqrt")
    return forest.fit(_described(usable, known, "label"))


def spans(text: str) -> list[tuple[int, int]]:
    """(start, end) of every candidate in `text`, without its quotes or the punctuation after it."""
    found = {m.span() for m in CANDIDATE.finditer(text)}
    for m in ASSIGNED.finditer(text):
        start, end = m.span(1)
        if end - start > 2 and text[start] in "\"'`" and text[start] == text[end - 1]:
            found.add((start + 1, end - 1))
        else:
            value = m[1].rstrip(",;.)]}>\"'`")
            if value:
                found.add((start, start + len(value)))
    for m in IN_QUOTES.finditer(text):
        if SECRET_WORDS.search(text, max(0, m.start() - AROUND), m.start()):
            found.add((m.start() + 1, m.end() - 1))
    return sorted(found)


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, start, value, before, after) of every candidate in the whole texts; start counts characters."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [
                (i, start, text[start:end], text[max(0, start - AROUND) : start], text[end : end + AROUND])
                for i, text in enumerate(batch.column("text").to_pylist()) if text
                for start, end in spans(text)
            ]
            if rows:
                at, start, value, before, after = zip(*rows)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(np.array(at))), "start": pa.array(start, pa.int64()),
                    "value": pa.array(value), "before": pa.array(before), "after": pa.array(after),
                })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {id_type}, start long, value string, before string, after string"
    )


def scan(docs: DataFrame, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Judge every candidate in `docs` by a forest trained on `findings`.

    Returns doc_id, start and length (in characters), score (the forest's share
    of trees for a secret) and is_secret. The values themselves are not
    returned, so that the report can be passed on. Null and empty texts have no
    candidates; repeated rows are reported as often as they come. Without findings
    of both kinds nothing can be told apart: all scores are 0 and no candidate is a secret.
    """
    known = language(docs)
    model = train(findings, known)
    found = candidates(docs).withColumn("length", F.length("value").cast("long"))
    if model is None:
        return found.select("doc_id", "start", "length", F.lit(0.0).alias("score"), F.lit(False).alias("is_secret"))
    judged = model.transform(_described(found, known, "doc_id, start, length"))
    score = F.element_at(vector_to_array("probability"), 2)
    return judged.select("doc_id", "start", "length", score.alias("score"), (score >= threshold).alias("is_secret"))
