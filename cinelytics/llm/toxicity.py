"""Toxicity of texts whose words may be disguised.

A disguised word ("1d10t", "i d i o t", "idiooot") is a noisy copy of a plain
one: letters were replaced by look-alikes, spaced out or repeated. The likeliest
plain word under a character model of the corpus is restored by a Viterbi search
over the lattice of possible letters. A logistic model on word beginnings and
short words, with and without repeated letters, then scores the restored text.
"""

from __future__ import annotations

import math
import os
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.text import slices, utf8

# What a written character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t",
}
SEPARATORS = " .*_-"
REPLACED, SPACED, REPEATED, KEPT = (math.log(p) for p in (0.3, 0.3, 0.5, 0.02))
SYMBOLS = 28  # 0: no letter, 1 to 26: a to z, 27: other letters

LETTER = re.compile(r"[^\W\d_]")
HIDDEN = re.compile("[" + re.escape("".join(LOOKALIKES)) + "]")
# Three or more single characters, with anything but letters and digits between them.
SPELLED = re.compile(r"(?<![^\W_])[\w@$!|+](?:[\W_]{1,8}?[\w@$!|+](?![^\W_])){2,}")
BETWEEN = re.compile(r"(?:[^\w@$!|+]|_)+")
# Ends that are punctuation: a symbol three times, or twice if it is no usual look-alike.
EMPHASIS = re.compile(r"(?:([^\w\s])\1{2,}|([^\w\s@$|+])\2)$")
DOUBLED = re.compile(r"([^\W\d_])\1+")
TRIPLE = re.compile(r"([^\W\d_])\1\1+")
WORD = re.compile(r"[^\W\d_]+")

BEGINNINGS = (4, 5, 6)
TRAINING_ROWS = 12_000
FEATURES = 1000


def _symbols(text: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(string.ascii_lowercase.encode())] = table[list(string.ascii_uppercase.encode())] = np.arange(1, 27)
    table[128:] = 27
    return table[np.frombuffer(text, np.uint8)]


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities [a, b, c] that c follows a and b, from all texts of `docs`.

    Each task sends one count per trigram, so what is gathered has a fixed size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in slices(batches):
            s = _symbols(b" ".join([b"", *utf8(batch.column("text")), b""]))
            total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"trigram": pa.array(seen), "n": pa.array(total[seen])})

    rows = docs.select("text").mapInArrow(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    found = rows.toArrow().to_pandas()
    counts = np.zeros(SYMBOLS**3)
    counts[found["trigram"].to_numpy(np.int64)] = found["n"]
    counts = counts.reshape((SYMBOLS,) * 3)
    pairs = counts.sum(0) + 0.1
    smooth = pairs / pairs.sum(1, keepdims=True)
    return np.log((counts + 5 * smooth) / (counts.sum(2, keepdims=True) + 5))


def restore(written: str, model: np.ndarray) -> str:
    """The likeliest plain spelling of `written` (lower case), by a Viterbi search over its lattice.

    What all open paths have in common is settled, so they stay short in the longest token.
    """
    def symbol(c: str) -> int:
        return ord(c) - 96 if "a" <= c <= "z" else 27 * c.isalpha()

    # In "i|d|i|o|t" look-alikes stand between the letters; in "! d ! o t" they are letters.
    separators = SEPARATORS + "@$!|+" if " " not in written and SPELLED.fullmatch(written) else SEPARATORS
    paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    settled: list[str] = []
    end = len(written) - 1
    for i, c in enumerate([*written, " "]):
        options = [(letter, REPLACED) for letter in LOOKALIKES.get(c, "")]
        if i == len(written) or c.isalpha():
            options.append((c, 0.0))
        else:
            options.append((c, KEPT))
        if i < len(written) and (c in separators or (c == "!" and i == end)):
            options.append(("", SPACED))
        elif i and c == written[i - 1] and not c.isalpha() and len(written) > 3:  # a short word needs all its letters
            options.append(("", REPEATED))
        longer: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for letter, cost in options:
                if letter:
                    s = symbol(letter)
                    state, total = (b, s), score + cost + model[a, b, s]
                else:
                    state, total = (a, b), score + cost
                if state not in longer or total > longer[state][0]:
                    longer[state] = (total, text + letter)
        paths = longer
        if i % 64 == 63:
            shared = os.path.commonprefix([text for _, text in paths.values()])
            settled.append(shared)
            paths = {state: (score, text[len(shared) :]) for state, (score, text) in paths.items()}
    return ("".join(settled) + max(paths.values())[1]).strip()


@dataclass
class Restorer:
    """Words of texts with disguises undone; what was restored once is remembered."""

    model: np.ndarray
    known: dict[str, str] = field(default_factory=dict)

    def plain(self, written: str) -> str:
        if len(written) > 100:  # hardly ever met again
            return restore(written, self.model)
        if len(self.known) > 100_000:
            self.known.clear()
        if written not in self.known:
            self.known[written] = restore(written, self.model)
        return self.known[written]

    def __call__(self, text: str) -> set[str]:
        """The distinct words of the restored text, in lower case."""
        text = text.lower()
        extra = [self.plain(BETWEEN.sub(" ", m[0])) for m in SPELLED.finditer(text) if LETTER.search(m[0])]
        tokens = set(text.split())
        odd = {t for t in tokens if not t.isalpha() and HIDDEN.search(t)}
        for token in odd:
            token = EMPHASIS.sub("", token).strip(",.;:?\"'()[]#%&*")
            extra.append(self.plain(token) if HIDDEN.search(token) and LETTER.search(token) else token)
        return set(WORD.findall(" ".join([*tokens.difference(odd), *extra])))


def _parts(word: str) -> set[str]:
    """What a word is known by: its first four to six letters, or all of a shorter one."""
    return {word[:n] for n in BEGINNINGS if len(word) >= n} if len(word) > 3 else {word}


def beginnings(words: set[str]) -> Counter:
    """How many different words begin with each string of four to six letters, or are a shorter one.

    A word with repeated letters also counts as the ones with each of them once
    and, if they come more than twice, twice.
    """
    found = [w[:n] for n in BEGINNINGS for w in words if len(w) >= n]
    found += [w for w in words if len(w) < 4]
    written = " ".join(words)
    for word, once in zip(written.split(), DOUBLED.sub(r"\1", written).split()):
        if word != once:
            found += (_parts(once) | _parts(TRIPLE.sub(r"\1\1", word))) - _parts(word)
    return Counter(found)


def strength(n):
    """What `n` words with one beginning count for."""
    return np.sqrt(np.minimum(n, 8))


@dataclass
class ToxicityModel:
    characters: np.ndarray
    weights: dict[str, float]
    bias: float

    def scorer(self):
        restored = Restorer(self.characters)

        def score(text: str) -> float:
            found = beginnings(restored(text))
            z = self.bias + sum(self.weights[b] * strength(found[b]) for b in found.keys() & self.weights.keys())
            return 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))

        return score


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fourth document, by a hash of its id: its label is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, features: int = FEATURES) -> ToxicityModel:
    """Fit the model to labelled documents that aren't held out, `rows` at most, chosen by a hash of their ids.

    The character model is counted over all of `docs`. Without labelled rows of
    both kinds every text gets the share of toxic ones (0 if there are none).
    """
    characters = character_model(docs)
    marked = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").where(~held_out()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    sample = marked.orderBy(F.xxhash64("doc_id")).limit(rows)
    # At most `rows` rows, so safe to broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restored = Restorer(characters)
        for batch in slices(batches):
            words = [list(beginnings(restored(t or "")).items()) for t in batch.column("text").to_pylist()]
            kind = pa.map_(pa.string(), pa.int32())
            yield pa.record_batch([batch.column("toxic"), pa.array(words, kind)], ["toxic", "found"])

    examples = texts.mapInArrow(found, "toxic int, found map<string,int>")
    examples = examples.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    labels_learned = examples.select("row", "toxic").toArrow().to_pandas()
    y = labels_learned["toxic"].to_numpy(float)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(characters, {}, math.log((y.sum() + 1e-3) / (len(y) - y.sum() + 1e-3)) if len(y) else -7.0)
    # Beginnings that are surer signs of toxic texts than chance would have it.
    share = float(y.mean())
    surplus = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    words = examples.select("row", "toxic", F.explode("found").alias("beginning", "words"))
    chosen = (
        words.groupBy("beginning")
        .agg(F.sum("words").alias("n"), F.sum(F.col("toxic") * F.col("words")).alias("toxic"))
        .where((F.col("toxic") >= 3) & (F.col("toxic") >= 2 * share * F.col("n")))
        .orderBy(surplus.desc(), "beginning")
        .limit(features)
    )
    names = sorted(r["beginning"] for r in chosen.collect())
    numbered = docs.sparkSession.createDataFrame(list(enumerate(names)), "feature int, beginning string")
    # At most `features` rows.
    held = words.join(F.broadcast(numbered), "beginning").select("row", "feature", "words").toArrow().to_pandas()
    column = held["feature"].to_numpy(np.int64)
    rows = labels_learned["row"].to_numpy()
    in_order = np.argsort(rows)
    row = in_order[np.searchsorted(rows[in_order], held["row"].to_numpy(np.int64))]
    weights, bias = _logistic(row, column, strength(held["words"].to_numpy(float)), y, len(names))
    return ToxicityModel(characters, {b: float(w) for b, w in zip(names, weights) if abs(w) > 1e-3}, bias)


def _logistic(
    row: np.ndarray, column: np.ndarray, value: np.ndarray, y: np.ndarray, size: int, penalty: float = 0.1, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Weights and bias of an L2-penalised logistic regression on sparse features, by accelerated descent."""
    w, ahead, bias, pace = np.zeros(size), np.zeros(size), math.log(y.mean() / (1 - y.mean())), 0.0
    per_row = np.bincount(row, value, len(y)).max(initial=1)
    scale = 1 / (np.bincount(column, value, size) * per_row / 8 + penalty)
    for t in range(steps):
        z = bias + np.bincount(row, ahead[column] * value, len(y))
        error = 1 / (1 + np.exp(-np.clip(z, -500, 500))) - y
        step = ahead - scale * (np.bincount(column, error[row] * value, size) + penalty * ahead)
        pace = 0.9 * pace - 2 * error.mean()
        bias += pace
        ahead = step + (t / (t + 3)) * (step - w)
        w = step
    return w, float(bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score): how likely each whole text is toxic, from 0 to 1. Null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.scorer()
        for batch in slices(batches):
            scores = [scorer(t or "") for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rate, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The documents scored under `threshold`, with all their columns. Rows without doc_id stay."""
    toxic = score(docs, model).where(F.col("score") >= threshold).select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
