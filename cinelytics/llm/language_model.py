"""Scoring texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts a word from the two before it. Frequent words have classes
of their own; the others share classes by their first letters, inside which
they are told apart by their counts. Each context word adds a vector, so the
normaliser of every possible context comes from one matrix product, and all
probabilities are normalised. Word counts cover the whole training corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.text import slices, utf8, words
from cinelytics.session import fresh_path

END = b"\n"  # no word holds white space
UNSEEN = 0.1  # added to every count
LISTED = 20_000  # most frequent words, whose counts every task holds
OWN_CLASS = 1000
SHARED_CLASSES = 256
DIMENSIONS = 16
BATCH = 4096
NOISE = 32
LEAST_STEPS = 400
AVERAGED_IN = 16  # groups of tasks whose models are averaged apart, then together


def held_out(doc_id: str = "doc_id") -> Column:
    """Every tenth document, by a hash of its id: never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 10 == 0, F.lit(False))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, each ended by END; tasks add up their own counts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found: Counter = Counter()
            for text in utf8(batch.column("text")):
                found.update(words(text))
            found[END] = batch.num_rows
            yield pa.record_batch({"word": pa.array(list(found), pa.binary()), "n": pa.array(list(found.values()))})

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Totals of the training corpus, its most frequent words and the shared classes' totals."""

    tokens: int
    distinct: int
    counts: dict[bytes, int]
    own: dict[bytes, int]
    shared_tokens: np.ndarray
    shared_distinct: np.ndarray

    @property
    def classes(self) -> int:
        return len(self.own) + SHARED_CLASSES

    def class_of(self, word: bytes) -> int:
        return self.own[word] if word in self.own else len(self.own) + zlib.crc32(word[:3]) % SHARED_CLASSES


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Read from (word, n) what tasks need: tables of fixed size, however many words there are."""
    listed = counts.orderBy(F.desc("n"), "word").limit(LISTED).collect()
    own = {bytes(r["word"]): i for i, r in enumerate(listed[:OWN_CLASS])}
    beginning = F.crc32(F.expr("substring(word, 1, 3)")) % SHARED_CLASSES
    totals = counts.groupBy(beginning.alias("class")).agg(F.sum("n"), F.count("*")).collect()
    sums = np.zeros((2, SHARED_CLASSES), np.int64)
    for group, n, distinct in totals:
        sums[:, group] = n, distinct
    tokens, distinct = (int(x) for x in sums.sum(1))
    for row in listed[:OWN_CLASS]:
        sums[:, zlib.crc32(bytes(row["word"])[:3]) % SHARED_CLASSES] -= (row["n"], 1)
    return Vocabulary(tokens, distinct, {bytes(r["word"]): r["n"] for r in listed}, own, *sums)


class _Classes(dict):
    """word -> class, found once per word."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = found = self.vocabulary.class_of(word)
        return found


def _contexts(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word before last, last word, word) classes of every token; a text begins after two ENDs."""
    end = [t[-1] for t in texts[:1]] * 2
    line = np.array([c for t in texts for c in (*end, *t)], np.int64)
    starts = np.cumsum([0, *(len(t) + 2 for t in texts[:-1])])
    target = np.ones(len(line), bool)
    target[starts] = target[starts + 1] = False
    at = np.flatnonzero(target)
    return line[at - 2], line[at - 1], line[at]


def noise_contrastive_steps(
    parameters: list[np.ndarray], noise: np.ndarray, examples: Iterator[tuple[np.ndarray, ...]], seed: int
) -> list[np.ndarray]:
    """Adagrad steps that teach the model to tell words from draws of the `noise` distribution.

    Parameters: vectors of the two context places and of the predicted word, by
    class, and a bias. A batch shares its noise words, so scores are matrix products.
    """
    first, second, word, bias = (p.copy() for p in parameters)
    squares = [np.full_like(p, 1e-3) for p in parameters]
    rng = np.random.default_rng(seed)
    log_noise = np.log(NOISE * noise).astype(np.float32)
    size = len(bias)

    def scattered(index: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(index, v, size) for v in values.T], axis=1).astype(np.float32)

    for a, b, w in examples:
        drawn = rng.choice(size, NOISE, p=noise)
        context = first[a] + second[b]
        right = 1 / (1 + np.exp(-np.clip((context * word[w]).sum(1) + bias[w] - log_noise[w], -30, 30))) - 1
        wrong = 1 / (1 + np.exp(-np.clip(context @ word[drawn].T + bias[drawn] - log_noise[drawn], -30, 30)))
        pull = right[:, None] * word[w] + wrong @ word[drawn]
        word_pull = scattered(w, right[:, None] * context) + scattered(drawn, wrong.T @ context)
        bias_pull = np.bincount(w, right, size) + np.bincount(drawn, wrong.sum(0), size)
        pulls = (scattered(a, pull), scattered(b, pull), word_pull, bias_pull.astype(np.float32))
        for p, square, step in zip((first, second, word, bias), squares, pulls):
            step = step / len(w)
            square += step * step
            p -= 0.1 * step / np.sqrt(square)
    return [first, second, word, bias]


def train(docs: DataFrame, known: Vocabulary) -> list[np.ndarray]:
    """Fit the class model to every text: each task learns from its own, and the results are averaged."""
    size = known.classes
    listed = np.array([known.counts[w] for w in known.own], float)
    noise = np.concatenate((listed, known.shared_tokens)) + 1
    noise /= noise.sum()
    rng = np.random.default_rng(5)
    start = [rng.normal(0, 0.1, (size, DIMENSIONS)).astype(np.float32) for _ in range(3)]
    start.append(np.log(noise).astype(np.float32))
    shapes = [p.shape for p in start]
    shared = docs.sparkSession.sparkContext.broadcast((known, start, noise))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, parameters, noise = shared.value
        classes, steps, tokens = _Classes(known), 0, 0
        end = known.class_of(END)
        last: tuple[np.ndarray, ...] = ()

        def examples() -> Iterator[tuple[np.ndarray, ...]]:
            nonlocal steps, tokens, last
            order = np.random.default_rng(3)
            for batch in slices(batches):
                last = _contexts([[*map(classes.__getitem__, words(t)), end] for t in utf8(batch.column("text"))])
                tokens += len(last[0])
                yield from passes(order)
            while last and steps < LEAST_STEPS:  # small inputs are gone over again
                yield from passes(order)

        def passes(order) -> Iterator[tuple[np.ndarray, ...]]:
            nonlocal steps
            mixed = order.permutation(len(last[0]))
            for i in range(0, len(mixed), BATCH):
                steps += 1
                yield tuple(x[mixed[i : i + BATCH]] for x in last)

        learned = noise_contrastive_steps(parameters, noise, examples(), TaskContext.get().partitionId())
        if tokens:
            flat = np.concatenate([p.ravel() for p in learned]).astype(float)
            yield pa.record_batch({"learned": pa.array([flat], pa.list_(pa.float64())), "tokens": pa.array([float(tokens)]), "part": pa.array([TaskContext.get().partitionId() % AVERAGED_IN])})

    learned = docs.select("text").mapInArrow(learn, "learned array<double>, tokens double, part long")
    mean = Summarizer.mean(array_to_vector("learned"), F.col("tokens"))
    means = learned.groupBy("part").agg(vector_to_array(mean).alias("mean"), F.sum("tokens").alias("tokens")).collect()
    if not means:
        return start
    flat, out = np.average([m["mean"] for m in means], 0, [m["tokens"] for m in means]).astype(np.float32), []
    for shape in shapes:
        out.append(flat[: np.prod(shape)].reshape(shape))
        flat = flat[np.prod(shape) :]
    return out


def normalised(parameters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables whose sum [a, w] + [b, w] + [a, b] is the log10 probability of class w after a and b."""
    first, second, word, bias = (p.astype(float) for p in parameters)
    one, two = first @ word.T + bias, second @ word.T
    one_top, two_top = one.max(1, keepdims=True), two.max(1, keepdims=True)
    total = np.log(np.exp(one - one_top) @ np.exp(two - two_top).T) + one_top + two_top.T
    return tuple((x / np.log(10)).astype(np.float32) for x in (one, two, -total))


def score(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Log10 probabilities of every whole text, its end counted as a token. Null text is empty.

    Learns from the rows of `docs` (doc_id, text) where `learn_from` holds (default: those not held out).
    Returns doc_id, held_out, n_tokens, n_known (tokens met in training),
    train_tokens, base_score (independent words by smoothed counts) and score
    (the model). Counts of words beyond the most frequent are joined, not broadcast.
    """
    spark = docs.sparkSession
    learned_from = ~held_out() if learn_from is None else learn_from
    training = docs.where(learned_from)
    counts_path = fresh_path(spark, "word_counts")
    word_counts(training).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    known = vocabulary(counts)
    shared = spark.sparkContext.broadcast((known, normalised(train(training, known))))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (one, two, total) = shared.value
        classes, end, row = _Classes(known), known.class_of(END), TaskContext.get().partitionId() << 40
        own = len(known.own)
        share = np.log10(known.shared_tokens + UNSEEN * (known.shared_distinct + 1))
        listed = {w: np.log10(n + UNSEEN) for w, n in known.counts.items()}
        for batch in slices(batches):
            texts = [words(t) + [END] for t in utf8(batch.column("text"))]
            a, b, w = _contexts([[*map(classes.__getitem__, t[:-1]), end] for t in texts])
            logs = (one[a, w] + two[b, w] + total[a, b]).astype(float)
            logs[w >= own] -= share[w[w >= own] - own]
            ends = np.cumsum([len(t) for t in texts])
            model = np.diff(np.concatenate(([0], np.cumsum(logs)))[np.append(0, ends)])
            rows = []
            for text in texts:
                times = Counter(text)
                met = times.keys() & listed.keys()
                rare = times.keys() - met
                rows.append((
                    sum(times[x] for x in met), sum(times[x] * listed[x] for x in met),
                    sum(times[x] * listed[x] for x in met if x not in known.own), list(rare), [times[x] for x in rare],
                ))
            met, base, inside, rare, times = zip(*rows)
            yield pa.record_batch({
                "row": row + np.arange(len(texts)), "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "n_tokens": pa.array(map(len, texts), pa.int64()), "met": pa.array(met, pa.int64()),
                "base": pa.array(base, pa.float64()), "model": pa.array(model + np.array(inside, float)),
                "rare": pa.array(rare, pa.list_(pa.binary())), "times": pa.array(times, pa.list_(pa.int64())),
            })
            row += len(texts)

    path = fresh_path(spark, "text_scores")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", "text", (~learned_from).alias("held_out")).mapInArrow(
        rate,
        f"row long, doc_id {id_type}, held_out boolean, n_tokens long, met long, base double, model double, "
        "rare array<binary>, times array<bigint>",
    ).write.parquet(path)
    texts = spark.read.parquet(path)
    rare = texts.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select(
        "row", F.col("r.rare").alias("word"), F.col("r.times").alias("times")
    )
    sums = (
        rare.join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("logs"),
            F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("known"),
        )
    )
    whole = float(np.log10(known.tokens + UNSEEN * (known.distinct + 1)))
    logs, found = F.coalesce("logs", F.lit(0.0)), F.coalesce("known", F.lit(0))
    return texts.join(sums, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("met") + found).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("model") + logs).alias("score"),
    )
