"""Each corpus operator applied to its whole table: `(spark, base_dir) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import (
    decontaminate,
    language_model,
    mixture,
    quality,
    repeats,
    simhash,
    token_store,
    toxicity,
    vector_search,
)
from cinelytics.session import fresh_path
from cinelytics.sources.collections import read_table


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_store_index(
    spark: SparkSession, base_dir: str, tokenizer_file: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Tokenise all documents into a packed store and list them as read back from it."""
    path = out_dir or fresh_path(spark, "token_store")
    token_store.write_store(read_table(spark, base_dir, "documents"), path, tokenizer_file or default_tokenizer())
    return token_store.read_documents(spark, path)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents for toxicity; labels of held-out documents are not learned from."""
    docs = read_table(spark, base_dir, "documents")
    model = toxicity.train(docs, read_table(spark, base_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    return vector_search.search(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated 100-byte passages does to each document."""
    cut = repeats.remove_repeats(read_table(spark, base_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (n, span) -> n + span[1] - span[0])").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    found = decontaminate.leaks(*(read_table(spark, base_dir, t) for t in ("documents", "benchmark")))
    return found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("matched").alias("matched")
    )


def source_mixture(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the mix of all sources by cycling schedules, in training order, and list what it takes of each document.

    The words taken are counted in the mix as read back; documents that it leaves out follow with none.
    """
    path = out_dir or fresh_path(spark, "source_mixture")
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    # Ids may repeat. A stored table's rows come in the same order each time, so their numbers tell them apart.
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    mixture.numbered_mix(numbered).write.option("compression", "zstd").parquet(path)
    uses = spark.read.parquet(path).select(
        "row", "doc.doc_id", mixture.word_count("doc.text").alias("size"), "source_size", "target", "position"
    )
    taken = uses.groupBy("row", "doc_id", "size", "source_size", "target").agg(
        F.sum("size").alias("taken"), F.array_sort(F.collect_list("position")).alias("positions")
    )
    left_out = mixture.place(docs, carried=("doc_id",)).where("passes = 0").select(
        "doc.doc_id", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"), "positions"
    )
    return taken.drop("row").unionByName(left_out)


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probabilities of all documents under the language model and under independent words."""
    return language_model.score(read_table(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the quality rules say of every document, its source taken as the host."""
    return quality.judge(read_table(spark, base_dir, "documents"))
