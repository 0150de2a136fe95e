"""The corpus pipeline: from raw documents to a packed token store.

Each stage takes `(spark, docs, base_dir)` and returns a DataFrame, which is
written and read again as the next stage's `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelytics.llm import decontaminate, mixture, simhash, token_store, toxicity
from cinelytics.llm.jobs import default_tokenizer
from cinelytics.session import fresh_path
from cinelytics.sources.collections import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove documents that score as toxic."""
    return toxicity.without_toxic(docs, toxicity.train(docs, read_table(spark, base_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove documents that hold passages of benchmark items."""
    return decontaminate.without_leaks(docs, read_table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its weight, in training order."""
    return mixture.mix(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write the documents, in the order they are stored in, as a packed token store and list them as read back."""
    path = fresh_path(spark, "token_store")
    token_store.write_store(docs, path, default_tokenizer(), order=token_store.stored_order())
    return token_store.read_documents(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("source mixture", mix_sources),
    ("token store", store_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in `base_dir`; returns the last stage's result."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
