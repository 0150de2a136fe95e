"""Preparing text corpora for language-model training.

Each module holds one operator on the corpus tables (`documents`, `pages`,
`embeddings`, ...): plain functions from DataFrames to DataFrames. `jobs`
applies them to whole tables, each as `(spark, base_dir) -> DataFrame`.
"""
