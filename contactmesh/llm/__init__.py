"""Preparing text corpora for training language models.

Each module holds one operator that works on DataFrames of documents,
conversations or embeddings; `jobs` applies them to a folder of Parquet
tables, and `corpus_pipeline` at the repository top chains five of them.
"""
