"""Preparing text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id, text,
lang, source``): a general function on DataFrames, and a job
``(spark, data_dir) -> DataFrame`` that applies it to a data folder's table.
"""
