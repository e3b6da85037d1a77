"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator over a ``documents`` table (or embeddings);
``jobs`` holds one function of ``(spark, data_dir)`` per query.
"""
