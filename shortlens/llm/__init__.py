"""Preparation of text corpora and embeddings for language-model training.

Every module holds one operator (general DataFrame functions with parameters)
and one job of ``(spark, data_dir)`` that applies it to a whole table."""
