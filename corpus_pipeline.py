"""Preparation of the documents for training, from raw rows to token ids.

Toxic documents go, one document of each group of near duplicates stays,
passages that repeat across documents are cut out, the sources are mixed to
their target weights, and the result is encoded.  Every stage takes all rows
that its predecessor kept and is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shortlens.llm import byte_bpe, repeated_text, simhash, source_mixing, toxicity
from shortlens.llm.common import read_table, tokenizer_file, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the ``labels`` table, does
    not find toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that four-word fingerprints link within four
    bits."""
    return simhash.one_per_group(docs, shingle_words=4, max_bits=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that repeat."""
    return repeated_text.replace_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: sources weigh 3, 1, 2 in turn
    and share 150% of all words, none more than twice its own."""
    return source_mixing.mix_documents(docs, weights=(3, 1, 2), share=1.5, limit=2.0)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).select(
        "doc_id", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
