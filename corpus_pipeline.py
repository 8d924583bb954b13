"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before it kept.  The first three drop documents
(no known language, poor quality, near copies of another), the fourth repeats
or drops documents so that sources reach their target weights, and the last
places every document in sequences of fixed length.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from voltframe.llm import language, mixing, near_copies, packing, quality
from voltframe.llm.common import staged, table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the languages that labelled documents teach."""
    return language.in_known_language(docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the plain counts and look like text of their language."""
    return quality.of_good_quality(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return packing.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("known language", known_language),
    ("good quality", good_quality),
    ("one of each near copy", one_of_each),
    ("sources to weights", to_weights),
    ("packed sequences", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
