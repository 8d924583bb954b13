"""Token counts with a cache of earlier counts, kept by content and tokenizer.

The cache is a table of text digests, tokenizer digests and counts.  Texts are
joined to it by digest; only distinct texts that it lacks are encoded, and
their counts are appended.  Copies, reruns and grown corpora pay for new texts
alone.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.common import table
from voltframe.llm.tokens import TokenCounts, portions
from voltframe.session import checkpoint_root, path_exists

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 512
CACHE = "tokenizer string, digest binary, n_tokens long"


def tokenizer_version(path: str) -> str:
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def _known(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Counts of this tokenizer in the cache; repeats left by concurrent runs are merged."""
    held = spark.read.schema(CACHE).parquet(cache) if path_exists(spark, cache) else spark.createDataFrame([], CACHE)
    return held.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every whole text of ``docs`` (doc_id, text).

    A null text counts as empty.  Repeated rows each get a row.  ``cache`` is
    a folder on shared storage; counts of new texts are appended to it before
    the result is read.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = TokenCounts(tokenizer)
        for batch in batches:
            held = batch["text"].tolist()
            for a, b in portions(held):
                yield pd.DataFrame({"tokenizer": version, "digest": batch["digest"].iloc[a:b],
                                    "n_tokens": list(map(counts.count, held[a:b]))})

    missing = (texts.select(digest, "text").join(_known(spark, cache, version), "digest", "left_anti")
               .dropDuplicates(["digest"]))
    missing.mapInPandas(encode, CACHE).write.mode("append").parquet(cache)
    return (texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), digest)
            .join(_known(spark, cache, version), "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents; the cache lies in the shared folder of the session."""
    return count_tokens(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER),
                        f"{checkpoint_root(spark)}/token-counts")
