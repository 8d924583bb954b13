"""Upserting keyed rows into a partitioned Parquet table.

Only the partitions a batch touches are read, merged and rewritten
(dynamic partition overwrite).  The merged rows are checkpointed to the
shared checkpoint folder before the write, so the write never reads the
files it replaces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltframe import session

#: Landed files that one micro-batch takes at most, so a backlog of small files goes through in few batches.
FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if session.path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def upsert(spark: SparkSession, batch: DataFrame, path: str, schema: T.StructType, partitions: Sequence[str],
           merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replaces the touched partitions of the table at ``path`` with ``merge(current, batch)``.

    The names of the touched partitions come to Spark's driver, so the scan of
    the current table skips all others.
    """
    session.checkpoint_root(spark)
    batch = batch.persist()
    try:
        touched = batch.select(*partitions).distinct().collect()
        if not touched:
            return
        current = read_table(spark, path, schema)
        for p in partitions:
            current = current.where(F.col(p).isin(sorted({r[p] for r in touched})))
        current = current.join(batch.select(*partitions).distinct(), list(partitions), "left_semi")
        # Each partition goes to one task, which writes it as one file; otherwise every task would write a file to each.
        merged = (merge(current, batch).select(*[f.name for f in schema.fields]).repartition(*partitions)
                  .checkpoint(eager=True))
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy(*partitions).parquet(path))
    finally:
        batch.unpersist()
