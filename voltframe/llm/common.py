"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.session import job_folder

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    The written table cuts the lineage, so later steps neither repeat the
    work nor depend on an executor that is gone.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(*columns) -> Column:
    """A well-mixed number from 0 up to 2**62 for the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 2)


def running_total(df: DataFrame, key: str, value: Column, order: Sequence[str], name: str,
                  rows: int, block_rows: int = 100_000) -> DataFrame:
    """Adds column ``name``: the sum of ``value`` over earlier rows of the same ``key``.

    The first column of ``order`` must come from ``spread``.  Its range is cut
    into blocks of about ``block_rows`` rows, so a key that holds a third of
    all ``rows`` is summed in many tasks: totals per block first, then a
    running sum of those, then one inside each block.  ``key`` has no nulls
    and ``df`` is read twice, so it should be a written table.
    """
    blocks = max(1, -(-rows // block_rows))
    cut = df.withColumns({"_value": value.cast("long"),
                          "_block": F.floor(F.col(order[0]) * F.lit(blocks / 2.0 ** 62))})
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = (cut.groupBy(key, "_block").agg(F.sum("_value").alias("_sum"))
              .select(key, "_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base")))
    inside = Window.partitionBy(key, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (cut.join(totals, [key, "_block"])
            .withColumn(name, F.col("_base") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .drop("_value", "_block", "_base"))
