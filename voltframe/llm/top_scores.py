"""Exact highest inner products by a Voronoi join.

Vectors are grouped by their nearest pivot.  From summaries of the groups
follows, for each query, a score that at least k candidates reach.  The query
is sent to those groups that can hold a vector with such a score, and is
compared with their vectors where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.llm.common import spread, staged, table

K = 10
SCALE = 1024
#: One pivot for so many queries, and how many at most.
QUERIES_PER_PIVOT, MOST_PIVOTS = 64, 1024
#: Copies of queries for each vector, at most, when every group needs every query.
COPIES = 4
#: Queries and vectors that one task compares at a time.
QUERY_BLOCK, VECTOR_BLOCK = 8192, 8192


def whole_numbers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and v, the vector of floor(scale * x), of vectors without null or non-finite components."""
    x = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & x.isNotNull() & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("v"))


def _matrix(rows, width: int) -> np.ndarray:
    """Vectors as rows; missing components of shorter ones are zero."""
    out = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        out[i, :len(r)] = r
    return out


def _products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; doubles do while every sum stays below 2**53."""
    largest = np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * q.shape[1]
    return (q @ x.T).astype(np.int64) if largest < 2 ** 53 else q.astype(np.int64) @ x.T.astype(np.int64)


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best of ``vectors`` for each of ``queries`` (vec_id, v).

    Ties go to the smaller vec_id.  Rows with the query's own vec_id are not
    its candidates; other repeated rows each count.  With fewer candidates
    than ``k`` all are returned; without queries nothing is.
    """
    spark = vectors.sparkSession
    width, n = vectors.select(F.coalesce(F.max(F.size("v")), F.lit(0)), F.count("*")).first()
    asked = queries.count()
    if not n or not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    wanted = min(MOST_PIVOTS, -(-asked // QUERIES_PER_PIVOT), max(1, COPIES * n // asked))
    sample = (vectors.where(spread("vec_id") <= F.lit(4.0 * wanted / n * 2.0 ** 62)).limit(wanted).collect()
              or vectors.take(1))
    pivots = np.unique(_matrix([r["v"] for r in sample], width), axis=0)
    lengths = np.linalg.norm(pivots, axis=1)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["v"], width)
            cell = (lengths ** 2 - 2 * x @ pivots.T).argmin(axis=1)
            yield batch.assign(cell=cell, away=np.linalg.norm(x - pivots[cell], axis=1))

    placed = staged(vectors.mapInPandas(nearest, "vec_id long, v array<double>, cell int, away double"), "top-vectors")
    sizes = placed.groupBy("cell").agg(F.max("away").alias("radius")).toPandas()
    cells, radius = sizes["cell"].to_numpy(), sizes["radius"].to_numpy()
    # The k + 1 vectors nearest to each pivot; copies of a row count once, as all of them may be a query's own.
    order = Window.partitionBy("cell").orderBy("away")
    inner = (placed.groupBy("cell", "vec_id").agg(F.max("away").alias("away")).withColumn("place", F.row_number().over(order))
             .where(F.col("place") <= k + 1).select("cell", "away").toPandas())
    at, away = inner["cell"].to_numpy(), inner["away"].to_numpy()
    slack = 1e-9 * (1 + np.abs(pivots).max()) ** 2 * width

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query with the groups that can hold one of its best vectors."""
        for batch in batches:
            for a in range(0, len(batch), 256):
                some = batch.iloc[a:a + 256]
                q = _matrix(some["v"], width)
                products, length = q @ pivots.T, np.linalg.norm(q, axis=1)[:, None]
                # A vector `away` from its pivot differs from it by at most that much times the query's length.
                least = products[:, at] - length * away
                enough = np.partition(least, -(k + 1), axis=1)[:, -(k + 1)] if len(at) > k else np.full(len(q), -np.inf)
                near = products[:, cells] + length * radius >= enough[:, None] - slack * (1 + length)
                yield some[["vec_id", "v"]].assign(cells=[cells[n] for n in near])

    # Vectors stay in their groups and the fewer queries travel; only their numbers of groups leave Python.
    sent = staged(queries.dropDuplicates(["vec_id"]).mapInPandas(choose, "vec_id long, v array<double>, cells array<int>"),
                  "top-queries").select("vec_id", "v", F.explode("cells").alias("cell"))
    parts = staged(sent.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("qs")).join(
        placed.groupBy("cell").agg(F.ceil(F.count("*") / VECTOR_BLOCK).alias("xs")), "cell"), "top-blocks")
    part = lambda of: F.pmod(F.xxhash64("vec_id", "v"), F.col(of))
    every = lambda of: F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))
    left = sent.join(parts, "cell").select("cell", part("qs").alias("q"), every("xs").alias("x"), "vec_id", "v")
    right = placed.join(parts, "cell").select("cell", every("qs").alias("q"), part("xs").alias("x"), "vec_id", "v")

    def solve(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        ids, asking = x["vec_id"].to_numpy(), q["vec_id"].to_numpy()
        vectors_here, queries_here = _matrix(x["v"], width), _matrix(q["v"], width)
        for a in range(0, len(q) if len(x) else 0, 128):
            scores = _products(queries_here[a:a + 128], vectors_here)
            own = asking[a:a + 128, None] == ids
            scores[own] = np.iinfo(np.int64).min
            best = np.partition(scores, -k, axis=1)[:, -k, None] if len(ids) > k else np.iinfo(np.int64).min
            row, column = np.nonzero((scores >= best) & ~own)
            found = pd.DataFrame({"query_id": asking[a + row], "vec_id": ids[column], "score": scores[row, column]})
            out.append(found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k))
        return pd.concat(out)

    found = (left.groupBy("cell", "q", "x").cogroup(right.groupBy("cell", "q", "x"))
             .applyInPandas(solve, "query_id long, vec_id long, score long"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_embedding_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners, among all embeddings, of every hundredth one."""
    vectors = staged(whole_numbers(table(spark, folder, "embeddings")), "top-numbers")
    return top_scores(vectors, vectors.where("vec_id % 100 = 0"))
