"""Near-duplicate documents by a multi-index search over min-hash signatures.

A signature holds ``BLOCKS`` blocks of ``WIDTH`` symbols.  If two signatures
differ in fewer than ``2 * BLOCKS`` symbols, some block differs in at most one
(pigeonhole), so the two share a key made of that block without one symbol.
All such pairs meet; at a similarity of exactly 0.75 about one pair in
200,000 meets nowhere.  Meetings are confirmed on the full shingle sets.

Work stays near-linear in large groups.  Texts with the same set count as one
node.  The nodes that share a key are first compared with its most copied one
only; then nodes of a key that are still in different components are compared
with each other.  Full sets are compared only where sizes, sketches of the
sets and their overlap with that most copied node all allow a link.  These are
bounds, not estimates, so no link is lost to them.
"""

from __future__ import annotations

import functools
import hashlib
import operator
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.common import staged, table
from voltframe.llm.components import components
from voltframe.llm.tokens import portions

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BLOCKS, WIDTH = 12, 5
#: Bits of a sketch; each shingle flips one of them.
SKETCH_BITS = 512
_MIX = np.random.default_rng(20240701).integers(1, 2 ** 63, (BLOCKS * WIDTH, 2), dtype=np.uint64) | np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_sets(texts: list[bytes], hashes: dict) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the distinct shingles of each text."""
    words = [t.lower().split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    h = np.fromiter((x for w in words for x in map(hashes.__getitem__, w)), np.uint64, int(sizes.sum()))
    factor = np.uint64(0x9E3779B97F4A7C15)
    rolled = h.copy()
    for i in range(1, SHINGLE_WORDS):
        rolled[:-i] *= factor
        rolled[:-i] += h[i:]
    rolled ^= rolled >> np.uint64(31)
    rolled *= np.uint64(0xBF58476D1CE4E5B9)
    rolled ^= rolled >> np.uint64(29)
    ends = np.cumsum(sizes)
    sets = []
    for end, n, w in zip(ends, sizes, words):
        if n >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[end - n:end - SHINGLE_WORDS + 1]))
        else:  # the whole short text, told apart from any five words by its length
            sets.append(np.array([xxhash.xxh3_64_intdigest(b" ".join(w), seed=int(n))] if n else [], np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Min-hash symbols of non-empty sets, one row each."""
    every = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), len(_MIX)), np.uint64)
    for k, (a, b) in enumerate(_MIX):
        out[:, k] = np.minimum.reduceat((every ^ b) * a >> np.uint64(20), starts)
    return out


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Which of ``SKETCH_BITS`` bits an odd number of shingles flips.

    Shingles that two sets share cancel out, so the sketches differ in at
    most as many bits as there are shingles in only one of the sets.
    """
    flips = np.bincount((shingles >> np.uint64(7) & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(flips.astype(np.uint8) & 1).view(np.int64)


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Set size, set digest, index keys and sketch of each text."""
    hashes = _WordHashes()
    drops = [[j for j in range(WIDTH) if j != i] for i in range(WIDTH)]
    for batch in batches:
        texts = [t or b"" for t in batch["body"]]
        for a, b in portions(texts):
            if len(hashes) > 150_000:
                hashes.clear()
            sets = shingle_sets(texts[a:b], hashes)
            out = pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].to_numpy(), "n_shingles": [len(s) for s in sets]})
            out["set_id"] = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
            columns = {"keys": [None] * len(sets), "sketch": [None] * len(sets)}
            full = np.flatnonzero(out["n_shingles"].to_numpy())
            if len(full):
                signs = signatures([sets[i] for i in full]).astype(np.int64)
                blocks = (signs & 0x3FFF).reshape(len(full), BLOCKS, WIDTH)
                keys = np.empty((len(full), BLOCKS, WIDTH), np.int64)
                for i, rest in enumerate(drops):
                    keys[:, :, i] = np.arange(BLOCKS) * WIDTH + i
                    for j in rest:
                        keys[:, :, i] = keys[:, :, i] << 14 | blocks[:, :, j]
                for i, k in zip(full, keys.reshape(len(full), -1)):
                    columns["keys"][i], columns["sketch"][i] = k, sketch(sets[i])
            yield out.assign(**{name: pd.Series(held, dtype=object) for name, held in columns.items()})


def _sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = _WordHashes()
    for batch in batches:
        texts = batch["body"].tolist()
        for a, b in portions(texts):
            yield pd.DataFrame({"node": batch["node"].iloc[a:b].to_numpy(),
                                "shingles": [s.tobytes() for s in shingle_sets(texts[a:b], hashes)]})


def _common(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        common = [len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                  for x, y in zip(batch["x"], batch["y"])]
        yield batch[["a", "b", "na", "nb"]].assign(common=common)


def _apart(a: str, b: str) -> Column:
    """Number of differing bits of two sketches."""
    return functools.reduce(operator.add, (F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i]))
                                           for i in range(SKETCH_BITS // 64)))


def _may_link(common: Column, a: Column, b: Column) -> Column:
    return 100 * common >= SIMILARITY_PERCENT * (a + b - common)


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs`` (doc_id, text).

    Texts without a word have no shingles and are linked with nothing; shorter
    texts than a shingle count as one.  Rows with the same doc_id are one
    document.  Rows without a doc_id are compared with nothing and kept, with
    a null component.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("body"))
    described = staged(source.mapInPandas(
        _describe, "doc_id long, n_shingles long, set_id binary, keys array<long>, sketch array<long>"), "copies-signed")
    nodes = staged(described.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("n_shingles").alias("n"),
        F.first("keys").alias("keys"), F.first("sketch").alias("sketch")), "copies-sets")
    keyed = nodes.select(F.explode("keys").alias("key"), "node", "copies")
    met = (keyed.groupBy("key").agg(F.count("*").alias("size"), F.max(F.struct("copies", -F.col("node"))).alias("lead"))
           .where("size > 1").select("key", (-F.col("lead.col2")).alias("leader")))
    members = staged(keyed.join(met, "key").select("key", "node", "leader"), "copies-members")

    needed = members.select("node").distinct()
    sets = staged(source.join(needed, source["doc_id"] == needed["node"]).select("node", "body")
                  .mapInPandas(_sets_of, "node long, shingles binary"), "copies-shingles")
    facts = nodes.select("node", "n", "sketch")

    def compared(pairs: DataFrame) -> DataFrame:
        """Sizes and overlap of the full sets of pairs (a, b, na, nb)."""
        return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
                .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
                .mapInPandas(_common, "a long, b long, na long, nb long, common long"))

    def close() -> Column:
        """Whether sizes and sketches allow a link.  Sets that differ in d shingles share (na + nb - d) / 2."""
        na, nb = F.col("na"), F.col("nb")
        return (_may_link(F.least("na", "nb"), na, nb)
                & (_apart("pa", "pb") * (100 + SIMILARITY_PERCENT) <= (100 - SIMILARITY_PERCENT) * (na + nb)))

    stars = (members.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
             .join(facts.toDF("a", "na", "pa"), "a").join(facts.toDF("b", "nb", "pb"), "b").where(close())
             .select("a", "b", "na", "nb"))
    measured = staged(compared(stars), "copies-stars")
    linked = _may_link(F.col("common"), F.col("na"), F.col("nb"))
    first = staged(components(measured.where(linked)), "copies-components")

    # Nodes of a key in different components; "shared" is the overlap with the key's leader.
    placed = (members.join(first, "node", "left").join(facts, "node")
              .join(measured.select(F.col("a").alias("leader"), F.col("b").alias("node"), F.col("common").alias("shared")),
                    ["leader", "node"], "left")
              .withColumn("component", F.coalesce("component", "node")))
    placed = staged(placed, "copies-placed")
    open_keys = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                           F.count("*").alias("size")).where("low < high and size > 2").select("key"))
    rest = placed.join(open_keys, "key").where("node <> leader")
    x = rest.select("key", F.col("node").alias("a"), F.col("component").alias("ca"), F.col("n").alias("na"),
                    F.col("sketch").alias("pa"), F.col("shared").alias("sa"))
    y = rest.select("key", F.col("node").alias("b"), F.col("component").alias("cb"), F.col("n").alias("nb"),
                    F.col("sketch").alias("pb"), F.col("shared").alias("sb"))
    most = F.least("sa", "sb") + F.least(F.col("na") - F.col("sa"), F.col("nb") - F.col("sb"))
    possible = F.col("sa").isNull() | F.col("sb").isNull() | _may_link(most, F.col("na"), F.col("nb"))
    crossing = (x.join(y, (x["key"] == y["key"]) & (F.col("ca") < F.col("cb")) & close() & possible)
                .select("a", "b", "ca", "cb", "na", "nb").distinct())
    crossing = staged(crossing, "copies-crossing")
    found = compared(crossing.drop("ca", "cb")).where(linked).join(crossing.select("a", "b", "ca", "cb"), ["a", "b"])
    second = components(found.select(F.col("ca").alias("a"), F.col("cb").alias("b")))
    final = (first.join(second.toDF("component", "merged"), "component", "left")
             .select("node", F.coalesce("merged", "component").alias("component")))
    alone = second.join(first.select("node"), "node", "left_anti")
    final = final.unionByName(alone)

    home = (nodes.select("set_id", "node").join(final, "node", "left")
            .select("set_id", F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (described.select("doc_id", "n_shingles", "set_id").join(home, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies; rows without a doc_id stay."""
    kept = near_copy_groups(docs).where("kept and doc_id is not null").select("doc_id")
    return (docs.join(kept.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy component of every document."""
    return near_copy_groups(table(spark, folder, "documents"))
