"""Scores documents by how much more a target model expects them than a background model.

Both are word-pair models with one vocabulary and the same smoothing.  One
counts the documents labelled good, the other all documents.  A document's
score is its mean loss per symbol under the target model minus that under the
background model: the lower, the more it is like the target.

Symbols are words in lower case, numbers, marks, single characters of scripts
without spaces, and the end of the text.  The vocabulary has the most frequent
ones; rarer ones count as one symbol.  The pairs are not limited: their number
grows with the corpus, so they are dealt out over the tasks, which count them
and send each document its losses.  Only pairs of very frequent symbols, which
would crowd single tasks, are counted in a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.common import staged, table

SYMBOL = (r"[\p{L}\p{M}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]+"
          r"|\p{N}+|[^\s\p{Z}]")
#: Numbers of the start and end of a text and of all rare symbols; the others follow by falling frequency.
EDGE, OTHER = 0, 1
VOCABULARY = 1 << 18
#: So many symbols are frequent ones.
FREQUENT = 512
#: Weight of the next shorter context in each estimate, in counts.
BACK_OFF = 5.0
#: Most documents and about the most symbols of a block.
BLOCK_DOCS, BLOCK_SYMBOLS = 1 << 16, 1_000_000
BLOCKS = "block long, doc_ids array<long>, target binary, sizes binary, symbols binary"


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as planes of equal bytes, which compress well."""
    return np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(held: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(held, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def vocabulary(hashed: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most frequent symbols, and their numbers.  Symbols met once are rare."""
    counts = staged(hashed.select(F.explode("symbols").alias("symbol")).where("symbol != 0").groupBy("symbol").count()
                    .where("count > 1"), "symbol-counts")
    # how many symbols have each count: few rows, since high counts are rare
    ranks = counts.groupBy("count").agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values("count", ascending=False)
    fitting = ranks["count"][ranks["n"].cumsum() <= VOCABULARY - 2]
    kept = counts.where(F.col("count") >= int(fitting.min() if len(fitting) else 2 ** 62)).toPandas()
    kept = kept.sort_values(["count", "symbol"], ascending=[False, True])["symbol"].to_numpy(np.int64)
    hashes = np.concatenate([[0], kept, [np.iinfo(np.int64).max]])
    numbers = np.concatenate([[EDGE], np.arange(2, len(kept) + 2), [OTHER]])
    order = np.argsort(hashes, kind="stable")
    return hashes[order], numbers[order]


def in_blocks(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Blocks of documents as symbol numbers, written once."""
    text = F.coalesce("text", F.lit(""))
    symbols = F.transform(F.regexp_extract_all(F.lower(text), F.lit(SYMBOL), F.lit(0)), lambda s: F.xxhash64(s))
    hashed = docs.select(F.col("doc_id").cast("long"), F.when(text != "", F.concat(symbols, F.array(F.lit(0).cast("long"))))
                         .otherwise(F.array().cast("array<long>")).alias("symbols"))
    known = docs.sparkSession.sparkContext.broadcast(vocabulary(hashed))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, numbers = known.value
        for batch in batches:
            lists = batch.column("symbols")
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            at = np.searchsorted(hashes, flat)
            found = np.where(hashes[at] == flat, numbers[at], OTHER)
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(
                [packed(s)[:3 * len(s)] for s in np.split(found, ends[:-1])], pa.binary())], ["doc_id", "symbols"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            held = batch.column("symbols").to_pylist()
            sizes = np.array([len(s) // 3 for s in held], np.int64)
            start = 0
            while start < len(held):
                end = start + max(1, int(np.searchsorted(np.cumsum(sizes[start:start + BLOCK_DOCS]), BLOCK_SYMBOLS)))
                planes = [np.frombuffer(s, np.uint8).reshape(3, -1) for s in held[start:end]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([block], pa.int64()),
                    pa.array([batch.column("doc_id")[start:end].to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.array(batch.column("target")[start:end].to_pylist(), np.uint8).tobytes()], pa.binary()),
                    pa.array([sizes[start:end].tobytes()], pa.binary()),
                    pa.array([np.concatenate(planes, axis=1).tobytes()], pa.binary())],
                    ["block", "doc_ids", "target", "sizes", "symbols"])
                block, start = block + 1, end

    marked = target.select(F.col("doc_id").cast("long")).distinct().withColumn("target", F.lit(True))
    return staged(hashed.mapInArrow(number, "doc_id long, symbols binary").join(marked, "doc_id", "left")
                  .select("doc_id", "symbols", F.coalesce("target", F.lit(False)).alias("target"))
                  .mapInArrow(gather, BLOCKS), "symbol-blocks")


def pairs(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each symbol of a block: the one before it, itself, its document's place, and whether that is in the target."""
    low = np.frombuffer(row.symbols, np.uint8).reshape(3, -1).astype(np.int64)
    symbol = low[0] | low[1] << 8 | low[2] << 16
    sizes = np.frombuffer(row.sizes, np.int64)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    # every text ends with EDGE, so the symbol before its first one is EDGE as well
    before = np.concatenate([[EDGE], symbol[:-1]])[:len(symbol)]
    return before, symbol, doc, np.frombuffer(row.target, np.uint8)[doc].astype(np.int64)


def fixed_counts(blocks: DataFrame, frequent: int) -> np.ndarray:
    """Counts, everywhere and in the target, of symbols, of contexts and of pairs of frequent symbols."""
    size = 2 * VOCABULARY + frequent ** 2

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, size), np.int64)
        for batch in batches:
            for row in batch.itertuples():
                before, symbol, _, wanted = pairs(row)
                both = (before < frequent) & (symbol < frequent)
                keys = np.concatenate([symbol, VOCABULARY + before, 2 * VOCABULARY + (before * frequent + symbol)[both]])
                total[0] += np.bincount(keys, minlength=size)
                total[1] += np.bincount(keys[np.concatenate([wanted, wanted, wanted[both]]) > 0], minlength=size)
        seen = np.flatnonzero(total[0])
        yield pd.DataFrame({"key": seen, "everywhere": total[0, seen], "wanted": total[1, seen]})

    sums = (blocks.select("target", "sizes", "symbols").mapInPandas(count, "key int, everywhere long, wanted long")
            .groupBy("key").agg(F.sum("everywhere").alias("everywhere"), F.sum("wanted").alias("wanted")).toPandas())
    counts = np.zeros((2, size), np.int64)
    counts[0, sums["key"]], counts[1, sums["key"]] = sums["everywhere"], sums["wanted"]
    return counts


def losses(counts: np.ndarray, before: np.ndarray, symbol: np.ndarray, together: np.ndarray) -> np.ndarray:
    """Loss of each symbol after the one before it, from one model's fixed counts and the count of each pair."""
    seen = counts[:VOCABULARY]
    alone = (seen[symbol] + BACK_OFF / VOCABULARY) / (seen.sum() + BACK_OFF)
    return -np.log((together + BACK_OFF * alone) / (counts[VOCABULARY + before] + BACK_OFF))


def score(docs: DataFrame, target: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """doc_id, n_symbols, target_loss, background_loss and score of every row of ``docs`` (doc_id, text).

    ``target`` holds the doc_ids of the target documents; repeated ones count
    once.  Null and empty texts have no symbols and null losses.  With an
    empty target that model knows nothing, and the background ranks alone.
    Pairs of symbols numbered below ``frequent`` are counted in every task.
    """
    blocks = in_blocks(docs, target)
    counts = fixed_counts(blocks, frequent)
    total = int(counts[0, :VOCABULARY].sum())
    fixed = docs.sparkSession.sparkContext.broadcast(counts)
    # a group's pairs are counted in parts, so that a task holds few at a time
    groups = max(128, total // 50_000_000)
    parts = 1 + total // (groups * 8_000_000)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                before, symbol, doc, wanted = pairs(row)
                rare = (before >= frequent) | (symbol >= frequent)
                pair = (before * VOCABULARY + symbol)[rare]
                mixed = (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
                share = (mixed % np.uint64(groups * parts)).astype(np.int64)
                key = pair << 17 | wanted[rare] << 16 | doc[rare]
                order = np.lexsort((key, share))
                key, share = key[order], share[order]
                starts = np.flatnonzero(np.diff(share, prepend=-1))
                yield pd.DataFrame({"group": share[starts] // parts, "part": share[starts] % parts, "block": row.block,
                                    "pairs": [packed(np.diff(k, prepend=0)) for k in np.split(key, starts[1:]) if len(k)]})

    def rate(held: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in held.groupby("part"):
            keys = [np.cumsum(unpacked(p)) for p in part["pairs"]]
            every = np.concatenate(keys)
            pair, at = np.unique(every >> 17, return_inverse=True)
            together = np.bincount(at), np.bincount(at, every >> 16 & 1)
            background, wanted = (losses(c, pair // VOCABULARY, pair % VOCABULARY, n)[at] for c, n in zip(fixed.value, together))
            end = 0
            for block, key in zip(part["block"], keys):
                start, end = end, end + len(key)
                doc, place = np.unique(key & 0xFFFF, return_inverse=True)
                out.append((block, doc.astype("<u2").tobytes(), np.bincount(place, wanted[start:end]).astype("<f4").tobytes(),
                            np.bincount(place, background[start:end]).astype("<f4").tobytes()))
        return pd.DataFrame(out, columns=["block", "doc", "wanted", "everywhere"])

    def finish(block: pa.Table, rated: pa.Table) -> pa.Table:
        row = next(block.to_pandas().itertuples())
        before, symbol, doc, _ = pairs(row)
        sizes = np.frombuffer(row.sizes, np.int64)
        both = (before < frequent) & (symbol < frequent)
        before, symbol, doc = before[both], symbol[both], doc[both]
        sums = [np.bincount(doc, losses(c, before, symbol, c[2 * VOCABULARY + before * frequent + symbol]), len(sizes))
                for c in fixed.value]
        for r in rated.to_pylist():
            at = np.frombuffer(r["doc"], "<u2")
            sums[0][at] += np.frombuffer(r["everywhere"], "<f4")
            sums[1][at] += np.frombuffer(r["wanted"], "<f4")
        background, wanted = (pa.array(s / np.maximum(sizes, 1), mask=sizes == 0) for s in sums)
        return pa.table({"doc_id": block.column("doc_ids").combine_chunks().flatten(), "n_symbols": sizes,
                         "target_loss": wanted, "background_loss": background})

    rated = (blocks.select("block", "target", "sizes", "symbols")
             .mapInPandas(deal, "group int, part int, block long, pairs binary").groupBy("group")
             .applyInPandas(rate, "block long, doc binary, wanted binary, everywhere binary"))
    return (blocks.groupBy("block").cogroup(rated.groupBy("block"))
            .applyInArrow(finish, "doc_id long, n_symbols long, target_loss double, background_loss double")
            .withColumn("score", F.col("target_loss") - F.col("background_loss")))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored against those labelled good and not toxic."""
    good = table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return score(table(spark, folder, "documents"), good)
