"""Best-fit packing of tokenised documents into sequences of a fixed length.

The plan needs only how many pieces have each length, which is at most
``capacity`` numbers whatever the size of the corpus.  Pieces above a third of
the capacity are matched first: no sequence holds more than two of them, and
each takes the longest partner that still fits.  Smaller pieces then go, in
falling length, to the tightest gap.  The plan says which ranks of each length
go to which sequences; pieces are ranked within their length and joined to it.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from math import gcd

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.common import running_total, spread, staged, table
from voltframe.llm.tokens import WordIds, portions

CAPACITY = 2048
END_OF_DOCUMENT = 0
TOKENIZER = "word_bpe_49k.json"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every whole text, each closed by an end token.

    Null texts count as empty and give one piece that holds the end token.
    With ``with_ids`` the ids come too, as little-endian 32-bit numbers.
    """
    end = int(END_OF_DOCUMENT).to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(tokenizer)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in portions(texts):
                rows = []
                for doc_id, ids in zip(batch["doc_id"].iloc[a:b], map(words.encode, texts[a:b])):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                                    + ((part,) if with_ids else ()))
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    schema = PIECES + (", ids binary" if with_ids else "")
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places ``counts[length]`` pieces of each length into as few sequences as best fit finds.

    Rows (length, first, last, each, sequence, offset): pieces ranked from
    ``first`` up to ``last`` go ``each`` to a sequence, from number
    ``sequence`` on, the first of them at ``offset``.
    """
    left, ranks, plan = dict(counts), dict.fromkeys(counts, 0), []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> (first sequence, number of sequences)
    tightest: list[int] = []                     # gaps in use, in order
    sequences = 0

    def place(length: int, n: int, each: int, sequence: int, offset: int) -> None:
        plan.append((length, ranks[length], ranks[length] + n, each, sequence, offset))
        ranks[length] += n
        left[length] -= n

    def keep(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                insort(tightest, gap)
            gaps.setdefault(gap, []).append((first, n))

    def fill(length: int, first: int, n: int, gap: int) -> None:
        """As many pieces as fit into ``n`` equal gaps, sequence after sequence."""
        each = gap // length
        full = min(n, left[length] // each)
        if full:
            place(length, full * each, each, first, capacity - gap)
            keep(gap - each * length, first, full)
        if full < n:
            rest = left[length]
            if rest:
                place(length, rest, rest, first + full, capacity - gap)
                keep(gap - rest * length, first + full, 1)
                full += 1
            keep(gap, first + full, n - full)

    large = sorted(x for x in counts if 3 * x > capacity)
    for length in reversed(large):
        while left[length]:
            partner = next((x for x in reversed(large[:bisect_left(large, capacity - length + 1)])
                            if left[x] > (x == length)), None)
            n = left[length] if partner is None else (
                left[length] // 2 if partner == length else min(left[length], left[partner]))
            place(length, n, 1, sequences, 0)
            if partner is not None:
                place(partner, n, 1, sequences, length)
            keep(capacity - length - (partner or 0), sequences, n)
            sequences += n
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(tightest, length)
            if at < len(tightest):
                gap = tightest[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], tightest[at]
            else:
                gap, first, n = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += n
            fill(length, first, n, gap)
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, start, length, ...; a written table) with sequence_id and offset.

    The plan has a few rows per length, so it is broadcast at any size of the
    corpus.  Ties and repeated rows get ranks of their own.  Sequences are
    numbered in steps of the golden ratio, so every stretch of them holds long
    and short pieces, and with them the sources, in their shares of the whole.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    planned = plan_sequences(counts, capacity)
    total = max((sequence + -(-(last - first) // each) for _, first, last, each, sequence, _ in planned), default=1)
    step = next(n for n in range(max(1, round(total * 0.6180339887)), 2 * total + 2) if gcd(n, total) == 1)
    plan = pieces.sparkSession.createDataFrame(
        planned,
        "length long, first long, last long, each long, sequence long, offset_there long")
    ranked = running_total(pieces.withColumn("_mixed", spread("doc_id", "piece", "ids_crc32")), "length", F.lit(1),
                           ["_mixed", "doc_id", "piece"], "_rank", sum(counts.values()))
    p = F.broadcast(plan)
    inside = F.col("_rank") - F.col("first")
    return (ranked.join(p, (ranked["length"] == p["length"]) & (F.col("_rank") >= F.col("first"))
                        & (F.col("_rank") < F.col("last")))
            .select(*[ranked[c] for c in pieces.columns],
                    ((F.col("sequence") + F.floor(inside / F.col("each"))) * step % total).alias("sequence_id"),
                    (F.col("offset_there") + inside % F.col("each") * ranked["length"]).alias("offset")))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and ids, from pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_, x: F.concat(all_, x["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Place of every piece of every document (doc_id, text) in the packed sequences."""
    return pack(staged(token_pieces(docs, tokenizer), "pack-pieces"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_texts(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
