"""Sharding by best-fit-decreasing bin packing of indivisible groups.

Documents of equal text form a group that stays in one shard.  Groups sorted
by size enter the shard with the tightest remaining room, and the shards'
capacity is the smallest at which they all fit.  Groups too small to matter
for the balance travel in parcels of fixed number, so what is packed stays
bounded at any size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.common import running_total, spread, staged, table

SHARDS = 40
#: Bytes that every document needs besides its text.
OVERHEAD = 16
#: Small groups share this many parcels per shard; a group larger than a parcel's mean travels alone.
PARCELS = 512


class Rooms:
    """Open shards in a treap, a balanced tree ordered by remaining room."""

    def __init__(self):
        self.root = None

    @staticmethod
    def _priority(key: tuple[int, int]) -> int:
        return hash((key, 0x9E3779B9)) & 0xFFFFFFFF

    def _split(self, node, key):
        """Nodes below ``key``, and the others."""
        if node is None:
            return None, None
        k, p, low, high = node
        if k < key:
            a, b = self._split(high, key)
            return (k, p, low, a), b
        a, b = self._split(low, key)
        return a, (k, p, b, high)

    def _join(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            return a[0], a[1], a[2], self._join(a[3], b)
        return b[0], b[1], self._join(a, b[2]), b[3]

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self.root, (room, shard))
        key = (room, shard)
        self.root = self._join(self._join(low, (key, self._priority(key), None, None)), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Removes and returns (room, shard) with the least room that holds ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            return None
        node = high
        while node[2] is not None:
            node = node[2]
        _, rest = self._split(high, (node[0][0], node[0][1] + 1))
        self.root = self._join(low, rest)
        return node[0]


def best_fit_decreasing(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """Shard of each size, given in falling order; None once more than ``most`` shards are needed."""
    rooms, placed, opened = Rooms(), [], 0
    for size in sizes:
        found = rooms.take_tightest(size)
        if found is None:
            if opened == most or size > capacity:
                return None
            found, opened = (capacity, opened), opened + 1
        rooms.add(found[0] - size, found[1])
        placed.append(found[1])
    return placed


def balanced(sizes: list[int], shards: int) -> list[int]:
    """Best-fit-decreasing into ``shards`` shards of the least capacity that holds all sizes."""
    if not sizes:
        return []
    low = max(sizes[0], -(-sum(sizes) // shards))
    high, placed = low, best_fit_decreasing(sizes, low, shards)
    step = max(1, low // 4096)
    while placed is None:  # a capacity that is enough, then the least one by halving
        low, high, step = high + 1, high + step, 2 * step
        placed = best_fit_decreasing(sizes, high, shards)
    while high - low > high // 8192:
        middle = (low + high) // 2
        tried = best_fit_decreasing(sizes, middle, shards)
        low, high, placed = (middle + 1, high, placed) if tried is None else (low, middle, tried)
    return placed


def shard(docs: DataFrame, shards: int = SHARDS, overhead: int = OVERHEAD) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs`` (doc_id, text).

    A null text has no bytes and the checksum of an empty one, and is grouped
    with empty texts.  Only a group larger than a shard's fair share is
    divided, into parts that fit.  An empty table gives no rows.
    """
    body = F.coalesce("text", F.lit("")).cast("binary")
    rows = staged(docs.select("doc_id", (F.octet_length(body) + overhead).cast("long").alias("size"),
                              F.crc32(body).alias("text_crc32"), F.unhex(F.md5(body)).alias("digest")),
                  "shard-rows").withColumn("mixed", spread("doc_id", "digest"))
    total, count = rows.select(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    fair = max(1, -(-total // shards))
    groups = rows.groupBy("digest").agg(F.sum("size").alias("group_size"))
    # At most PARCELS * shards groups exceed this size, so the table of them is small at any scale.
    large = groups.where(F.col("group_size") > fair // PARCELS).withColumn(
        "parts", F.when(F.col("group_size") > fair, F.ceil(F.col("group_size") * 8 / fair)).otherwise(1))
    large = staged(large.select("digest", "parts"), "shard-large-groups")
    item = F.when(F.col("parts").isNull(), F.struct(
        F.lit(None).cast("binary").alias("digest"), F.pmod(F.xxhash64("digest"), F.lit(PARCELS * shards)).alias("part"))
    ).otherwise(F.struct("digest", F.pmod("mixed", "parts").alias("part")))
    items = staged(rows.join(F.broadcast(large), "digest", "left").withColumn("item", item).drop("parts", "digest"),
                   "shard-items")
    sizes = items.groupBy("item").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "item").toPandas()
    placed = balanced(sizes["size"].tolist(), shards)
    home = rows.sparkSession.createDataFrame(
        [(i["digest"], i["part"], s) for i, s in zip(sizes["item"], placed)], "digest binary, part long, shard int"
    ).select(F.struct("digest", "part").alias("item"), "shard")
    dealt = items.join(F.broadcast(home), F.hash(items["item"]).eqNullSafe(F.hash(home["item"]))
                       & items["item"].eqNullSafe(home["item"])).drop("item")
    return (running_total(dealt, "shard", F.lit(1), ["mixed", "doc_id"], "slot", count)
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return (shard(table(spark, folder, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
