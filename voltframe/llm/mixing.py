"""Mixing sources to target weights by a low-discrepancy schedule.

Every source gets a target number of words from its weight.  A schedule of
equal blocks decides which source comes next: slot ``i`` of the mix takes a
point of a golden-ratio sequence, and the source whose share of the unit
interval holds that point supplies the slot.  Any stretch of the mix therefore
holds the sources close to their weights.  The n-th slot of a source takes the
n-th block of that source's shuffled documents, and starts over at its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.llm.common import WORD, running_total, spread, staged, table

#: Weights of the sources in code point order (null last), repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source, and so no document, is taken more often than this.
MAX_REPEATS = 3
BLOCK_WORDS = 1024
#: A golden-ratio sequence in whole numbers: (i * STEP mod PERIOD) / PERIOD.
PERIOD, STEP = 2_147_483_647, 1_327_217_885
#: The unit interval is cut into cells, so that points find their source by an equal key.
CELLS = 4096


def word_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, digest of the text and its number of words (null text: 0), one row each."""
    return docs.select("doc_id", "source", F.xxhash64("text").alias("digest"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: its number, size, weight, target and the words the mix takes.

    The targets share the sum of all sizes by weight.  A target stops at
    ``max_repeats`` times the source's size, and the rest is shared again.
    Sources ordered by cap over weight reach their caps in that order, so one
    pass of running sums finds the level at which sharing ends.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table_of = F.array(*[F.lit(float(w)) for w in weights])
    numbered = (per_source.withColumn("source_no", F.row_number().over(by_name))
                .withColumn("weight", F.element_at(table_of, (F.col("source_no") - 1) % len(weights) + 1))
                .withColumn("cap", max_repeats * F.col("source_size").cast("double")))
    whole = Window.partitionBy()
    earlier = (Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
               .rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("source_size").over(whole)
    left = total - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    capped = (numbered.withColumn("total", total)
              .withColumn("capped", F.col("cap") / F.col("weight") <= left / weight_left))
    open_words = F.col("total") - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(whole)
    open_weight = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(whole)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * open_words / open_weight)
    return (capped.withColumn("target", target)
            .withColumn("take", F.least(F.round("target"), F.col("cap")).cast("long"))
            .select("source", "source_no", "source_size", "target", "take"))


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """slot, source_no, block: which block of which source fills each slot of the mix.

    ``sources`` is a written table.  The sequence gives a source its share of
    slots to within a few; missing ones close the mix and spare ones go.
    """
    spark = sources.sparkSession
    blocks = F.ceil(F.col("take") / block_words)
    so_far = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy()
    shares = (sources.where("take > 0").withColumn("blocks", blocks)
              .withColumn("high", F.sum("take").over(so_far) / F.sum("take").over(whole))
              .withColumn("low", (F.sum("take").over(so_far) - F.col("take")) / F.sum("take").over(whole)))
    slots = sources.select(F.coalesce(F.sum(blocks), F.lit(0))).first()[0]
    cells = shares.select("source_no", "blocks", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell"))
    points = (spark.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", (F.col("slot") % PERIOD) * STEP % PERIOD / F.lit(float(PERIOD)))
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    dealt = staged(points.join(cells, "cell").where("point >= low and point < high")
                   .select("slot", "source_no", "blocks", spread("slot").alias("mixed")), "mix-slots")
    # Slots of a source are ranked in slot order inside ranges of slots.
    ranges = dealt.withColumn("range", F.floor(F.col("slot") / 100_000))
    before = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = (ranges.groupBy("source_no", "range").agg(F.count("*").alias("n"))
              .select("source_no", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    inside = Window.partitionBy("source_no", "range").orderBy("slot")
    ranked = (ranges.join(counts, ["source_no", "range"])
              .withColumn("block", F.col("base") + F.row_number().over(inside) - 1)
              .where("block < blocks").select("slot", "source_no", "block"))
    have = dealt.groupBy("source_no").agg(F.count("*").alias("have"))
    closing = (shares.join(have, "source_no", "left").withColumn("have", F.coalesce("have", F.lit(0)))
               .where("have < blocks")
               .select("source_no", F.explode(F.sequence("have", F.col("blocks") - 1)).alias("block"))
               .select((F.col("block") + slots).alias("slot"), "source_no", "block"))
    return ranked.unionByName(closing)


def mix(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS,
        block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (doc_id, source, text): its pieces in order, and its documents.

    Pieces: slot, row, repeat, first word and number of words of each stretch
    of a document.  Documents: every row of ``docs`` with its size, its
    source's size and target, and the words taken from it over all repeats.
    Null and empty texts have size 0 and take no part; repeated rows are
    documents of their own; an empty table gives an empty mix.  Only the three
    named columns are read.  The shuffle is a hash, so reruns agree.
    """
    rows = staged(word_sizes(docs).withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    sources = staged(source_targets(rows, weights, max_repeats), "mix-sources")
    numbered = staged(rows.join(sources, rows["source"].eqNullSafe(sources["source"]))
                      .select("row", "doc_id", rows["source"], "digest", "size", "source_no", "source_size",
                              "target", "take", spread("doc_id", "digest").alias("mixed")), "mix-documents")
    placed = running_total(numbered, "source_no", F.col("size"), ["mixed", "row"], "start", numbered.count())
    repeats = F.sequence(F.lit(0), F.ceil(F.col("take") / F.col("source_size")).cast("int") - 1)
    stretches = (placed.where("size > 0 and take > 0").withColumn("repeat", F.explode(repeats))
                 .withColumn("first", F.col("repeat") * F.col("source_size") + F.col("start"))
                 .withColumn("end", F.least(F.col("first") + F.col("size"), F.col("take"))).where("first < end")
                 .withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / block_words),
                                                           F.floor((F.col("end") - 1) / block_words))))
                 .withColumn("from", F.greatest("first", F.col("block") * block_words))
                 .withColumn("words", F.least("end", (F.col("block") + 1) * block_words) - F.col("from")))
    pieces = (stretches.join(schedule(sources, block_words), ["source_no", "block"])
              .select("slot", "from", "row", "repeat", (F.col("from") - F.col("first")).alias("first_word"), "words"))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    documents = (numbered.join(taken, "row", "left")
                 .select("doc_id", "source", "digest", "size", "source_size", "target",
                         F.coalesce("taken", F.lit(0)).alias("taken")))
    return pieces, documents


def mixed_documents(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, to the nearest whole number."""
    _, decided = mix(docs, weights, max_repeats)
    times = (decided.where("size > 0").groupBy("doc_id", "source", "digest")
             .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times")).where("times > 0"))
    d, t = docs.alias("d"), times.alias("t")
    repeat = "_".join(["repeat", *docs.columns])  # a name that no column of the documents has
    return (d.join(t, F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")) & F.col("d.source").eqNullSafe(F.col("t.source"))
                   & (F.xxhash64("d.text") == F.col("t.digest")))
            .select("d.*", F.explode(F.sequence(F.lit(1), F.col("t.times"))).alias(repeat)).drop(repeat))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from every document, with its source's size and target."""
    _, documents = mix(table(spark, folder, "documents"))
    return documents.select("doc_id", "source", "size", "source_size", "target", "taken")
