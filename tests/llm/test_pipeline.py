"""The corpus pipeline as a whole.  All texts are made up for the test."""

import random

import corpus_pipeline
from voltframe.llm import packing

from tests.llm.conftest import SCHEMA, prose


def documents(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_every_stage_works_on_what_the_one_before_kept(spark, scratch, corpus_rows, monkeypatch):
    rng, counts = random.Random(7), []
    rows = corpus_rows + [(1000 + i, prose(rng, "en", 150), "en", rng.choice("aab"), 1, "t", 2, 3) for i in range(60)]
    staged = corpus_pipeline.staged
    monkeypatch.setattr(corpus_pipeline, "staged", lambda df, name: counts.append(staged(df, name)) or counts[-1])
    packed = corpus_pipeline.run(spark, documents(spark, scratch / "all", rows)).toPandas()
    *kept, last = counts
    assert all(df.columns == [c.split()[0] for c in SCHEMA.split(", ")] for df in kept)
    known, good, single, mixed = ({r.doc_id for r in df.select("doc_id").collect()} for df in kept)
    assert {i for i, *_ in rows} >= known >= good >= single >= mixed and len(mixed) > 30
    texts = [t for i, t, *_ in rows if i in single]
    assert len(texts) == len(set(texts))
    assert set(packed.doc_id) == mixed
    for _, held in packed.sort_values("offset").groupby("sequence_id"):
        ends = (held.offset + held.length).tolist()
        assert held.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY


def test_an_empty_table_gives_no_sequences(spark, scratch):
    assert corpus_pipeline.run(spark, documents(spark, scratch / "none", [])).count() == 0


def test_stretches_of_sequences_hold_the_whole_mix(spark, scratch):
    rng = random.Random(3)
    rows = [(i, 0, 0, rng.choice([900, 700, 300, 100, 40, 10]), i) for i in range(6000)]
    spark.createDataFrame(rows, packing.PIECES).write.parquet(str(scratch / "pieces"))
    packed = packing.pack(spark.read.parquet(str(scratch / "pieces"))).toPandas()
    assert sorted(packed.sequence_id.unique()) == list(range(packed.sequence_id.nunique()))
    stretch = packed.sequence_id * 10 // packed.sequence_id.nunique()
    for length in (900, 700, 300):  # the smallest share few sequences
        shares = (packed.length == length).groupby(stretch).sum()
        assert shares.max() < 1.5 * shares.mean() and shares.min() > 0.5 * shares.mean()
