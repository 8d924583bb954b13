"""Encoding by prefixes against the tokenizer's own encoding.  All texts are made up for the test."""

import random

import pyarrow as pa
from tokenizers import Tokenizer

from voltframe.llm import bpe

PARTS = ["a", "aa", "ab", " ", "  ", "\n", "\t", "the", "ing", "é", "中", "😀", "\x1c", "\x85", "　", "1", "12", "'s",
         "'ll", "<|endoftext|>", "!!", "...", "A", "_", "\x00", "힣", "\U000323b0", "՘", "̀"]


def test_ids_equal_the_tokenizers_own(tokenizers_dir):
    path = str(tokenizers_dir / bpe.TOKENIZER)
    tokenizer, encoder, rng = Tokenizer.from_file(path), bpe.Encoder(path), random.Random(4)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    texts += ["".join(rng.choice("aAbB ") for _ in range(rng.randint(0, 40))) for _ in range(1000)] + ["a" * 3000, " " * 3000]
    for text, wanted in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        ids = encoder.encode(text)
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == wanted.ids, text


def test_every_row_is_encoded_and_decoded(spark, corpus, corpus_rows, nothing, tokenizers_dir):
    path = str(tokenizers_dir / bpe.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    rows = {r.doc_id: r for r in bpe.decode_ids(bpe.encode_texts(corpus, path), path).collect()}
    assert len(rows) == len(corpus_rows)
    for doc_id, text, *_ in corpus_rows:
        assert rows[doc_id].ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[doc_id].text == (text or "")
    assert bpe.encode_texts(nothing, path).count() == 0


def test_ids_that_form_no_character_decode_like_the_tokenizer(spark, tokenizers_dir):
    path = str(tokenizers_dir / bpe.TOKENIZER)
    tokenizer, rng = Tokenizer.from_file(path), random.Random(6)
    ids = [[rng.choice([rng.randrange(256), rng.randrange(50257)]) for _ in range(rng.randint(0, 6))] for _ in range(200)]
    encoded = spark.createDataFrame(list(enumerate(ids)), "doc_id long, ids array<int>")
    found = {r.doc_id: r.text for r in bpe.decode_ids(encoded, path).collect()}
    assert found == {i: tokenizer.decode(x, skip_special_tokens=False) for i, x in enumerate(ids)}


def test_large_batches_are_decoded_in_parts():
    ids = [[n] * n for n in (0, 3, 4, 0, 9, 1, 0)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(7)), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])
    parts = [p["ids"].to_pylist() for p in bpe._parts(batch, 5)]
    assert [x for p in parts for x in p] == ids and len(parts) == 3
    assert not list(bpe._parts(batch.slice(0, 0), 5))
