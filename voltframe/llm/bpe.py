"""Byte-level BPE encoding by the last token of every prefix, and decoding.

BPE gives every prefix of a stretch exactly one encoding, so the prefix has
one last token.  That token is among the vocabulary entries that end there,
which an automaton finds for all prefixes in one pass, and it is the one that
BPE leaves apart from the last token of the shorter prefix before it.  The
ids follow from the end of the stretch backwards.  No merge is ever carried
out, and the work grows with the length of the stretch alone.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.common import table
from voltframe.llm.kept import Kept
from voltframe.llm.tokens import COMMON, byte_letters, load, portions

TOKENIZER = "byte_bpe_50k.json"

def stretch_pattern(letters: str, numbers: str, spaces: str) -> str:
    """How byte-level tokenizers split a text: contractions, words, numbers, marks and white space."""
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
            rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


_CLASSES = r"\p{L}", r"\p{N}", r"\p{White_Space}"
_ANY_TEXT = regex.compile(stretch_pattern(*_CLASSES))
_LETTER, _NUMBER, _SPACE = map(regex.compile, _CLASSES)


def token_bytes(held: dict) -> dict[int, bytes]:
    """The bytes that each id of a tokenizer file stands for, special tokens included."""
    byte_of = byte_letters()
    return ({i: bytes(byte_of[c] for c in t) for t, i in held["model"]["vocab"].items()}
            | {t["id"]: t["content"].encode() for t in held["added_tokens"]})


@lru_cache(maxsize=1)
def bytes_by_id(path: str) -> list[bytes]:
    """Bytes of all ids in order.  Decoding needs no more, and this takes a small part of a vocabulary's memory."""
    held = token_bytes(json.loads(Path(path).read_text(encoding="utf-8")))
    return [held.get(i, b"") for i in range(max(held) + 1)]


class Vocabulary:
    """Tokens and merges of a byte-level BPE file, ready for encoding by prefixes."""

    def __init__(self, path: str):
        held = json.loads(Path(path).read_text(encoding="utf-8"))
        model = held["model"]
        ids = model["vocab"]
        self.bytes = token_bytes(held)
        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        #: Order of the merge that makes a token of two others, by the pair; and by token, with its two parts.
        self.order = {(ids[a], ids[b]): n for n, (a, b) in enumerate(pairs)}
        self.made = {ids[a + b]: (n, ids[a], ids[b]) for n, (a, b) in reversed(list(enumerate(pairs)))}
        self.suffixes = ahocorasick.Automaton()
        usable: set[int] = set()
        for token, i in sorted(ids.items(), key=lambda x: self.made.get(x[1], (-1,))[0]):
            if i in self.made:
                n, a, b = self.made[i]
                if not (a in usable and b in usable and self._apart(a, b, n)):
                    continue  # BPE never ends with this token
            elif len(token) > 1:
                continue
            usable.add(i)
            self.suffixes.add_word(self.bytes[i].decode("latin-1"), (i, len(self.bytes[i])))
        self.suffixes.make_automaton()
        self.apart = lru_cache(maxsize=1 << 17)(self._apart)
        self.splitter = load(path).pre_tokenizer
        self.known = {c: self._as_known(c) for c in map(chr, range(ord(COMMON)))}
        common = [[c for c in self.known if kind.match(c)] for kind in (_LETTER, _NUMBER, _SPACE)]
        self.common = re.compile(stretch_pattern(*("".join(map(re.escape, found)) for found in common)))

    def _apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether BPE keeps two neighbouring tokens apart in the merges before ``until``.

        Time runs backwards: whichever neighbour was made later is taken apart
        again, down to bytes, and at no time may a merge across the border have
        come before the merges that used up its two sides.  Of equal merges the
        leftmost comes first.
        """
        left_until = right_until = until
        while True:
            across = self.order.get((left, right))
            if across is not None and across < left_until and across <= right_until:
                return False
            a, b = self.made.get(left), self.made.get(right)
            if a and (not b or a[0] > b[0]):
                left_until, _, left = a
            elif b:
                right_until, right, _ = b
            else:
                return True

    def encode_stretch(self, text: str) -> list[int]:
        """Ids of one stretch."""
        word = text.encode().decode("latin-1")
        apart = self.apart
        last: list = [0] * len(word)  # last token of the prefix that ends here, and where that token starts
        starts = last.copy()
        for end, (token, length) in self.suffixes.iter(word):
            if not starts[end]:
                start = end + 1 - length
                if not start:
                    last[end], starts[end] = token, -1
                elif starts[start - 1] and apart(last[start - 1], token):
                    last[end], starts[end] = token, start
        ids, at = [], len(word)
        while at > 0:
            ids.append(last[at - 1])
            at = starts[at - 1]
        return ids[::-1]

    def _as_known(self, letter: str) -> bool:
        """Whether the tokenizer puts a letter into the class that ``regex`` does; it may know fewer scripts."""
        like = "a" if _LETTER.match(letter) else "1" if _NUMBER.match(letter) else None if _SPACE.match(letter) else "!"
        if like:
            return len(self.splitter.pre_tokenize_str(like + letter)) == 1
        return all(len(self.splitter.pre_tokenize_str(x + letter)) == 2 for x in "a1!")

    def stretches(self, text: str) -> list[str]:
        if text.isascii() or max(text) < COMMON:
            return self.common.findall(text)
        letters = set(text)
        for c in letters - self.known.keys():
            self.known[c] = self._as_known(c)
        if all(map(self.known.__getitem__, letters)):
            return _ANY_TEXT.findall(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class Encoder:
    """Packed ids of whole texts; a stretch met before is not encoded again."""

    def __init__(self, path: str):
        self.words = vocabulary(path)
        self.kept = Kept(self._packed)
        special = sorted(self.words.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def _packed(self, stretch: str) -> bytes:
        ids = self.words.encode_stretch(stretch)
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids; the strings of special tokens become those tokens, as the tokenizer has it."""
        if self.special is None or not any(s in text for s in self.words.special):
            return b"".join(map(self.kept.__getitem__, self.words.stretches(text)))
        out = []
        for n, part in enumerate(self.special.split(text)):
            if n % 2:
                out.append(struct.pack("<i", self.words.special[part]))
            else:
                out += map(self.kept.__getitem__, self.words.stretches(part))
        return b"".join(out)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids (array of int) of every whole text of ``docs`` (doc_id, text).

    A null text counts as empty and has no ids.  Repeated rows each get a row.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in portions(texts):
                ids = list(map(encoder.encode, texts[a:b]))
                ends = np.cumsum([0] + [len(x) // 4 for x in ids], dtype=np.int32)
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(encode, "doc_id long, ids array<int>"))


def _parts(batch: pa.RecordBatch, most: int = 500_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``most`` ids, so that few of them are Python numbers at a time."""
    part = np.cumsum(pc.list_value_length(batch["ids"]).to_numpy(zero_copy_only=False)) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that the ids stand for; bytes that form no character become U+FFFD."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = bytes_by_id(tokenizer).__getitem__
        for part in (part for batch in batches for part in _parts(batch)):
            ids, ends = part["ids"].flatten().to_numpy().tolist(), np.cumsum(pc.list_value_length(part["ids"])).tolist()
            texts = [b"".join(map(bytes_of, ids[a:b])).decode("utf-8", "replace") for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of the ids of every document, and the digest of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode_ids(encode_texts(table(spark, folder, "documents"), tokenizer), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
