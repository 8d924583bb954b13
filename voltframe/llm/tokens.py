"""Token ids and token counts of texts, each distinct stretch of a text encoded once per task.

Both tokenizers split a text into stretches that they encode on their own.  A
task keeps the tokens of stretches met lately, within a bound, and joins them,
which gives exactly what encoding the whole text gives.
"""

from __future__ import annotations

import os
import re
import struct

import regex

from voltframe.llm.kept import Kept

#: Texts of letters below this one are split by a pattern of plain character lists, which is several times faster.
COMMON = "\u0250"
_LETTERS, _NUMBERS, _SPACES = ("".join(re.escape(c) for c in map(chr, range(ord(COMMON))) if regex.match(kind, c))
                               for kind in (r"\p{L}", r"\p{N}", r"\p{White_Space}"))
#: White space as tokenizers know it; Python's own class also holds the control characters U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def load(path: str):
    """The tokenizer of a file.  It lives as long as the task that uses it, so workers that wait hold no memory."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _special(tokenizer) -> list[str]:
    return [t.content for t in tokenizer.get_added_tokens_decoder().values()]


class WordIds:
    """Ids, as little-endian 32-bit numbers, of a tokenizer that reads lower-case words and drops white space."""

    PIECE = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_SPACES}{_LETTERS}{_NUMBERS}]+")
    WORD = re.compile(f"[^{SPACE}]+")

    def __init__(self, path: str):
        self.tokenizer = load(path)
        self.special = _special(self.tokenizer)
        self.letters = {b: c for c, b in byte_letters().items()}
        self.pieces, self.words = Kept(self._piece), Kept(self._whole, 50_000)

    def _piece(self, piece: str) -> bytes:
        if not piece.isalpha():
            return self._whole(piece)
        found = self.tokenizer.model.tokenize(piece if piece.isascii() else "".join(map(self.letters.get, piece.encode())))
        return struct.pack(f"<{len(found)}I", *[t.id for t in found])

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self._whole(text)
        if text.isascii() or max(text) < COMMON:
            return b"".join(map(self.pieces.__getitem__, self.PIECE.findall(text.lower())))
        return b"".join(map(self.words.__getitem__, self.WORD.findall(text)))


class TokenCounts:
    """Token counts of a byte-level tokenizer that keeps a space with the word after it."""

    STRETCH = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

    def __init__(self, path: str):
        self.tokenizer = load(path)
        self.special = _special(self.tokenizer)
        self.kept = Kept(self._whole)

    def _whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str) -> int:
        # White space before a special token is split another way, so such texts are encoded whole.
        if any(s in text for s in self.special):
            return self._whole(text)
        return sum(map(self.kept.__getitem__, self.STRETCH.findall(text)))


def portions(texts: list, chars: int = 2_000_000):
    """Start and end of stretches of ``texts`` of about ``chars`` characters, so memory stays bounded."""
    start = held = 0
    for i, t in enumerate(texts):
        held += len(t)
        if held >= chars:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
