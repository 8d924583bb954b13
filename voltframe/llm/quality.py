"""Quality rules that compare documents with the usual text of their language.

Each language has two reference histograms, over character classes and over
common words, summed over the whole corpus.  A document is junk when it is far
from every language by the Jensen-Shannon distance: prose in capitals, tables,
word lists and symbol noise shift these histograms while leaving the words
looking like words.  Short texts have noisy histograms, so each comparison
asks for a least length.  Plain counts (repeats, length) are checked first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.common import staged, table
from voltframe.llm.near_copies import _WordHashes

#: Common function words of English, French, German and Spanish.
COMMON_WORDS = """
a an and are as at be by for from in is it of on or that the this to was with
au aux ce dans des du est et la le les ne par pas pour que qui sur un une
das dem den der des die ein eine ist mit nicht sich und von zu
con de del el en es las los no por se su una y
""".split()
#: Bins of the word histogram: the common words, marks that stand alone, and all other words.
WORD_BINS = len(set(COMMON_WORDS)) + 2
SYMBOLS = b"#*$%&|<>"
#: Character classes by byte: the rest (control characters) counts as white space.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
    "stop": b".,;:?'\"-()", "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~", "other script": bytes(range(128, 256)),
}
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Greatest distance from the nearest language: a part for any length, and one that falls with the root of the
#: number of words, as the noise of a histogram does.
CHARACTER_DISTANCE, WORD_DISTANCE = (0.11, 1.4), (0.08, 3.0)
#: Words a text needs before its common words are compared.
WORDS_COMPARED = 40

_CLASS = np.zeros(256, np.int64)
for _i, _bytes in enumerate(CLASSES.values(), 1):
    _CLASS[list(_bytes)] = _i
_TO_CLASS = np.eye(len(CLASSES) + 1, dtype=np.int64)[_CLASS]
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_STARTS = (np.arange(256) & 0xC0) != 0x80  # bytes that start a code point
_FACTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(hashes: np.ndarray) -> int:
    """Number of words inside windows of ``WINDOW`` words that occur twice or more."""
    n = len(hashes) - WINDOW + 1
    if n < 2:
        return 0
    rolled = hashes[:n].copy()
    for i in range(1, WINDOW):
        rolled *= np.uint64(0x9E3779B97F4A7C15)
        rolled += hashes[i:i + n]
    order = np.argsort(rolled)
    same = rolled[order[1:]] == rolled[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(edges, again, 1)
    np.add.at(edges, again + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


class Measure:
    """Counts and histograms of whole texts."""

    def __init__(self):
        self.hashes = _WordHashes()
        bins = dict(zip(dict.fromkeys(w.encode() for w in COMMON_WORDS), range(WORD_BINS)))
        bins |= {bytes([c]): WORD_BINS - 2 for c in CLASSES["stop"] + CLASSES["symbol"]}  # marks that stand alone
        known = sorted((_WordHashes()[w], i) for w, i in bins.items())
        self.common = np.array([h for h, _ in known], np.uint64)
        self.bins = np.array([i for _, i in known])

    def __call__(self, text: bytes) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Plain counts, character-class histogram and common-word histogram (the last bin: other words)."""
        if len(self.hashes) > 150_000:
            self.hashes.clear()
        words = text.split()
        h = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        by_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        lines = [x for x in text.split(b"\n") if x.strip()]
        at = np.searchsorted(self.common, h).clip(max=len(self.common) - 1)
        bins = np.where(self.common[at] == h, self.bins[at], WORD_BINS - 1)
        counts = [len(words), int(by_byte[_STARTS & ~_SPACE].sum()), int(by_byte[list(SYMBOLS)].sum()),
                  len(lines) - len(set(lines)), repeated_words(h)]
        return counts, (by_byte @ _TO_CLASS)[1:], np.bincount(bins, minlength=WORD_BINS)


def base_failed(counts) -> bool:
    return counts[0] < LEAST_WORDS or 100 * counts[4] > MOST_REPEATED_PERCENT * counts[0]


def distance(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of a histogram from each reference."""
    p = counts / max(1, counts.sum())
    m = (p + references) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1)
        right = np.where(references > 0, references * np.log2(references / m), 0).sum(axis=1)
    return np.sqrt(np.maximum(0, (left + right) / 2))


def unlike(histogram: np.ndarray, references: np.ndarray) -> bool:
    """Whether a text is far from every language by its characters or by its common words."""
    cut = len(CLASSES)
    n = histogram[cut:].sum()
    for part, (least, noise), words in ((np.s_[:cut], CHARACTER_DISTANCE, 1), (np.s_[cut:], WORD_DISTANCE, WORDS_COMPARED)):
        usual = references[:, part] / references[:, part].sum(axis=1, keepdims=True)
        if n >= words and distance(histogram[part], usual).min() > least + noise / np.sqrt(n):
            return True
    return False


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    measure, names = Measure(), [f.split()[0] for f in _FACTS.split(", ")]
    for batch in batches:
        rows = [measure(t or b"") for t in batch["body"]]
        out = pd.DataFrame([r[0] for r in rows], columns=names, index=batch.index)
        out["histogram"] = [np.concatenate(r[1:]).astype("<i4").tobytes() for r in rows]
        yield pd.concat([batch.drop(columns="body"), out], axis=1)


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Summed histogram per language of the texts that pass the plain counts."""
    for batch in batches:
        fine = (batch["n_words"] >= LEAST_WORDS) & (100 * batch["n_repeat_words"] <= MOST_REPEATED_PERCENT * batch["n_words"])
        for lang, rows in batch[fine].groupby("lang"):
            total = sum(np.frombuffer(h, "<i4").astype(np.int64) for h in rows["histogram"])
            yield pd.DataFrame({"lang": lang, "bin": np.arange(len(total)), "n": total})


_SUMS = "lang string, bin long, n long"


def references(sums: DataFrame) -> np.ndarray:
    """One histogram per language, over all rows of ``sums`` (lang, bin, n)."""
    held = sums.groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    return held.pivot(index="lang", columns="bin", values="n").to_numpy(float).reshape(-1, len(CLASSES) + WORD_BINS)


def verdict(usual: np.ndarray):
    """A column function from the facts of a text to whether it is kept."""

    @F.pandas_udf("boolean")
    def keep(n_words: pd.Series, n_repeat_words: pd.Series, histogram: pd.Series) -> pd.Series:
        return pd.Series([not base_failed((n, 0, 0, 0, r))
                          and not (len(usual) and unlike(np.frombuffer(h, "<i4").astype(float), usual))
                          for n, r, h in zip(n_words, n_repeat_words, histogram)], dtype=bool)

    return keep


def judge(docs: DataFrame) -> DataFrame:
    """doc_id, plain counts, base_failed and kept of every row of ``docs`` (doc_id, text, lang).

    A null text has no words and fails.  Without any labelled language there
    is nothing to compare with, and the plain counts decide alone.
    """
    measured = staged(docs.select("doc_id", "lang", F.col("text").cast("binary").alias("body"))
                      .mapInPandas(_measured, f"doc_id long, lang string, {_FACTS}, histogram binary"), "quality-facts")
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.select("doc_id", *[f.split()[0] for f in _FACTS.split(", ")], failed.alias("base_failed"),
                           verdict(references(measured.mapInPandas(_summed, _SUMS)))("n_words", "n_repeat_words", "histogram").alias("kept"))


def of_good_quality(docs: DataFrame) -> DataFrame:
    """``docs`` that are kept; texts are read twice rather than shuffled."""
    body = docs.select("lang", F.col("text").cast("binary").alias("body"))
    usual = references(body.mapInPandas(lambda batches: _summed(_measured(batches)), _SUMS))

    @F.pandas_udf("boolean")
    def keep(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        measure = Measure()
        for batch in batches:
            facts = [measure(t or b"") for t in batch]
            yield pd.Series([not base_failed(c) and not (len(usual) and unlike(np.concatenate(h).astype(float), usual))
                             for c, *h in facts], dtype=bool)

    return docs.where(keep(F.col("text").cast("binary")))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(table(spark, folder, "documents"))
