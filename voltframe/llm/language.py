"""Language identification by a recurrent network over the bytes of each word.

Words are read one by one, long ones in parts, without the words around them.

The network is trained on a bounded sample of labelled documents, then labels
every position of every word.  A document's language is the one with the
highest mean probability over its positions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.common import spread, table
from voltframe.llm.recurrent import Network, Reader, padded, parts, train
from voltframe.llm.tokens import portions

#: Documents of each language in the training sample, and characters taken from each.
SAMPLE, SAMPLE_CHARS = 1000, 480
UNDETERMINED = "und"
#: Documents whose best language scores lower are rejected by the filter.
LEAST_SCORE = 0.4
_LATIN = re.compile(rb"[A-Za-z]")


def held_out():
    """Every fourth document is kept from training, to measure accuracy on; so is one without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))


def fit(docs: DataFrame, sample: int = SAMPLE) -> tuple[Network | None, list[str]]:
    """A network and its languages, from about ``sample`` labelled documents of each, or all of a rarer one."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    shares = [x for r in labelled.groupBy("lang").count().collect() for x in (F.lit(r["lang"]), F.lit(min(1.0, sample / r["count"])))]
    if not shares:
        return None, []
    length = F.length("text")
    start = 1 + F.floor(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(length - SAMPLE_CHARS, F.lit(1))))
    rows = (labelled.where(spread("doc_id") <= F.create_map(*shares)[F.col("lang")] * F.lit(2.0 ** 62))
            .select("lang", F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).cast("binary").alias("body"))
            .where(F.octet_length("body") > 0).toPandas())
    if rows.empty:
        return None, []
    rows = rows.sort_values(["lang", "body"])
    languages = sorted(rows["lang"].unique())
    cut = [parts(bytes(b)) for b in rows["body"]]
    wanted = np.repeat([languages.index(x) for x in rows["lang"]], [len(c) for c in cut])
    return train(padded([w for c in cut for w in c]), wanted, len(languages)), languages


def _has_letter(text: bytes) -> bool:
    return bool(_LATIN.search(text)) or any(c.isalpha() for c in text.decode("utf-8", "replace"))


def detector(net: Network | None, languages: list[str]):
    """A column function from text (binary) to the language and its score."""

    @F.pandas_udf("lang_pred string, score double")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = Reader(net) if languages else None
        for batch in batches:
            texts = [t or b"" for t in batch]
            found = [(UNDETERMINED, 0.0)] * len(texts)
            for a, b in portions(texts):
                known = [i for i in range(a, b) if reader and _has_letter(texts[i])]
                if known:
                    shares = reader.pooled([texts[i] for i in known])
                    for i, k, p in zip(known, shares.argmax(axis=1), shares.max(axis=1)):
                        found[i] = languages[k], min(1.0, float(p))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return detect


def identify(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every row of ``docs`` (doc_id, text, lang).

    A text that is null or has no letter is ``und`` with score 0.  So is every
    text when no labelled row can be learned from.
    """
    detect = detector(*fit(docs, sample))
    return (docs.select("doc_id", held_out().alias("held_out"), detect(F.col("text").cast("binary")).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text is in none of the learned languages."""
    detect = detector(*fit(docs))
    found = detect(F.col("text").cast("binary"))
    return docs.where(found["score"] >= LEAST_SCORE)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return identify(table(spark, folder, "documents"))
