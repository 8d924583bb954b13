"""A small corpus that every corpus operator is tried on.  All texts are made up for the tests."""

import os
import random
from pathlib import Path

import pytest

WORDS = {"en": "the of and to house river walks green under seven bridge morning letter paper".split(),
         "de": "der die und zu haus fluss geht unter sieben brücke morgen brief schönes grün".split()}
SCHEMA = "doc_id long, text string, lang string, source string, size long, target string, row int, component long"


def prose(rng: random.Random, lang: str, n: int) -> str:
    words = [rng.choice(WORDS[lang]) + rng.choice(["", "", "", "s", "er", "ly"]) for _ in range(n)]
    return " ".join(w + rng.choice(["", "", "", ".", ",", "\n"]) for w in words)


@pytest.fixture(scope="session")
def corpus_rows():
    """Ordinary texts, near copies, exact copies, null, empty, blank and very long ones, and names that clash."""
    rng = random.Random(5)
    texts = [(prose(rng, lang := rng.choice(["en", "de"]), rng.randint(3, 160)), lang) for _ in range(60)]
    base = prose(rng, "en", 120)
    for at in range(0, 100, 9):
        words = base.split(" ")
        words[at] = "changed"
        texts.append((" ".join(words), "en"))
    texts += [(base, "en")] * 4 + [(None, "en"), (None, None), ("", None), (" \n\t", "de"), ("word", "en"), ("123 !!", "en"),
                                   (prose(rng, "de", 9000), "de"), ("x" * 5000, None), ("<|endoftext|>  two  <|endoftext|>", "en")]
    return [(i, t, lang, rng.choice(["a", "a", "a", "b", "é", None]), 1, "t", 2, 3) for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="session")
def corpus(spark, corpus_rows):
    return spark.createDataFrame(corpus_rows, SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
