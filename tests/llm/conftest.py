import random

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Made-up words in random order, a new line now and then."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnoprstuvwz"
    known = ["".join(random.Random(i).choices(letters, k=2 + i % 7)) for i in range(vocabulary)]
    return " ".join(rng.choice(known) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(words)).replace("\n ", "\n")


@pytest.fixture(scope="session")
def odd_texts():
    """Texts that every corpus operator must take: null, empty, blank, without letters,
    non-ASCII, copies, a near copy, and one very long."""
    base = prose(1, 300)
    return [None, "", "", " \t\n", "12 34 !!", "É ü 漢字 🙂", base, base, base.replace(" ", "  ", 1),
            base + " end", prose(2, 60_000), "a" * 3000, prose(3, 5)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Those texts with nulls in other columns, a repeated row, a row without doc_id, and
    extra columns named like ones that the operators use inside."""
    rows = [(i, text, None if i % 3 else "en", None, None) for i, text in enumerate(odd_texts)]
    docs = spark.createDataFrame(rows + [rows[6], (None, "no id here", None, None, None)], SCHEMA)
    for name in ("row", "name", "start", "fingerprint", "id", "group", "n", "content", "line", "kept"):
        docs = docs.withColumn(name, F.lit("extra"))
    return docs


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
