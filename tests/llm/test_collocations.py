"""Phrases of words that occur together, against counting all phrases."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartlake.llm.collocations import collocations
from tests.llm.conftest import prose


def _expected(docs, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= min_count and len(p) > 1}
        covered = Counter()
        for phrase, a in frequent.items():
            for n in range(2, len(phrase)):
                for i in range(len(phrase) - n + 1):
                    covered[phrase[i:i + n]] = max(covered[phrase[i:i + n]], a)
        rows = []
        for phrase, a in frequent.items():
            if covered[phrase] * 100 < 80 * a:
                score, _, left, right = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k,
                                             found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("cells", [1 << 26, 1 << 15])
def test_equals_counting_all_phrases(spark, cells):
    fixed = ["over the moon again", "Over the moon", "red tape red tape red", "as it were", "été à la mer"]
    docs = [(prose(i, 60, vocabulary=25) + " " + fixed[i % 5] + ", " + fixed[i * 7 % 5], ["en", "fr", None][i % 3])
            for i in range(150)]
    got = collocations(spark.createDataFrame(docs, "text string, lang string"), 6, 120, cells).collect()
    expected = _expected(docs, 6, 120)
    assert sorted(map(tuple, got)) == expected
    assert {len(row[2].split()) for row in expected} == {2, 3, 4}


def test_odd_rows(spark, odd_docs, no_docs):
    docs = [(r.text, r.lang) for r in odd_docs.collect()]
    assert sorted(map(tuple, collocations(odd_docs, 4, 300).collect())) == _expected(docs, 4, 300)
    assert collocations(no_docs).count() == 0
    assert collocations(odd_docs.withColumn("text", F.lit(None).cast("string"))).count() == 0


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang")
    assert sorted(map(tuple, collocations(docs).collect())) == _expected([tuple(r) for r in docs.collect()], 30, 2000)
