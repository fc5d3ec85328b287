"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from cartlake.llm import queries, ranked_search
from cartlake.llm.ranked_search import ImpactList, best_documents, search_documents
from tests.llm.conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _expected(docs, items, k):
    bags = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    bags = [(doc_id, bag, sum(bag.values())) for doc_id, bag in bags if bag]
    n_docs, n_terms = len(bags), sum(n for _, _, n in bags)
    holders = Counter(t for _, bag, _ in bags for t in bag)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(_terms(text))
    out = []
    for item, terms in queries.items():
        scores = []
        for doc_id, bag, n in bags:
            m = 100 - 50 + 50 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in terms if t in bag)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def _rows(found):
    return sorted(((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect()), key=str)


@pytest.mark.parametrize("limits", [{}, {"BLOCK_TERMS": 300, "QUERY_TERMS": 40}])
def test_equals_scoring_all_documents(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranked_search, name, value)
    docs = [(i * 7 % 211, prose(i % 150, 5 + i % 60, vocabulary=80)) for i in range(211)]  # with copies: ties
    items = [(i, prose(500 + i, 12, vocabulary=90)) for i in range(8)] + [(2, "more terms"), (None, "ab"), (9, None), (10, "?!")]
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(items, "item_id long, text string"), 10)
    assert _rows(found) == _expected(docs, items, 10)


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "É ü 漢字 end here"), (2, "12 " + "a" * 3000)], "item_id long, text string")
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert _rows(search_documents(odd_docs, items)) == _expected(docs, [tuple(r) for r in items.collect()], 50)
    assert search_documents(no_docs, items).count() == 0
    assert search_documents(odd_docs, items.limit(0)).count() == 0


def test_reading_stops_early():
    # one document leads both lists; the rest cannot reach it
    ids, docs = np.arange(10_000), np.arange(10_000)
    impacts = np.where(docs == 77, 1000, 10 + docs % 7)
    lists = [ImpactList.of(docs, impacts), ImpactList.of(docs, impacts[::-1].copy())]
    read = []
    for x in lists:
        places, x_type = x.places, type(x)
        x.places = lambda d, places=places: read.append(len(d)) or places(d)
        assert x_type is ImpactList
    scores, found = best_documents(lists, ids, 1, np.empty(0, np.int64), np.empty(0, np.int64))
    assert found.tolist() == [77] and scores[0] == max(impacts + impacts[::-1])
    assert sum(read) < 1000


def test_job_rows(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    assert _rows(queries.benchmark_search(spark, sf001)) == _expected(docs, items, 50)
