"""Exact and near duplicates and repeated passages against brute force."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake.llm import exact_duplicates as exact
from cartlake.llm.components import components
from cartlake.llm.fingerprints import simhash
from cartlake.llm.near_duplicates import link_fingerprints, near_duplicates
from cartlake.llm import repeated_spans
from cartlake.llm.repeated_spans import merge_spans, remove_repeated_spans
from tests.llm.conftest import SCHEMA, prose


def test_exact_duplicates_equal_grouping_by_text(odd_docs):
    groups = defaultdict(set)
    for row in odd_docs.select("doc_id", "text").collect():
        groups[re.sub("[\x20\x09-\x0D]+", " ", row.text or "")].add(row.doc_id)
    expected = {(d, min(x for x in ids if x is not None) if ids != {None} else None, len(ids),
                 hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for d in ids}
    got = exact.exact_duplicates(odd_docs).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got} == expected
    assert len(got) == len(expected)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_texts_that_share_all_but_one_block_differ(spark, monkeypatch):
    monkeypatch.setattr(exact, "BLOCK_BYTES", 4)
    texts = ["abcdabcdabcd", "abcdabcdabce", "abcdabcd", "abcdabcdabcdabcd", "abcdabcdabcd", "abcd", "abcdabcdabcdab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.keep_id for r in exact.exact_duplicates(docs).collect()}
    assert got == {i: texts.index(t) for i, t in enumerate(texts)}


def test_empty_tables(no_docs):
    assert exact.exact_duplicates(no_docs).count() == 0
    assert near_duplicates(no_docs).count() == 0
    assert remove_repeated_spans(no_docs).count() == 0


def _roots(nodes, links):
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in nodes}


def test_near_duplicates_equal_comparing_all_pairs(spark, odd_docs, odd_texts):
    more = [(100 + i, prose(9, 400) + f" x{i}" * (i % 5), None, None, None) for i in range(40)]
    docs = odd_docs.select("doc_id", "text").where("doc_id is not null").union(
        spark.createDataFrame(more, SCHEMA).select("doc_id", "text"))
    rows = docs.collect()
    prints = {r.doc_id: simhash((r.text or "").encode(), 4) for r in rows}
    expected = _roots(prints, [p for p in combinations(sorted(prints), 2)
                               if (prints[p[0]] ^ prints[p[1]]).bit_count() <= 4])
    got = near_duplicates(docs, shingle=4, max_bits=4).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == expected
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints


def test_simhash_of_short_and_empty_texts():
    assert simhash(None, 4) == simhash(b" \n", 4) == 0
    assert simhash(b"One TWO", 4) == simhash(b"one\ttwo ", 4) != 0


def test_every_close_pair_is_linked_once(spark):
    rng = np.random.default_rng(5)
    words = [int(x) for x in rng.integers(0, 2**63, 30)]
    words += [w ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 7), replace=False)) for w in words * 4]
    words = sorted(set(words))
    nodes = spark.createDataFrame(list(enumerate(words)), "node long, fingerprint long")
    expected = Counter((a, b) for a, b in combinations(range(len(words)), 2)
                       if (words[a] ^ words[b]).bit_count() <= 4)
    assert Counter(map(tuple, link_fingerprints(nodes, 4).collect())) == expected


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, x) for x in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    expected = _roots({x for link in links for x in link}, links)
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {x: r for x, r in expected.items() if x != r}


@pytest.mark.parametrize(("length", "crowded", "frequent"), [
    (256, 10_000, 10_000), (400, 10_000, 10_000), (400, 1, 10_000), (400, 10_000, 1)])
def test_repeated_spans_equal_comparing_all_strings(spark, odd_docs, monkeypatch, length, crowded, frequent):
    monkeypatch.setattr(repeated_spans, "CROWDED", crowded)
    monkeypatch.setattr(repeated_spans, "FREQUENT", frequent)
    shared, other = prose(20, 120), prose(21, 90)
    rows = [(200, prose(22, 80) + shared + prose(23, 10)), (201, shared + other), (202, prose(24, 30) + other + shared),
            (203, shared[:length]), (204, shared[1:length]), (205, other + other), (206, "ab" * 400)]
    docs = odd_docs.select("doc_id", "text").where("length(text) < 10000 or text is null").union(
        spark.createDataFrame(rows, "doc_id long, text string"))
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    expected = Counter()
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        expected[doc_id, len(text), bytes(b for b, x in zip(text, gone) if not x)] += 1
    got = remove_repeated_spans(docs, length).collect()
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == expected
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.removed) for r in got)


def test_places_of_a_frequent_passage_stay_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "FREQUENT", 100)
    passage = prose(30, 150)
    # the passage in 300 texts, and without its first bytes in 40 more
    rows = [(i, (prose(1000 + i, 5) + passage[10 * max(0, i - 299):]).encode()) for i in range(340)]
    texts = spark.createDataFrame(rows, "row long, content binary")
    joined = []
    join = type(texts).join

    def watched(left, right, on=None, how=None):
        if on == ["anchor", "run"] and how is None:
            joined.append(left.groupBy("anchor", "run").count().agg(F.max("count")).first()[0])
        return join(left, right, on, how)

    monkeypatch.setattr(type(texts), "join", watched)
    spans = repeated_spans.repeated_spans(texts, 400)
    assert spans.select("row").distinct().count() == 340
    assert joined and max(x or 0 for x in joined) <= 100


def test_merge_spans():
    assert merge_spans([(5, 9), (0, 3), (3, 4), (8, 12)]) == [[0, 4], [5, 12]]
