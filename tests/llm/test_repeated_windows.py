"""Windows of words that earlier documents have, against brute force."""

import hashlib
import random

import pytest

from cartlake.llm import queries, repeated_windows
from cartlake.llm.repeated_windows import remove_repeated_windows
from tests.llm.conftest import prose


def _expected(docs, length):
    """``(doc_id, words, kept words)`` of every row by comparing all windows."""
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in docs]
    first = {}
    for doc_id, words in split:
        for at in range(len(words) - length + 1) if doc_id is not None else ():
            window = tuple(words[at:at + length])
            first[window] = min(first.get(window, doc_id), doc_id)
    out = []
    for doc_id, words in split:
        gone = {at + i for at in range(len(words) - length + 1) if doc_id is not None
                and first[tuple(words[at:at + length])] < doc_id for i in range(length)}
        out.append((doc_id, len(words), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


def _same(spark, rows, length):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = remove_repeated_windows(docs, length).collect()
    assert sorted(((r.doc_id, r.n_words, r.kept) for r in got), key=str) == _expected(rows, length)
    for row in got:
        removed = sum(s.end - s.start for s in row.removed)
        assert row.n_words - removed == len(row.kept.split(" ")) - (row.kept == "")


@pytest.mark.parametrize("crowded", [50_000, 3])
def test_shared_passages(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_windows, "CROWDED", crowded)
    rng = random.Random(5)
    passages = [prose(i, 40).split() for i in range(4)]
    rows = []
    for i in range(60):
        words = prose(100 + i, 30).split()
        for _ in range(i % 4):
            part = rng.choice(passages)
            start = rng.randrange(25)
            words[rng.randrange(len(words)):0] = part[start:start + rng.randrange(5, 40)]
        if i % 5 == 0:
            words[3] = "changed"
        rows.append((rng.randrange(1000) * 100 + i, " ".join(words)))
    rows += [(7, "x " * 50), (8, "x " * 20), (9, "x y " * 30), (10, "y x " * 30)]
    _same(spark, rows, 13)
    _same(spark, rows, 6)


def test_odd_rows(spark, odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    rows += [(6, prose(1, 300)), (3, prose(2, 500))]  # ids of other rows
    _same(spark, rows, 13)
    assert remove_repeated_windows(odd_docs).count() == odd_docs.count()
    assert remove_repeated_windows(no_docs).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_windows(no_docs, 4)


def test_job_rows(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = {(r.doc_id, r.n_words, r.n_removed, r.kept_sha256)
           for r in queries.documents_without_repeated_windows(spark, sf001).collect()
           if r.n_kept == r.n_words - r.n_removed}
    assert got == {(doc_id, n, n - len(kept.split(" ")) + (kept == ""), hashlib.sha256(kept.encode()).hexdigest())
                   for doc_id, n, kept in _expected(docs, 13)}
    assert any(removed for _, _, removed, _ in got)
