"""The corpus jobs' compact rows."""

import hashlib

from cartlake.llm import queries
from cartlake.llm.personal_data import KINDS, regular_spans


def test_personal_data_rows(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = queries.document_personal_data(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = regular_spans(texts[row.doc_id] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(s[0] == kind for s in found) for kind in KINDS]
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.n_discovered or row.spans == listed
