"""Every stage of the corpus pipeline on odd and on empty documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, sf0001, odd_docs, no_docs, name, stage):
    kept = stage(spark, odd_docs, sf0001)
    assert stage(spark, no_docs, sf0001).count() == 0
    if name != "packing":
        assert kept.columns == odd_docs.columns
        expected = {"language": {5, 6, 7, 8, 9, 10, 11, 12, None}, "exact_duplicates": {0, 3, 4, 5, 6, 9, 10, 11, 12, None}}
        ids = {r.doc_id for r in kept.collect()}
        assert ids >= {5, 6, 10, 12} if name not in expected else ids <= expected[name]


def test_documents_without_any_label_stay(spark, sf0001, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, sf0001)
    assert {r.doc_id for r in kept.collect()} == {5, 6, 7, 8, 9, 10, 11, 12, None}
