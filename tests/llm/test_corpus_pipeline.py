"""The stages from raw documents to packed sequences."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, docs):
    kept, ids = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
        kept = spark.createDataFrame(kept.collect(), docs.schema)
        ids.append([r["doc_id"] for r in kept.collect()])
    language, exact, near, mixed = ids
    assert set(r["doc_id"] for r in docs.collect()) - set(language) == {202, 203, 204, 205}
    assert {7, 206, 207} & set(exact) == {206}
    assert len(set(near) & set(range(300, 330))) == 1 and len({200, 201} & set(near)) == 1
    assert set(mixed) <= set(near)
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, "")
    assert {r["doc_id"] for r in packed.collect()} == set(mixed)


def test_texts_stay_when_none_is_labelled(spark, docs, texts):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.in_a_known_language(spark, unlabelled, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(texts) - {202, 203, 204, 205}


def test_empty_table_passes_through(spark, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, "").count() == 0
