"""Stages of the corpus pipeline on tables with missing languages and further columns."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_documents_without_languages_and_further_columns(spark):
    rows = [(1, "The cat sat on the mat.", None, 23, 0.5, "a", 7), (2, "12 34", None, 5, 0.25, "b", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, score double, languages string, n_dropped long")
    assert [tuple(r) for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == rows[:1]
    known = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit("en")), "")
    assert [tuple(r) for r in known.collect()] == [(1, "The cat sat on the mat.", "en", 23, 0.5, "a", 7)]
    assert sorted(tuple(r) for r in corpus_pipeline.drop_template_lines(spark, docs, "").collect()) == rows
