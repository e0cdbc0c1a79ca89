"""Prepare a document corpus for training in five stages.

Each stage works on all documents that the one before kept. ``run`` writes every result as
Parquet below the session's shared work folder and reads it again for the next stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import remove_contaminated
from quarry.llm.language import UNKNOWN, identify_languages, language_model
from quarry.llm.line_templates import drop_recurring_lines
from quarry.llm.near_duplicates import drop_near_duplicates
from quarry.llm.rows import saved
from quarry.llm.tokens import encode_documents
from quarry.sources.tables import input_table


def unpacked(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs``, which ``found`` has in the struct ``document``, some of them changed."""
    return found.select(*(changed.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus teaches; those without any letter go. The
    language found replaces the given one. If no document has a language, none is found, and
    only those without any letter go."""
    model = language_model(docs)
    if not model:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs.select("text", F.struct("*").alias("document")), model, carry=["document"])
    return unpacked(found.where(F.col("lang_pred") != UNKNOWN), docs, lang=F.col("lang_pred"))


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that recur across documents go, except in the first document."""
    cleaned = drop_recurring_lines(docs.select("doc_id", "text", F.struct("*").alias("document")))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return unpacked(cleaned, docs, text=F.col("text"), n_chars=n_chars)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    return remove_contaminated(docs, input_table(spark, sf_dir, "benchmark"))


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return encode_documents(docs).select("doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens"))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_template_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_passages),
    ("BPE encoding and decoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = input_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
