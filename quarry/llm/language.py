"""Languages of documents by mixture inference.

Character trigram counts of labelled documents give each language's n-gram likelihoods.
A text is a mixture: every word comes from one language, and expectation-maximisation
estimates the proportions. The set of languages is the one with the best likelihood after
a penalty for each language in it (half the logarithm of the number of words)."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.codepoints import character_table, chunks, code_points, held_out
from quarry.sources.tables import input_table

BUCKETS = 1 << 14  # trigrams are hashed, so a model has this size whatever the corpus
ROUNDS = 8
REFINING_ROUNDS = 3
UNKNOWN = "und"


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each letter, the bucket of the trigram around it (anything but letters counts as
    a gap); the index of each word's first letter; the text that each word is in."""
    codes, starts = code_points([text.lower() for text in texts])
    letters = character_table("isalpha")[codes]
    codes = np.concatenate([[0], np.where(letters, codes, 0), [0]]).astype(np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    at = np.flatnonzero(letters)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    return (mixed[at] >> np.uint32(18)).astype(np.int32), first, np.searchsorted(starts, at[first], "right") - 1


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of one task's texts: ``lang, bucket, n``."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in set(langs):
            for texts in chunks(batch.column(1).filter(pa.array(langs == lang))):
                counts = np.bincount(trigrams(texts)[0], minlength=BUCKETS)
                totals[lang] = totals.get(lang, 0) + counts
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(counts[seen], pa.int64())],
            ["lang", "bucket", "n"],
        )


def language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Log-likelihood of every trigram bucket in each language, from all labelled texts.
    One fixed-size table per language; rows without a language or text teach nothing."""
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = rows.mapInArrow(count_trigrams, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    tables = counts.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts"))
    found = tables.agg(F.array_sort(F.collect_list(F.struct("lang", "counts"))).alias("model")).first()
    model = {}
    for lang, pairs in found["model"]:
        table = np.full(BUCKETS, 0.5)
        buckets, sums = np.array(pairs, np.int64).T
        table[buckets] += sums
        model[lang] = np.log(table / table.sum()).astype(np.float32)
    return model


def mixture(likelihood: np.ndarray, sizes: np.ndarray, share: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Language proportions of each text by expectation-maximisation from the proportions
    ``share`` (a language at zero stays out), and the log-likelihood of those before the last
    step. ``likelihood``: languages by words; ``sizes``: words of each text."""
    starts = np.cumsum(sizes) - sizes
    for _ in range(rounds):
        joint = likelihood * np.repeat(share, sizes, 1)
        total = joint.sum(0) + np.float32(1e-30)
        share = np.add.reduceat(joint / total, starts, 1) / sizes
        share = (share / (share.sum(0) + 1e-30)).astype(np.float32)
    return share, np.add.reduceat(np.log(total), starts)


def infer(texts: list[str], table: np.ndarray) -> np.ndarray:
    """Proportion of each language (columns of ``table``) in each text; all zero without letters."""
    shares = np.zeros((len(texts), table.shape[1]), np.float32)
    buckets, first, text = trigrams(texts)
    if not len(first) or not table.shape[1]:
        return shares
    words = np.add.reduceat(np.take(table.T, buckets, 1), first, 1)
    likelihood = np.exp(words - words.max(0))
    present, sizes = np.unique(text, return_counts=True)
    penalty, count = 0.5 * np.log(sizes + 1), table.shape[1]
    whole, reached = mixture(likelihood, sizes, np.full((count, len(present)), 1 / count, np.float32), ROUNDS)
    best, score = whole, reached - penalty * count
    rank = np.argsort(np.argsort(-whole, 0, kind="stable"), 0, kind="stable")
    for size in range(count - 1, 0, -1):
        start = np.where(rank < size, whole + np.float32(1e-6), 0)
        share, reached = mixture(likelihood, sizes, start / start.sum(0), REFINING_ROUNDS)
        better = reached - penalty * size > score
        score = np.where(better, reached - penalty * size, score)
        best = np.where(better, share, best)
    shares[present] = best.T
    return shares


def infer_batches(model: dict[str, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*sorted(model), UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.stack([model[lang] for lang in sorted(model)], 1) if model else np.zeros((BUCKETS, 0), np.float32)
        for batch in batches:
            found = [infer(texts, table) for texts in chunks(batch.column(1))]
            shares = np.concatenate([np.zeros((0, table.shape[1]), np.float32), *found])
            top = np.where(shares.any(1), shares.argmax(1) if shares.shape[1] else 0, len(names) - 1)
            kept = [[(names[k], float(row[k])) for k in np.argsort(-row) if row[k] > 0] for row in shares]
            columns = [batch.column(0), pa.array(names[top], pa.string()), pa.array(shares.max(1, initial=0).clip(0, 1), pa.float64())]
            mixtures = pa.array(kept, pa.map_(pa.string(), pa.float64()))
            yield pa.RecordBatch.from_arrays([*columns, mixtures], ["carried", "lang_pred", "score", "languages"])

    return run


def identify_languages(docs: DataFrame, model: dict[str, np.ndarray], text_col: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns in ``carry``, then ``lang_pred`` (the largest
    proportion), ``score`` (that proportion) and ``languages`` (proportion of each language
    in the chosen set).

    Each row is judged by its own text. A text that is null or has no letter is ``und``
    with score 0, as is every text when nothing was learned."""
    rows = docs.select(F.struct(*carry).alias("carried"), F.col(text_col).alias("text"))
    schema = f"carried {rows.schema['carried'].dataType.simpleString()}, lang_pred string, score double, languages map<string,double>"
    return rows.mapInArrow(infer_batches(model), schema).select("carried.*", "lang_pred", "score", "languages")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = input_table(spark, root, "documents")
    model = language_model(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
