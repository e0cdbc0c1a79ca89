"""Find and remove documents that hold passages of benchmark items.

The benchmark's word n-grams form a small hash table that is broadcast once its size is
known. Each n-gram is filed under its longest word (long words are rare), so a scan over
the documents' words looks up every window without building it; only where that word
occurs is the whole window compared. All of it is column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import row_key, saved, without_rows
from quarry.sources.tables import input_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_WORDS = 10
BROADCAST_NGRAMS = 2_000_000  # about 400 MB as a hash table; a larger benchmark is joined by shuffle


def ascii_words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, with A-Z in
    lower case. Null has no words."""
    is_ascii = F.length(text) == F.octet_length(text)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def benchmark_ngrams(items: DataFrame, item_id: str, text: str, length: int = NGRAM_WORDS) -> DataFrame:
    """Distinct n-grams of the items with the items that hold them:
    ``gram, anchor, anchor_at, items`` with the hash of its longest word and that word's
    index. An item shorter than ``length`` words is one n-gram of all its words; an item
    without words has none."""
    words = items.select(F.col(item_id).cast("string").alias("item"), ascii_words(F.col(text)).alias("words"))
    size = F.least(F.size("words"), F.lit(length))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    grams = words.where(F.size("words") > 0).select(
        "item", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("gram")
    )
    longest = F.array_max(F.transform("gram", lambda w: F.struct(F.length(w).alias("chars"), w.alias("word"))))["word"]
    return grams.groupBy("gram").agg(F.collect_set("item").alias("items")).select(
        "gram",
        F.xxhash64(longest).alias("anchor"),
        (F.array_position("gram", longest) - 1).cast("int").alias("anchor_at"),
        "items",
    )


def covered_words(spans: Column) -> Column:
    """Number of words inside at least one of the ``(start, end)`` spans (end exclusive)."""
    nothing = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    return F.aggregate(
        F.array_sort(spans),
        nothing,
        lambda done, s: F.struct(
            (done["words"] + F.greatest(s["end"] - F.greatest(s["start"], done["end"]), F.lit(0))).alias("words"),
            F.greatest(s["end"], done["end"]).alias("end"),
        ),
        lambda done: done["words"],
    )


def ngram_hits(docs: DataFrame, ngrams: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents with at least one benchmark n-gram: ``row, n_hit, items``."""
    ngrams = saved(ngrams, "benchmark-ngrams")
    table = F.broadcast(ngrams) if ngrams.count() <= BROADCAST_NGRAMS else ngrams
    words = docs.select(row_key(id_col, text_col).alias("row"), ascii_words(F.col(text_col)).alias("words"))
    each = words.select("row", "words", F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("anchor_at")
    window = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("gram"))
    hits = each.withColumn("anchor", F.xxhash64("word")).join(table, "anchor").where((start >= 0) & (window == F.col("gram")))
    span = F.struct(start.alias("start"), (start + F.size("gram")).alias("end"))
    return hits.groupBy("row").agg(
        covered_words(F.collect_set(span)).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def benchmark_overlap(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id: str = "item_id", item_text: str = "text", length: int = NGRAM_WORDS,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words inside a benchmark
    n-gram) and ``items`` (sorted ids, as text, of the items whose n-grams it holds).

    Each row is judged by its own text: repeated rows get equal results, a null or empty
    text has no words. An item without an id still marks words but is not listed. Empty
    tables give no rows or no hits. Other columns are ignored."""
    hits = ngram_hits(docs, benchmark_ngrams(items, item_id, item_text, length), id_col, text_col)
    base = docs.select(row_key(id_col, text_col).alias("doc"), F.size(ascii_words(F.col(text_col))).cast("long").alias("n_words"))
    return base.join(hits, F.col("doc").eqNullSafe(F.col("row")), "left").select(
        F.col("doc.id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def remove_contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id: str = "item_id", item_text: str = "text", length: int = NGRAM_WORDS,
) -> DataFrame:
    """The documents that hold no n-gram of any benchmark item, all columns unchanged."""
    hits = ngram_hits(docs, benchmark_ngrams(items, item_id, item_text, length), id_col, text_col).select("row")
    return without_rows(docs, hits, id_col, text_col)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark overlap of every document, with a digest of the items found in it."""
    overlap = benchmark_overlap(input_table(spark, root, "documents"), input_table(spark, root, "benchmark"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
