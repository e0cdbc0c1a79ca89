"""Exact duplicates by most-significant-digit radix partitioning.

All texts start in one group. Each pass splits every group by the next bytes of its texts
and sets aside the groups that are settled: those of a single text, and those whose texts
have ended, which are equal. The bytes taken per pass grow fourfold, so a few passes reach
the end of any text and only copies and long common beginnings take part in later ones.
Texts are compared by their bytes, never by a digest."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import row_key, saved
from quarry.sources.tables import input_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
FIRST_BYTES = 128
GROWTH = 4


def without_white_space(text: Column) -> Column:
    """The text that is compared: white space deleted, null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size`` and ``kept``, and the
    columns named in ``carry``.

    Texts are equal when they match after deleting white space; null and empty texts are
    equal too. Of equal texts the row with the most characters stays, then the smallest id.
    Rows that repeat an id of the kept row are kept with it. An empty table gives none."""
    text = F.col(text_col)
    active = docs.select(
        F.col(id_col).alias("id"),
        F.struct(*(F.col(c) for c in carry), F.lit(0).alias("_")).alias("carried"),
        row_key(id_col, text_col).alias("row"),
        F.struct((-F.length(F.coalesce(text, F.lit("")))).alias("shorter"), F.col(id_col).alias("id")).alias("rank"),
        F.encode(without_white_space(text), "UTF-8").alias("rest"),
    )
    active = active.withColumn("group", F.lit(None).cast(active.schema["row"].dataType))
    width, settled = FIRST_BYTES, []
    while True:
        split = saved(split_groups(active, width), "exact-dedup-pass")
        settled.append(split.where(F.col("rest").isNull()).drop("rest", "row", "rank", "group"))
        active = split.where(F.col("rest").isNotNull()).drop("keep_id", "group_size")
        if active.isEmpty():
            break
        width *= GROWTH
    return reduce(DataFrame.unionByName, settled).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *(F.col("carried")[c].alias(c) for c in carry),
    )


def split_groups(active: DataFrame, width: int) -> DataFrame:
    """Split every group by the next ``width`` bytes. Settled rows get a null ``rest``.

    Group sizes are counted with partial aggregates and saved, so the join back sees two
    plain inputs: a small one is broadcast, and a hot group is split over tasks."""
    active = active.withColumn("digit", F.substring("rest", 1, width))
    groups = active.groupBy("group", "digit").agg(
        F.count(F.lit(1)).alias("group_size"), F.min("rank")["id"].alias("keep_id"), F.min("row").alias("next")
    )
    shared = saved(groups.where(F.col("group_size") > 1), "exact-dedup-groups").alias("shared")
    rows = active.alias("active")
    matched = F.col("active.group").eqNullSafe(F.col("shared.group")) & (F.col("active.digit") == F.col("shared.digit"))
    single = F.col("group_size").isNull()
    ended = F.octet_length("active.digit") < width
    return rows.join(shared, matched, "left").select(
        "id", "carried", "row", "rank",
        F.col("next").alias("group"),
        F.when(single, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.when(~single & ~ended, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
    )


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents, with a digest of the compared text."""
    docs = input_table(spark, root, "documents").select(
        "doc_id", "text", F.sha2(without_white_space(F.col("text")), 256).alias("text_sha256")
    )
    return exact_duplicates(docs, carry=["text_sha256"])
