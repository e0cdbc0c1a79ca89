"""Joins: shuffled, broadcast by size, lookups and anti-joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column, merge: bool = False) -> DataFrame:
    """Equi-join. ``merge=True`` forces a sort-merge join regardless of sizes."""
    if merge:
        right = right.hint("merge")
    return left.join(right, on, "inner")


def outer_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "full") -> DataFrame:
    """Left, right or full outer join on ``left_key = right_key``; both key columns
    are kept so the caller can tell which side a row came from."""
    return left.join(right, left[left_key] == right[right_key], how)


def broadcast_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join that ships ``dim`` to every task if it is small, so ``fact`` is never shuffled.

    No hint is given, as it would also ship a ``dim`` that has grown: Spark compares the size with
    ``spark.sql.autoBroadcastJoinThreshold``, when planning from file sizes and at run time from
    what was shuffled, and otherwise splits the skewed partitions of a sort-merge join."""
    return fact.join(dim, on, how)


def lookup(
    df: DataFrame,
    mapping: Mapping[object, object],
    key: str,
    out: str,
    strict: bool = False,
    key_type: str = "string",
    value_type: str = "int",
) -> DataFrame:
    """Add ``out`` from a small in-memory map on ``key`` (exact match). Non-strict
    keeps only rows whose key is in the map; strict fails the job when a key is
    missing. The map is a literal of known size inlined into the plan, so the lookup
    is a generated-code expression: no join, no broadcast, no shuffle."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k).cast(key_type), F.lit(v).cast(value_type)]
    table = F.create_map(*pairs)
    k = F.col(key)
    found = F.coalesce(F.map_contains_key(table, k), F.lit(False))
    value = F.element_at(table, k)
    if not strict:
        # a plain list of keys reaches the file scan as a pushed filter; the map does not
        return df.where(k.isin(*pairs[::2])).withColumn(out, value)
    missing = F.raise_error(F.concat(F.lit("key not in lookup map: "), F.coalesce(k.cast("string"), F.lit("null"))))
    return df.withColumn(out, F.when(found, value).otherwise(missing.cast(value_type)))


def exclude_terms(df: DataFrame, term: str, stopwords: DataFrame, stop_col: str = "value") -> DataFrame:
    """Drop rows whose ``term`` equals a stop word (anti-join; null terms are kept)."""
    stop = stopwords.select(F.col(stop_col).alias("_stop")).distinct()
    return df.join(stop, df[term] == F.col("_stop"), "left_anti")


def semi_join(df: DataFrame, other: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other``."""
    keys = other.select(F.col(right_key).alias("_k")).distinct()
    return df.join(keys, df[left_key] == F.col("_k"), "left_semi")


def anti_join(df: DataFrame, other: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other`` (null keys never occur)."""
    keys = other.select(F.col(right_key).alias("_k")).distinct()
    return df.join(keys, df[left_key] == F.col("_k"), "left_anti")


def top_rated(
    ratings: DataFrame,
    items: DataFrame,
    item: str = "movie_id",
    rating: str = "rating",
    title: str = "title",
    count_above: int = 100,
    min_avg: float = 4.0,
) -> DataFrame:
    """Items rated more than ``count_above`` times with a mean of at least ``min_avg``.

    Aggregates before joining: the per-item partial aggregate absorbs hot items (one
    item may hold a large share of the ratings), and only the surviving items, at most
    one row per item, are joined to the titles."""
    stats = (
        ratings.groupBy(item)
        .agg(F.count(F.lit(1)).alias("rating_count"), F.avg(rating).alias("avg_rating"))
        .where((F.col("rating_count") > count_above) & (F.col("avg_rating") >= min_avg))
    )
    titles = items.select(item, title)
    return stats.join(titles, item, "inner").select(item, title, "rating_count", "avg_rating")
