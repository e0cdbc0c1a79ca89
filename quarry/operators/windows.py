"""Window functions over ordered rows within a partition key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, partition: str, order: str, value: str, name: str = "running_total") -> DataFrame:
    """Cumulative sum of ``value`` per partition in ``order``. A ROWS frame, so the
    order must be unique within a partition."""
    w = Window.partitionBy(partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def trailing_total(df: DataFrame, partition: str, order: str, value: str, n: int = 2, name: str = "trailing_total") -> DataFrame:
    """Sum over the ``n`` previous rows and the current one, per partition."""
    w = Window.partitionBy(partition).orderBy(order).rowsBetween(-n, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def count_lower(df: DataFrame, value: str, name: str, slices: int = 200) -> DataFrame:
    """Per distinct non-null ``value``: ``name``, the number of rows whose value is strictly lower,
    and ``rows``, the number of all.

    Equal values are counted first. The distinct ones are then cut into ``slices`` of about equal
    size by approximate quantiles, each is counted up on its own, and the counts of the slices
    before it are added; so no task sees all values, and the result is exact wherever the cuts lie."""
    counted = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    cuts = F.percentile_approx(value, [i / slices for i in range(1, slices)], 10 * slices)
    bounds = counted.agg(F.array_distinct(cuts).alias("bounds")).scalar()
    sliced = counted.withColumn("bounds", bounds).withColumn("slice", F.size(F.filter("bounds", lambda bound: bound < F.col(value)))).drop("bounds")
    sizes = sliced.groupBy("slice").agg(F.sum("n").alias("size"))
    before = Window.partitionBy(F.lit(0)).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)  # over the slices only
    offsets = sizes.select("slice", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"), F.sum("size").over(Window.partitionBy(F.lit(0))).alias("rows"))
    within = Window.partitionBy("slice").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("n").over(within), F.lit(0)) + F.col("before")
    return sliced.join(F.broadcast(offsets), "slice").select(value, lower.alias(name), "rows")


def with_carried_rows(df: DataFrame, key: str, time: str, order: list[str], carried: int, slice_rows: int = 100_000) -> DataFrame:
    """The rows of ``df``, cut so that a window over the ``carried`` rows before each can run per
    ``key`` and ``slice`` instead of per key: a key with many rows has several slices in time, and
    each also gets the last rows before it, marked by ``is_carried``.

    A slice has at least one row, so the last ``carried`` rows before it lie in the last ``carried``
    slices before it."""
    span = df.groupBy(F.col(key).alias("sliced_key")).agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.ceil(F.count(F.lit(1)) / slice_rows).alias("slices")
    )
    place = (F.unix_micros(time) - F.unix_micros("first")) / (F.unix_micros("last") - F.unix_micros("first") + 1)
    cut = df.join(span, df[key] == F.col("sliced_key")).select(*df.columns, F.floor(place * F.col("slices")).alias("slice"), "slices")
    newest = Window.partitionBy(key, "slice").orderBy(*[F.desc_nulls_last(c) for c in order])
    ends = cut.where("slices > 1").withColumn("from_end", F.row_number().over(newest)).where(F.col("from_end") <= carried)
    tails = ends.groupBy(key, "slice").agg(F.sort_array(F.collect_list(F.struct((-F.col("from_end")).alias("at"), F.struct(*df.columns).alias("row")))).alias("tail"))
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(-carried, -1)
    before = tails.select("slice", F.flatten(F.collect_list("tail").over(earlier)).alias("before"))
    last = F.slice("before", F.greatest(F.size("before") - carried + 1, F.lit(1)), carried)
    handed = before.select("slice", F.explode(last).alias("old"))
    return cut.select(*df.columns, "slice", F.lit(False).alias("is_carried")).union(handed.select("old.row.*", "slice", F.lit(True)))
