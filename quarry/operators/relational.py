"""Projections, filters, reshaping, deduplication, sorts and set operations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ColumnLike = Column | str


def project(df: DataFrame, *exprs: ColumnLike) -> DataFrame:
    """Select by column name, ``Column`` object or SQL expression text."""
    return df.select(*[_as_column(df, e) for e in exprs])


def _as_column(df: DataFrame, e: ColumnLike) -> Column:
    if not isinstance(e, str):
        return e
    return F.col(e) if e in df.columns or e == "*" else F.expr(e)


def filter_rows(df: DataFrame, predicate: ColumnLike | Callable[[DataFrame], Column]) -> DataFrame:
    """Keep rows matching a SQL predicate, a ``Column`` or a function of the frame
    returning a ``Column``. Column predicates reach the Parquet scan as pushed filters."""
    if callable(predicate) and not isinstance(predicate, Column):
        predicate = predicate(df)
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def edit_columns(
    df: DataFrame,
    add: Mapping[str, ColumnLike] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add or replace, rename and drop columns in one projection."""
    if add:
        df = df.withColumns({k: F.expr(v) if isinstance(v, str) else v for k, v in add.items()})
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    if drop:
        df = df.drop(*drop)
    return df


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Bind a frame to a record type by column name: every field of ``schema`` must be
    present (a missing one raises ``ValueError``) and is cast to its declared type;
    other columns are dropped. Casts use ``try_cast`` so bad text becomes null."""
    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    missing = [f.name for f in st.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the record type: {missing}")
    types = dict(df.dtypes)
    cols = []
    for f in st.fields:
        c = F.col(f.name)
        if types[f.name] != f.dataType.simpleString():
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def add_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Unique 64-bit id per row, neither consecutive nor stable across runs."""
    return df.withColumn(name, F.monotonically_increasing_id())


def to_cells(df: DataFrame, key: str, family: str = "cf", columns: Sequence[str] | None = None) -> DataFrame:
    """Wide-column cells: one ``(row_key, family, qualifier, value)`` row per non-key
    column of each row, values as text; a null value gives a cell with value null."""
    value_cols = list(columns) if columns is not None else [c for c in df.columns if c != key]
    cast = df.select(
        F.col(key).cast("string").alias("row_key"),
        *[F.col(c).cast("string").alias(c) for c in value_cols],
    )
    cells = cast.unpivot("row_key", value_cols, "qualifier", "value")
    return cells.select("row_key", F.lit(family).alias("family"), "qualifier", "value")


def has_rows(df: DataFrame) -> bool:
    """True when the frame has at least one row; stops at the first row found."""
    return not df.isEmpty()


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key (nulls compare equal). With ``order_by`` the row that sorts
    first on those columns wins, as an aggregate (partial per task, so a hot key costs
    no more than a cold one) rather than a window sort."""
    keys = list(keys)
    if not order_by:
        return df.dropDuplicates(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = list(order_by) + [c for c in rest if c not in order_by]
    best = F.min(F.struct(*[F.col(c) for c in ordered])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) for c in keys], *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)


def clean_orders(
    df: DataFrame,
    id: str = "order_id",
    date: str = "order_date",
    customer: str = "order_customer_id",
    day: str = "order_day_epoch",
    row_id: str = "row_id",
) -> DataFrame:
    """Order rows with the date as the epoch seconds of its UTC day, one row per
    customer and day (the lowest ``id`` wins), ``id`` dropped, a generated row id
    added, sorted by day (and customer, so a day holding a large share of the rows is
    split over several range partitions)."""
    from quarry.functions.temporal import day_epoch

    rest = [c for c in df.columns if c not in (id, date, customer)]
    staged = df.select(day_epoch(date).alias(day), customer, id, *rest)
    one = dedupe(staged, [day, customer], order_by=[id]).drop(id)
    return add_row_id(one, row_id).orderBy(day, customer)


def sort_rows(df: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Global sort (range-partitioned); ascending by name, or any ``Column`` order."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, by: str, k: int = 10, ties: Sequence[str] = (), rank: str | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ``ties`` ascending.

    Planned as ``TakeOrderedAndProject``: each task keeps its own top k and only
    those reach the final merge, so no global sort of the input. With ``rank`` the
    1-based position is added; it is computed over the k rows only."""
    order = [F.col(by).desc()] + [F.col(c).asc() for c in ties]
    top = df.orderBy(*order).limit(k)
    if rank is None:
        return top
    from pyspark.sql import Window

    # the window runs over at most k rows, already in one partition after the limit
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(rank), *df.columns)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    by: str,
    k: int,
    ties: Sequence[str] = (),
    rank: str = "rank",
    buckets: int = 64,
    bucket_key: Sequence[str] | None = None,
) -> DataFrame:
    """The ``k`` rows with the largest ``by`` in each group, ties by ``ties``
    ascending, ranked 1 to k.

    Exact in two phases: rows are first ranked within ``(group, bucket)``, where the
    bucket is a hash of ``bucket_key`` (default: ``ties``), and only each bucket's top
    k survive; the final ranking per group then sorts at most ``k * buckets`` rows. A
    group holding a large share of the rows is thus ranked by many tasks, not one."""
    from pyspark.sql import Window

    group = list(group)
    order = [F.col(by).desc()] + [F.col(c).asc() for c in ties]
    keys = list(bucket_key) if bucket_key is not None else list(ties)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in keys]), F.lit(buckets)) if keys else F.lit(0)
    staged = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = staged.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = candidates.withColumn(rank, F.row_number().over(final).cast("int"))
    return ranked.where(F.col(rank) <= k)


def take_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows (fewer if the frame is smaller)."""
    return df.limit(n)


def merge_distinct(fresh: DataFrame, archived: DataFrame) -> DataFrame:
    """Union two frames by column name and drop whole-row duplicates."""
    return fresh.unionByName(archived).distinct()


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the named columns by a sentinel (-1 for an id, say)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
