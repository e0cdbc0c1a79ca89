"""Aggregations. All of them are built-in aggregates, so Spark plans a partial
aggregate in every task before the shuffle: a key that holds a large share of the
rows sends one partial row per task, not its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import tokens

MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def money(value: Column, precision: int = 18, scale: int = 2) -> Column:
    """Exact decimal money value, rounded half up to ``scale`` decimals."""
    return F.round(value.cast("decimal(38,10)"), scale).cast(f"decimal({precision},{scale})")


def line_value(qty: str, price: str) -> Column:
    """Exact ``qty * price`` with the price taken to 2 decimals (half up)."""
    return F.col(qty).cast("decimal(18,0)") * money(F.col(price))


def sales_summary(df: DataFrame, invoice: str, qty: str, price: str) -> DataFrame:
    """One row: line count, total quantity, mean price, exact distinct invoices."""
    return df.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(qty).cast("bigint").alias("total_quantity"),
        F.avg(price).alias("avg_unit_price"),
        F.count_distinct(invoice).alias("distinct_invoices"),
    )


def invoice_totals(df: DataFrame, keys: Sequence[str], qty: str, price: str) -> DataFrame:
    """Per key group: total quantity and exact decimal value ``sum(qty * price)``."""
    return df.groupBy(*keys).agg(
        F.sum(qty).cast("bigint").alias("total_quantity"),
        F.sum(line_value(qty, price)).cast("decimal(18,2)").alias("invoice_value"),
    )


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Frequency of each value of ``col`` (null is one group)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def count_where(df: DataFrame, key: str, predicate: Column, name: str = "count") -> DataFrame:
    """Rows per ``key`` after a filter (the filter reaches the scan)."""
    return df.where(predicate).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def word_count(df: DataFrame, text: str, lower: bool = True, sep: str = " ", word: str = "word", name: str = "word_count") -> DataFrame:
    """Token frequencies; empty tokens dropped, ``lower`` folds case."""
    words = df.select(F.explode(tokens(text, sep=sep, lower=lower)).alias(word))
    return words.groupBy(word).agg(F.count(F.lit(1)).alias(name))


def keyword_spend(
    df: DataFrame,
    phrase: str,
    amount: str,
    stopwords: DataFrame,
    k: int = 17,
    stop_col: str = "value",
) -> DataFrame:
    """Credit a phrase's whole cost to each lower-cased word occurrence, drop stop
    words, sum exactly per word and keep the ``k`` words with the highest total
    (ties by word), ranked 1 to k."""
    from quarry.operators.joins import exclude_terms
    from quarry.operators.relational import top_k

    words = df.select(F.explode(tokens(phrase, lower=True)).alias("word"), F.col(amount))
    kept = exclude_terms(words, "word", stopwords, stop_col)
    totals = kept.groupBy("word").agg(F.sum(amount).cast("decimal(18,2)").alias("total_cost"))
    return top_k(totals, "total_cost", k=k, ties=["word"], rank="rank")


def totals_above(df: DataFrame, key: str, amount: str, above: float, name: str = "total") -> DataFrame:
    """Keys whose exact total of ``amount`` is strictly above ``above`` (a HAVING)."""
    return (
        df.groupBy(key)
        .agg(F.sum(amount).cast("decimal(18,2)").alias(name))
        .where(F.col(name) > F.lit(above))
    )


def average_by_key(df: DataFrame, key: str, value: str, truncate: bool = True, name: str = "avg") -> DataFrame:
    """Mean of ``value`` per key; ``truncate`` gives the floor of sum / count as a
    whole number, computed from exact integer sums."""
    if truncate:
        total, count = F.sum(value).cast("decimal(38,0)"), F.count(value).cast("decimal(20,0)")
        mean = F.call_function("div", total - F.pmod(total, count), F.nullif(count, F.lit(0))).cast("bigint")
    else:
        mean = F.avg(value)
    return df.groupBy(key).agg(mean.alias(name))


def level_counts(lines: DataFrame, text: str = "value", sep: str = ":", level: str = "level", name: str = "line_count") -> DataFrame:
    """Count lines by their text before the first ``sep`` (the whole line when it has
    none); no trimming or case folding."""
    lv = F.substring_index(F.col(text), sep, 1)
    return lines.groupBy(lv.alias(level)).agg(F.count(F.lit(1)).alias(name))


def monthly_counts(df: DataFrame, level: str, ts: str, name: str = "log_count") -> DataFrame:
    """Rows per level and calendar month, years merged, with the month's number and
    English name."""
    return (
        df.groupBy(level, F.month(ts).alias("month_num"))
        .agg(F.count(F.lit(1)).alias(name))
        .select(level, F.col("month_num").cast("int").alias("month_num"), _month_name(F.col("month_num")).alias("month_name"), name)
    )


def _month_name(num: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), num.cast("int"))


def pivot_counts(df: DataFrame, row: str, col: str, values: Sequence[object] | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Crosstab of row counts: one row per ``row`` value, one column per ``col`` value.
    Passing ``values`` skips the discovery job and fixes the columns; ``names`` renames
    them. Empty cells are null."""
    grouped = df.groupBy(row)
    pivoted = grouped.pivot(col, list(values)) if values is not None else grouped.pivot(col)
    out = pivoted.agg(F.count(F.lit(1)))
    if names is not None:
        out = out.toDF(row, *names)
    return out


def collect_by_key(
    df: DataFrame,
    key: str,
    value: str,
    list_name: str = "values",
    count_name: str = "count",
    chunk: Column | None = None,
) -> DataFrame:
    """Sorted list of the non-null values of each key, repeats kept, and its length;
    a key whose values are all null gets an empty list and 0.

    Repeated values are counted first (a partial aggregate), so lists are built from
    distinct values with their multiplicity. With ``chunk``, an expression that
    never decreases as ``value`` increases (the month of a date, say), each
    (key, chunk) list is sorted in its own task and the chunks are then joined end to
    end in chunk order, so a key holding a large share of the rows is not sorted by
    one task. The output row of a key is as large as its list, which the result
    requires."""
    chunk_col = chunk if chunk is not None else F.lit(0)
    counted = df.groupBy(F.col(key), chunk_col.alias("_chunk"), F.col(value)).agg(F.count(F.lit(1)).alias("_n"))
    present = F.col(value).isNotNull()
    pairs = F.sort_array(F.collect_list(F.when(present, F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))))
    per_chunk = counted.groupBy(key, "_chunk").agg(
        F.flatten(F.transform(pairs, lambda x: F.array_repeat(x["v"], x["n"].cast("int")))).alias("_part"),
        F.sum(F.when(present, F.col("_n"))).alias("_cnt"),
    )
    parts = F.sort_array(F.collect_list(F.struct(F.col("_chunk").alias("c"), F.col("_part").alias("p"))))
    lists = per_chunk.groupBy(key).agg(
        F.flatten(F.transform(parts, lambda x: x["p"])).alias(list_name),
        F.coalesce(F.sum("_cnt"), F.lit(0)).cast("bigint").alias(count_name),
    )
    return lists


def salted_count(df: DataFrame, key: str, salts: int = 17, name: str = "count") -> DataFrame:
    """Count per key in two steps: a partial count per ``(key, salt)`` and a final sum
    per key, so a hot key is spread over ``salts`` reducers. The salt is a hash of each
    row's generated id, so a retried task assigns the same salts."""
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(salts))
    partial = df.select(F.col(key), salt.alias("_salt")).groupBy(key, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    return partial.groupBy(key).agg(F.sum("_n").cast("bigint").alias(name))


def blank_line_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """Lines equal to ``""`` (a line of spaces is not blank) and all lines."""
    return lines.agg(
        F.count_if(F.col(text) == F.lit("")).alias("blank_lines"),
        F.count(F.lit(1)).alias("total_lines"),
    )
