"""How filters on a corpus interact, whichever order they run in.

Which filters a document fails is a mask, and documents are first counted by mask. Each
counted mask is then folded across all orders of the filters, which gives one weighted
struct per order and step; the structs of all masks are added element by element. So every
order is answered exactly, while the documents are read once."""

from __future__ import annotations

import json
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import saved
from quarry.sources.tables import input_table

WHITE_RUN = r"[\x20\x09-\x0D]+"
WHITE = " \t\n\x0b\x0c\r"
FEWEST_WORDS = 100
LEAST_DISTINCT = 80  # per cent of all words
MOST_CAPITALS = 10  # per cent of all characters
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_failures(text: Column) -> dict[str, Column]:
    """Checks of a text by itself: A too few words, B too repetitive, C too many capitals,
    D holds a symbol of code or tables. A null text is an empty one."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_RUN))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < FEWEST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
        "C": 100 * capitals > MOST_CAPITALS * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def document_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """One row per document: ``id``, ``part`` (null as an empty string) and a boolean for each
    of the checks A to E, where E finds texts that a document with a smaller id has as well.

    Rows that share the smallest id of a text don't fail E, nor do rows without an id."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    checks = text_failures(F.col(text_col))
    part = F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    checked = saved(docs.select(F.col(id_col).alias("id"), part, digest, *(c.alias(name) for name, c in checks.items())), "checked-texts")
    copied = checked.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first")).where("copies > 1")
    found = checked.join(copied.select("digest", "first"), "digest", "left")
    return found.select("id", "part", *checks, F.coalesce(F.col("id") > F.col("first"), F.lit(False)).alias("E"))


def all_orders(filters: list[str]) -> Column:
    """Every order of the filters, as an array of ``filter_order`` and its steps; a step has the
    filter's bit and the bits of those before it."""
    bit = {name: 1 << place for place, name in enumerate(filters)}
    orders = [
        {
            "filter_order": "".join(order),
            "steps": [{"step": i + 1, "bit": bit[name], "before": sum(bit[n] for n in order[:i])} for i, name in enumerate(order)],
        }
        for order in permutations(filters)
    ]
    return F.from_json(F.lit(json.dumps(orders)), "array<struct<filter_order string, steps array<struct<step int, bit int, before int>>>>")


def step_counts(order: Column, step: Column) -> Column:
    """What one step of one order does to the documents of a counted mask."""
    mask, documents = F.col("mask"), F.col("documents")
    fails, gone = mask.bitwiseAND(step["bit"]) != 0, mask.bitwiseAND(step["before"]) != 0
    of = lambda condition, number: F.when(condition, number).otherwise(F.lit(0).cast("long"))
    return F.struct(
        order["filter_order"].alias("filter_order"), step["step"].alias("step"), step["bit"].alias("bit"),
        of(~fails & ~gone, documents).alias("kept"), of(fails & ~gone, documents).alias("removed"),
        of(fails & gone, documents).alias("redundant"), of(mask == step["bit"], documents).alias("unique_fails"),
        of(fails & ~gone, F.col("good")).alias("good_lost"), of(fails & ~gone, F.col("toxic")).alias("toxic_lost"),
    )


def add_counts(left: Column, right: Column) -> Column:
    return F.struct(*(left[c].alias(c) for c in ("filter_order", "step", "bit")), *((left[c] + right[c]).alias(c) for c in COUNTS))


def audit_filters(failures: DataFrame, filters: list[str]) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step`` for every order of ``filters``, the
    names of boolean columns of ``failures`` (true: the document fails), each one letter.

    ``failures`` also has ``part`` and the booleans ``good`` and ``toxic``. A null counts as
    false. ``shapley`` is what the step's filter removes, summed over all orders. An empty
    table gives no row."""
    failed = (F.when(F.col(name), 1 << place).otherwise(0) for place, name in enumerate(filters))
    masked = failures.select("part", reduce(Column.__add__, failed).alias("mask"), "good", "toxic")
    cells = masked.groupBy("part", "mask").agg(F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    counts = ", ".join(f"{c}: bigint" for c in COUNTS).replace(":", "")
    nothing = F.array().cast(f"array<struct<filter_order string, step int, bit int, {counts}>>")
    folded = F.aggregate("orders", nothing, lambda all_steps, order: F.concat(all_steps, F.transform(order["steps"], lambda step: step_counts(order, step))))
    # at most one array per mask and part
    masks = cells.withColumn("orders", all_orders(filters)).select("part", folded.alias("steps")).groupBy("part").agg(F.collect_list("steps").alias("masks"))
    added = F.aggregate(F.slice("masks", 2, 1 << len(filters)), F.col("masks")[0], lambda total, steps: F.zip_with(total, steps, add_counts))
    removed_by = F.transform(
        F.array(*(F.lit(1 << place) for place in range(len(filters)))),
        lambda bit: F.struct(bit.alias("bit"), F.aggregate("steps", F.lit(0).cast("long"), lambda n, s: n + F.when(s["bit"] == bit, s["removed"]).otherwise(0)).alias("n")),
    )
    totals = masks.select("part", added.alias("steps")).select("part", "steps", F.map_from_entries(removed_by).alias("removed_by"))
    rows = totals.select("part", "removed_by", F.inline("steps"))
    return rows.select("part", "filter_order", "step", *COUNTS, F.element_at("removed_by", F.col("bit")).alias("shapley"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Effect of five filters on the documents of each language, for every order of them, and
    how many good and toxic documents each step loses."""
    labels = input_table(spark, root, "labels").groupBy(F.col("doc_id").alias("id"))
    labels = labels.agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    failures = document_failures(input_table(spark, root, "documents")).join(labels, "id", "left")
    return audit_filters(failures, list("ABCDE"))
