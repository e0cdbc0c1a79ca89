"""Recurring lines, found with a log-template tree of fixed depth.

Numbers, dates and identifiers are variable fields of a line; what is left is its template.
A line's place in the tree is given by its number of tokens, then its leading tokens, then the
rest of its template. Only branches that enough documents reach are followed further down.

A template that recurs across documents is the same line with other values. Words are never
fields, so a line that says something new stays, and so does a row of nothing but values. What
recurs is dropped everywhere but in the first document that has it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import free_name, row_key, saved
from quarry.sources.tables import input_table

LEADING_TOKENS = 3
RECURS_IN = 10  # documents, for lines that differ in their fields
REPEATED_CHARS = 50  # of all copies of an equal line but the first: short lines can be equal by chance
CONSTANT_WORDS = 2
CONSTANT_SHARE = 0.5  # of a template's tokens that are words
FIELD = "<*>"
MONTH = (
    r"(?i:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?|sep(?:t(?:ember)?)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)"
)
VALUE = rf"(?:(?<![^ ]){MONTH}[.,]? )?[^ 0-9]*+[0-9][^ ]*+(?: {MONTH}[.,]?(?![^ ]))?"  # a token with a digit, and a month beside it


def single_blanks(line: Column) -> Column:
    uneven = line.contains("  ") | line.contains("\t") | line.contains("\r")
    return F.trim(F.when(uneven, F.regexp_replace(line, r"\s+", " ")).otherwise(line))


def line_names(line: Column) -> Column:
    """What identifies a line: its exact text and, if it has fields among enough words, its
    template with its branch of the tree."""
    template = F.regexp_replace(line, VALUE, FIELD)
    tokens = F.split(template, " ")
    words = F.size(F.filter(tokens, lambda token: token.rlike(r"\p{L}")))
    branch = F.xxhash64(F.size(tokens), F.array_join(F.slice(tokens, 1, LEADING_TOKENS), " "))
    enough = (words >= CONSTANT_WORDS) & (words >= CONSTANT_SHARE * F.size(tokens))
    name = F.when(line.rlike("[0-9]"), F.when(enough, F.struct(branch.alias("branch"), F.xxhash64(template).alias("template"))))
    return F.struct(F.xxhash64(line).alias("exact"), F.length(line).alias("chars"), name.alias("place"))


def document_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line that is not empty: ``row, line_no, exact, chars, place``."""
    lines = F.transform(F.transform(F.split(text_col, "\n"), single_blanks), line_names)
    found = docs.select(row_key(id_col, text_col).alias("row"), F.posexplode(lines).alias("line_no", "line"))
    return found.select("row", "line_no", "line.*").where("chars > 0")


def repeated(uses: DataFrame, enough: Column) -> DataFrame:
    """Names that stand in enough documents: ``name, first``, the first document by id.

    Lines are counted first, which needs no list of documents; only names with enough lines
    have their documents told apart."""
    lines = uses.groupBy("name", "chars").agg(F.count(F.lit(1)).alias("n")).where(enough)
    likely = uses.join(saved(lines.select("name"), "likely-names"), "name").select("name", "chars", "row").distinct()
    return likely.groupBy("name", "chars").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first")).where(enough).select("name", "first")


def recurring_lines(docs: DataFrame, id_col: str, text_col: str, recurs_in: int) -> DataFrame:
    """Lines to drop: ``row, dropped`` with the sorted numbers of each document's lines."""
    every = saved(document_lines(docs, id_col, text_col), "document-lines")
    exact = every.select("row", "line_no", "chars", F.col("exact").alias("name"))
    placed = every.where("place is not null").select("row", "line_no", "place.*")
    branches = saved(placed.groupBy("branch").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= recurs_in).select("branch"), "branches")
    templates = placed.join(branches, "branch").select("row", "line_no", F.lit(0).alias("chars"), F.xxhash64("branch", "template").alias("name"))
    later = [
        uses.join(saved(repeated(uses, enough), "recurring-names"), "name").where(F.col("row") != F.col("first")).select("row", "line_no")
        for uses, enough in ((exact, F.col("chars") * (F.col("n") - 1) >= REPEATED_CHARS), (templates, F.col("n") >= recurs_in))
    ]
    return later[0].union(later[1]).groupBy("row").agg(F.array_sort(F.collect_set("line_no")).alias("dropped"))


def without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines of these sorted numbers: the runs between them, joined."""
    lines = F.split(text, "\n")
    edges = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    runs = F.zip_with(F.slice(edges, 1, F.size(dropped) + 1), F.slice(edges, 2, F.size(dropped) + 1), lambda a, b: F.struct(a.alias("after"), b.alias("until")))
    return F.array_join(F.flatten(F.transform(runs, lambda r: F.slice(lines, r["after"] + 2, r["until"] - r["after"] - 1))), "\n")


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", recurs_in: int = RECURS_IN) -> DataFrame:
    """The documents without recurring lines; all columns kept, and ``n_dropped`` more (with
    underscores before it if ``docs`` has that column).

    An equal line recurs once its copies beyond the first hold ``REPEATED_CHARS`` characters,
    so one copy of a sentence is enough and a single word needs many. Lines that differ only
    in numbers, dates and identifiers recur from ``recurs_in`` documents on. The first
    document, by id, keeps its line.

    No document goes: one whose lines all recur is left with an empty text. Null texts stay
    null. Rows equal in id and text count as one document and lose the same lines."""
    drops = recurring_lines(docs, id_col, text_col, recurs_in)
    row, lines = free_name(docs, "recurring_row"), free_name(docs, "recurring_lines")
    joined = docs.join(drops.toDF(row, lines), row_key(id_col, text_col).eqNullSafe(F.col(row)), "left")
    text = F.when(F.col(lines).isNull(), F.col(text_col)).otherwise(without_lines(F.col(text_col), F.col(lines)))
    count = F.when(F.col(lines).isNull(), 0).otherwise(F.size(lines)).cast("long")
    return joined.select(*(text.alias(c) if c == text_col else F.col(c) for c in docs.columns), count.alias(free_name(docs, "n_dropped")))


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its recurring lines."""
    docs = input_table(spark, root, "documents").select("doc_id", "text")
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long")
    cleaned = drop_recurring_lines(docs)
    return cleaned.select("doc_id", (n_lines).alias("n_lines_left"), "n_dropped", "text")
