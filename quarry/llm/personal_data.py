"""Personal data and the words that give it away.

Emails, IP addresses, card numbers and phone numbers are found by pattern: they are the
protected entities. A word near an entity can reveal it without naming it. How strongly is
estimated from the whole corpus: the information that the word gives about the entity
(their pointwise mutual information) as a share of all there is to know (the entity's own
information content). Words above the threshold are marked as well, if a text with the word is
also likely enough to be about the entity."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import row_key, saved
from quarry.sources.tables import input_table

KINDS = ["email", "ip", "card", "phone"]
TERM = "term"
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")

NEAR_CHARS = 80
DISCLOSURE = 0.8
LIKELY = 0.3  # least estimated share of the texts with a word that are about the entity
BROADCAST_ROWS = 500_000  # terms, or documents with their terms; more are joined by shuffle


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses. Works outwards from each @, so long runs of
    address characters cost no more than their length."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts double."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int, str]]:
    """All protected entities: kind, start, end and a value that is equal for equal ones."""
    found = [("email", start, end, text[start:end].lower()) for start, end in emails(text)]
    if not DIGIT.search(text):
        return found
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span(), match[0]))
    for kind, pattern, least, most in (("card", CARD, 13, 19), ("phone", PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = NOT_DIGITS.sub("", match[0])
            if least <= len(digits) <= most and (kind != "card" or luhn(digits)):
                found.append((kind, *match.span(), digits))
    return found


def outside_words(text: str, found: list[tuple[str, int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Whole words that touch no entity: start, end and the word in lower case."""
    taken = sorted((start, end) for _, start, end, _ in found)
    starts, reached = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
    for match in WORD.finditer(text):
        before = bisect_left(starts, match.end())
        if not before or reached[before - 1] <= match.start():
            yield match.start(), match.end(), match[0].lower()


def nearby_words(text: str, found: list[tuple[str, int, int, str]]) -> list[dict]:
    """Each entity with the words close to it, every pair once."""
    words = list(outside_words(text, found)) if found else []
    starts, ends = [start for start, _, _ in words], [end for _, end, _ in words]
    pairs = set()
    for kind, start, end, value in found:
        near = words[bisect_right(ends, start - NEAR_CHARS) : bisect_left(starts, end + NEAR_CHARS)]
        pairs.update((f"{kind}:{value}", word) for _, _, word in near)
    return [{"entity": entity, "term": term} for entity, term in sorted(pairs)]


SPAN = "struct<kind:string,start:int,end:int>"
NEARBY = "struct<entity:string,term:string>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
ARROW_NEARBY = pa.list_(pa.struct([("entity", pa.string()), ("term", pa.string())]))


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, nearby = [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            found = entities(text)
            spans.append([{"kind": kind, "start": start, "end": end} for kind, start, end, _ in found])
            nearby.append(nearby_words(text, found))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, ARROW_SPANS), pa.array(nearby, ARROW_NEARBY)], ["row", "spans", "nearby"])


def mark_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of each text's disclosing terms, outside its entities."""
    for batch in batches:
        marked = []
        for text, terms in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            wanted = set(terms)
            marked.append([{"kind": TERM, "start": start, "end": end} for start, end, word in outside_words(text, entities(text)) if word in wanted])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marked, ARROW_SPANS)], ["found", "terms"])


def distinct_words(text: Column) -> Column:
    return F.explode(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+")))


def small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def disclosing_terms(docs: DataFrame, nearby: DataFrame, text_col: str, threshold: float) -> DataFrame:
    """Pairs ``entity, term`` where the term gives the entity away.

    How likely the entity is in a text with the word is estimated as if one more text had
    the word, and the entity only by chance: this lowers the estimate most for rare words.
    The information alone would ask for less and less the larger the corpus, as any entity is
    then rarer; so the estimate must also reach ``LIKELY``, whatever the number of texts.
    Copies of a text count once. Frequencies of words are counted over the whole corpus."""
    texts = docs.select(F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    copies = texts.groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies"))
    total = copies.agg(F.count(F.lit(1)).alias("total"))
    weighed = texts.join(small(saved(copies.where("copies > 1"), "copied-texts")), "text_hash", "left")
    words = weighed.select(distinct_words(F.col("text")).alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("share"))
    term = words.groupBy("term").agg(F.round(F.sum("share"), 3).alias("term_docs"))
    pairs = nearby.groupBy("entity", "term").agg(F.count_distinct("row.text_hash").alias("both"))
    entity = nearby.groupBy("entity").agg(F.count_distinct("row.text_hash").alias("entity_docs"))
    known = pairs.join(entity, "entity").join(term, "term").join(F.broadcast(total))
    chance = F.col("entity_docs") / F.col("total")
    likely = (F.col("both") + chance) / (F.greatest("term_docs", "both") + 1)
    informative = F.log(likely / chance) >= -threshold * F.log(chance)
    return known.where((chance < 1) & informative & (likely >= LIKELY)).select("entity", "term")


def term_spans(docs: DataFrame, terms: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``found, terms``: the spans of these terms in every document that has any."""
    rows = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    wanted = saved(terms.select("term").distinct(), "distinct-terms")
    hits = rows.select("row", distinct_words(F.col("text")).alias("term")).join(small(wanted), "term")
    hits = saved(hits.groupBy(F.col("row").alias("hit")).agg(F.collect_set("term").alias("terms")), "documents-with-terms")
    texts = rows.join(small(hits), F.col("row").eqNullSafe(F.col("hit"))).select("row", "text", "terms")
    row_type = rows.schema["row"].dataType.simpleString()
    return texts.mapInArrow(mark_terms, f"found {row_type}, terms array<{SPAN}>").dropDuplicates(["found"])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = DISCLOSURE) -> DataFrame:
    """One row per document: its id and ``spans`` (``kind, start, end``; code points, end
    exclusive) in the order email, ip, card, phone, then term, each by start.

    Each row is judged by its own text; a null or empty text has no spans. An empty table
    gives no rows."""
    rows = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    row_type = rows.schema["row"].dataType.simpleString()
    scanned = saved(rows.mapInArrow(scan, f"row {row_type}, spans array<{SPAN}>, nearby array<{NEARBY}>"), "personal-data")
    nearby = scanned.select("row", F.inline("nearby"))
    terms = saved(disclosing_terms(docs, nearby, text_col, threshold), "disclosing-terms")
    extra = term_spans(docs, terms, id_col, text_col)
    return scanned.join(extra, F.col("row").eqNullSafe(F.col("found")), "left").select(
        F.col("row.id").alias(id_col), F.concat("spans", F.coalesce("terms", F.array().cast(f"array<{SPAN}>"))).alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with every span generalised to its kind in brackets."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("done"))
    whole = F.coalesce(text, F.lit(""))
    return F.aggregate(
        by_start,
        begin,
        lambda part, s: F.when(s["start"] < part["done"], F.struct(part["text"].alias("text"), F.greatest(part["done"], s["end"]).alias("done"))).otherwise(
            F.struct(
                F.concat(part["text"], F.substring(whole, part["done"] + 1, s["start"] - part["done"]), F.lit("["), s["kind"], F.lit("]")).alias("text"),
                s["end"].alias("done"),
            )
        ),
        lambda part: F.concat(part["text"], F.substring(whole, part["done"] + 1, F.length(whole))),
    )


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of those
    found by pattern."""
    found = personal_data(input_table(spark, root, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(of_kind, KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != TERM)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
