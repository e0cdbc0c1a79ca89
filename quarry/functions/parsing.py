"""Typed parsing of text fields with explicit rejection instead of exceptions.

ANSI mode makes a bad ``cast`` fail the whole job, so every conversion here is a
regex check followed by ``try_cast`` / ``try_to_date``: a bad field becomes null and
the caller decides whether that rejects the row. All of it stays JVM-side.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of code 0 to 32: what Java's String.trim strips from both ends.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(33))
# Whole decimal integer: optional sign, digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping empty and trailing fields."""
    return F.split(as_col(text), re.escape(sep), -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of an array of fields, null when it is missing."""
    return F.get(fields, index)


def whole_integer(text: Column | str, type_: str = "bigint") -> Column:
    """Text as an integer when it is a whole decimal integer, else null."""
    t = as_col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_))


def decimal_number(text: Column | str, type_: str = "double") -> Column:
    """Text as a number when it is a plain decimal (sign, digits, fraction), else null."""
    t = as_col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(type_))


def strict_date(text: Column | str, fmt: str | list[str], shape: str | None = None) -> Column:
    """Strict calendar date (``Feb 30`` is null). ``fmt`` is one pattern or a list
    tried in order.

    ``shape`` is an optional regex the whole text must also match, for rules the
    pattern letters cannot state (Spark parses month names case-insensitively)."""
    t = as_col(text)
    formats = [fmt] if isinstance(fmt, str) else list(fmt)
    parsed = F.coalesce(*[F.try_to_date(t, f) for f in formats]) if len(formats) > 1 else F.try_to_date(t, formats[0])
    return parsed if shape is None else F.when(t.rlike(shape), parsed)


def strict_timestamp(text: Column | str, fmt: str, shape: str | None = None) -> Column:
    """Strict timestamp read in the session time zone (UTC); null when invalid."""
    t = as_col(text)
    parsed = F.try_to_timestamp(t, F.lit(fmt))
    return parsed if shape is None else F.when(t.rlike(shape), parsed)


def trim_control(text: Column | str) -> Column:
    """Strip leading and trailing characters of code 0 to 32 (tabs and line breaks
    included), as Java's ``String.trim`` does; Spark's ``trim`` strips spaces only."""
    return F.btrim(as_col(text), F.lit(CONTROL_AND_SPACE))


def number_and_unit(text: Column | str) -> tuple[Column, Column]:
    """Split ``"<number> <unit>"``: the number is the text before the first space,
    the unit the second space-separated token, ``""`` when there is none."""
    t = as_col(text)
    number = F.substring_index(t, " ", 1)
    unit = F.coalesce(F.get(F.split(t, " ", -1), 1), F.lit(""))
    return number, unit


def german_amount(number: Column, precision: int = 9, scale: int = 2) -> Column:
    """German money text: every ``.`` is a thousands mark, ``,`` the decimal point.
    Rounds half up; null when unparseable or too large for the precision."""
    plain = F.replace(F.replace(number, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(plain.rlike(DECIMAL_PATTERN), plain.try_cast(f"decimal({precision},{scale})"))


def cut_quantity(number: Column, type_: str = "int") -> Column:
    """Quantity text cut at its first ``,`` or ``.`` and read as an integer."""
    head = F.regexp_extract(number, r"^([^,.]*)", 1)
    return whole_integer(head, type_)


def normalize_amounts(df, cols, precision: int = 9, scale: int = 2, suffix: str = "CURR_"):
    """Split German-format money columns (``"23.739,49 EUR"``) into a decimal (in
    place) and a currency column ``<suffix><col>`` ("" when none)."""
    out = {}
    for c in cols:
        number, unit = number_and_unit(F.col(c))
        out[c] = german_amount(number, precision, scale)
        out[f"{suffix}{c}"] = unit
    return df.withColumns(out)


def normalize_quantities(df, cols, type_: str = "int", suffix: str = "UNIT_"):
    """Split quantity columns (``"2,000 ST"``) into an integer cut at the first ``,``
    or ``.`` (in place) and a unit column ``<suffix><col>`` ("" when none)."""
    out = {}
    for c in cols:
        number, unit = number_and_unit(F.col(c))
        out[c] = cut_quantity(number, type_)
        out[f"{suffix}{c}"] = unit
    return df.withColumns(out)


def expand_json(df, col: str, schema, keep_corrupt: bool = False):
    """Turn a JSON text column into top-level columns of ``schema`` (batch or
    stream). With ``keep_corrupt`` a ``_corrupt_record`` column holds text that did
    not parse; otherwise bad text gives null fields."""
    from pyspark.sql.types import StructType

    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if keep_corrupt:
        st = StructType(list(st.fields)).add("_corrupt_record", "string")
        parsed = F.from_json(F.col(col), st, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    else:
        parsed = F.from_json(F.col(col), st)
    rest = [c for c in df.columns if c != col]
    return df.select(*rest, parsed.alias("_json")).select(*rest, "_json.*")


def is_one_json_object(text: Column | str) -> Column:
    """True when the text is exactly one JSON object. Spark's JSON parser stops after
    the first value, so trailing text or a second value is caught by reading the text
    wrapped in brackets, which must give exactly one element."""
    t = as_col(text)
    one = F.size(F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<string>")) == 1
    return F.coalesce(one & F.json_object_keys(t).isNotNull(), F.lit(False))


def json_string(text: Column) -> Column:
    """The JSON string literal of a text column (quotes on, JSON escapes); null stays
    null. Spark's JSON writer does the escaping."""
    arr = F.to_json(F.array(text))
    return F.when(text.isNotNull(), F.substring(arr, F.lit(2), F.length(arr) - 2))


def store_payloads(df, col: str, table: str, key: str):
    """Store ``col`` as JSON-encoded UTF-8 bytes (``payload``) in catalog table
    ``table`` and read it back with the raw decoded text (quotes on) and the text
    again (``raw_text``, ``name_text``)."""
    from quarry.sources.sinks import save_table

    payloads = df.select(key, F.encode(json_string(F.col(col)), "UTF-8").alias("payload"))
    stored = save_table(payloads, table)
    raw = F.decode(F.col("payload"), "UTF-8")
    text = F.from_json(F.concat(F.lit("["), raw, F.lit("]")), "array<string>")[0]
    return stored.select(key, "payload", raw.alias("raw_text"), text.alias("name_text"))
