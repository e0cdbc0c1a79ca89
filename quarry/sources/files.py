"""File readers: text lines, CSV, delimited and regex-shaped text, JSON lines.

Readers that take a path produce a DataFrame; the parsing steps are separate
``DataFrame -> DataFrame`` functions over a ``value`` text column, so the same
rules serve files read here, lines already held in a table, and streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.parsing import field, is_one_json_object, split_fields, whole_integer

# ---------------------------------------------------------------- path readers


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder of files (``value string``); blank lines
    are kept."""
    return spark.read.text(path)


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    infer: bool = False,
    sep: str = ",",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """CSV with inferred (one extra pass) or all-string columns; ``names`` renames
    the columns of headerless files."""
    df = spark.read.csv(path, header=header, inferSchema=infer, sep=sep)
    return df.toDF(*names) if names else df


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str, header: bool = True, sep: str = ",") -> DataFrame:
    """CSV with a declared ``StructType`` or DDL schema applied by position; its names
    replace the header's."""
    return spark.read.schema(schema).csv(path, header=header, sep=sep, enforceSchema=True)


# Text survives as it is: every value is quoted, quotes are doubled, blanks are kept, and a null is
# written as NULL_MARK. Values that start with a backslash get another one, so none looks like a null.
NULL_MARK = "\\N"
EXACT_CSV = {
    "header": True, "nullValue": NULL_MARK, "emptyValue": "", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "lineSep": "\n",
}


def write_exact_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """CSV files with a header, from which ``read_exact_csv`` gets back every value: nulls, empty
    texts, quotes and line breaks included. As a value can hold line breaks, a file is read by one
    task; ``rows_per_file`` bounds it."""
    marked = [F.regexp_replace(c, r"^\\", r"\\\\").alias(c) if kind == "string" else F.col(c) for c, kind in df.dtypes]
    df.select(*marked).write.options(**EXACT_CSV, quoteAll=True, maxRecordsPerFile=rows_per_file).csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Files of ``write_exact_csv`` under a declared schema, or with inferred types."""
    reader = spark.read.options(**EXACT_CSV, multiLine=True, enforceSchema=False)
    df = reader.schema(schema).csv(path) if schema else reader.option("inferSchema", True).csv(path)
    return df.select(*(F.regexp_replace(c, r"^\\\\", r"\\").alias(c) if kind == "string" else F.col(c) for c, kind in df.dtypes))


def type_differences(declared: DataFrame, inferred: DataFrame) -> DataFrame:
    """Columns whose inferred type is not the declared one: ``column, declared, inferred``."""
    found = dict(inferred.dtypes)
    rows = [(name, kind, found.get(name)) for name, kind in declared.dtypes if found.get(name) != kind]
    return declared.sparkSession.createDataFrame(rows, "column string, declared string, inferred string")


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None, mode: str = "DROPMALFORMED") -> DataFrame:
    """JSON lines. ``DROPMALFORMED`` drops bad records, ``PERMISSIVE`` nulls them,
    ``FAILFAST`` stops the job."""
    reader = spark.read.option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by name."""
    return spark.table(name)


def read_delimited(spark: SparkSession, path: str, sep: str, fields: dict[str, tuple[int, str]]) -> DataFrame:
    """Pick and type fields by index from unquoted delimited text (``::``, tab, ...)."""
    return parse_delimited(read_lines(spark, path), sep, fields)


def read_pattern(spark: SparkSession, path: str, pattern: str, fields: dict[str, tuple[int, str]]) -> DataFrame:
    """Regex groups of each line as typed columns, with a ``matched`` flag."""
    return parse_pattern(read_lines(spark, path), pattern, fields)


# ---------------------------------------------------------------- line parsers


def typed(text: Column, type_: str) -> Column:
    """Convert text to ``type_`` without ever failing the job: integers must be whole
    decimal integers, other types go through ``try_cast``."""
    t = type_.lower()
    if t in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
        return whole_integer(text, t)
    if t == "string":
        return text
    return text.try_cast(type_)


def parse_delimited(
    lines: DataFrame,
    sep: str,
    fields: dict[str, tuple[int, str]],
    text: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split ``text`` on the literal ``sep`` (no quoting) and type the fields named in
    ``fields`` (name -> (0-based index, type)). A missing or unconvertible field is
    null; the rest of the row is kept. ``keep`` carries other columns through."""
    parts = split_fields(text, sep)
    cols = [F.col(c) for c in keep]
    cols += [typed(field(parts, i), t).alias(name) for name, (i, t) in fields.items()]
    return lines.select(*cols)


def parse_pattern(
    lines: DataFrame,
    pattern: str,
    fields: dict[str, tuple[int, str]],
    text: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Match the whole of ``text`` against ``pattern``; ``matched`` tells whether it
    did, and the groups named in ``fields`` (name -> (group, type)) become typed
    columns, null on unmatched lines. An unmatched line never fails the job."""
    anchored = pattern if pattern.startswith("^") else "^(?:" + pattern + ")$"
    t = F.col(text)
    matched = t.rlike(anchored)
    cols = [F.col(c) for c in keep] + [matched.alias("matched")]
    cols += [
        F.when(matched, typed(F.regexp_extract(t, anchored, g), ty)).alias(name)
        for name, (g, ty) in fields.items()
    ]
    return lines.select(*cols)


def parse_json_lines(lines: DataFrame, schema: StructType | str, text: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Read each ``text`` value alone as one JSON object with a declared schema.
    Values that are not a complete object, or hold a field of the wrong type, are
    dropped (``DROPMALFORMED`` semantics); missing fields are null."""
    schema_with_corrupt = _with_corrupt(schema)
    parsed = F.from_json(F.col(text), schema_with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    whole = is_one_json_object(text)
    out = lines.select(*keep, parsed.alias("_rec"), whole.alias("_whole"))
    out = out.where(F.col("_whole") & F.col("_rec").isNotNull() & F.col("_rec._corrupt").isNull())
    return out.select(*keep, *[F.col(f"_rec.{n}").alias(n) for n in _field_names(schema)])


def _with_corrupt(schema: StructType | str) -> StructType:
    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType(list(st.fields)).add("_corrupt", "string")


def _field_names(schema: StructType | str) -> list[str]:
    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return [f.name for f in st.fields]


__all__ = [
    "parse_delimited",
    "parse_json_lines",
    "parse_pattern",
    "read_csv",
    "read_csv_typed",
    "read_delimited",
    "read_json",
    "read_lines",
    "read_pattern",
    "read_table",
    "run_sql",
    "typed",
]


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over named frames (batch or streaming): each keyword argument is
    registered as a temporary view of that name before the statement runs."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
