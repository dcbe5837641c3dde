"""CSV deliveries: numbering their lines, judging them and typing their fields.

A delivery is a folder ``<day>/<table>/part-NNNNN.csv`` per raw table.  Line 1
of every file is a header, skipped and never matched, so fields bind by
position.  A data line is well-formed when the commas outside quotes split it
into exactly the table's number of fields, each either unquoted without any
double quote or wholly quoted with inner quotes doubled, and every non-empty
field parses as its column's type.  One leading byte-order mark and one
trailing carriage return are ignored.

All of it is built from Spark's regular-expression and conversion functions,
so judging and typing run in generated code on the executors.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedcount.sources.raw import RAW_SCHEMAS, RAW_TABLES

# One CSV field: wholly quoted with doubled inner quotes, or unquoted without quotes or commas.
_FIELD = r'("(?:[^"]|"")*+"|[^",]*+)'


def clean_line(line: Column) -> Column:
    """The line without one leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(F.startswith(line, F.lit("\ufeff")), F.substr(line, F.lit(2))).otherwise(line)
    return F.when(F.endswith(no_bom, F.lit("\r")),
                  F.substr(no_bom, F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def table_of(file_name: Column) -> Column:
    """The raw table a delivered file belongs to: the folder after the day."""
    return F.regexp_extract(file_name, r"(?:^|/)[^/]+/([^/]+)/[^/]+$", 1)


def _field_value(raw_field: Column) -> Column:
    """Text of a field: quoted fields lose the quotes and undouble inner quotes; empty is null."""
    inner = F.replace(F.substring(raw_field, F.lit(2), F.length(raw_field) - 2), F.lit('""'), F.lit('"'))
    return (
        F.when(F.startswith(raw_field, F.lit('"')), inner)
        .when(raw_field == "", F.lit(None).cast("string"))
        .otherwise(raw_field)
    )


# Whole-field patterns per column type: quoted or bare, or empty (null).
_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?Z"
_TYPED_FIELD = {
    "bigint": r'"-?[0-9]++"|-?[0-9]++|',
    "boolean": r'"(?i:true|false)"|(?i:true|false)|',
    "timestamp": f'"{_TS}"|{_TS}|',
    "string": r'"(?:[^"]|"")*+"|[^",]*+',
}


def _type_code(data_type: T.DataType) -> str:
    return {T.LongType: "bigint", T.BooleanType: "boolean", T.TimestampType: "timestamp"}.get(
        type(data_type), "string")


def typed_record_pattern(schema: T.StructType) -> str:
    """A whole record of ``schema``: each field captured and shaped like its column's type."""
    return "^" + ",".join("(" + _TYPED_FIELD[_type_code(f.dataType)] + ")" for f in schema.fields) + r"\z"


def _typed(value: Column, data_type: T.DataType) -> Column:
    """A field value of a well-formed record converted to its column type."""
    if isinstance(data_type, T.BooleanType):
        return F.lower(value) == "true"
    if isinstance(data_type, (T.LongType, T.TimestampType)):
        return value.try_cast(data_type)
    return value


def parse_records(lines: DataFrame, table: str) -> DataFrame:
    """Judge and type data lines of one raw table.

    ``lines`` holds (file_name, line_no, line).  Returns those columns plus
    the table's typed columns and ``well_formed``; typed values of a
    malformed line are meaningless.  One regular expression checks the field
    count, the quoting and the shape of every typed field; the record is
    split into fields once, and only the range of 64-bit numbers and the
    calendar validity of instants are left to the conversions, which the
    typed columns need anyway.
    """
    schema = RAW_SCHEMAS[table]
    text = lines.select("file_name", "line_no", "line", clean_line(F.col("line")).alias("_text"))
    split = text.select(
        "file_name", "line_no", "line",
        F.col("_text").rlike(typed_record_pattern(schema)).alias("_shape_ok"),
        F.regexp_extract_all(F.col("_text"), F.lit(_FIELD + r"(?:,|\z)"), F.lit(1)).alias("_fields"),
    )
    values = split.select(
        "file_name", "line_no", "line", "_shape_ok",
        *[_field_value(F.get(F.col("_fields"), i)).alias(f"_v{i}") for i in range(len(schema.fields))],
    )
    typed_cols, verdict = [], F.col("_shape_ok")
    for i, field in enumerate(schema.fields):
        typed = _typed(F.col(f"_v{i}"), field.dataType).cast(field.dataType)
        typed_cols.append(typed.alias(field.name))
        if _type_code(field.dataType) in ("bigint", "timestamp"):
            verdict = verdict & (F.col(f"_v{i}").isNull() | typed.isNotNull())
    return values.select(
        "file_name", "line_no", "line", *typed_cols, F.coalesce(verdict, F.lit(False)).alias("well_formed"),
    )


def data_lines(lines: DataFrame, table: str | None = None) -> DataFrame:
    """Lines after the header, optionally only those of ``table``'s folder."""
    out = lines.where(F.col("line_no") >= 2)
    if table is not None:
        folder = F.col("table_name") if "table_name" in lines.columns else table_of(F.col("file_name"))
        out = out.where(folder == table)
    return out


def malformed_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, table_name, line) of every data line a strict load would reject."""
    parts = []
    for table in RAW_TABLES:
        parsed = parse_records(data_lines(lines, table), table)
        parts.append(parsed.where(~F.col("well_formed")).select(
            "file_name", "line_no", F.lit(table).alias("table_name"), "line"))
    return reduce(DataFrame.unionByName, parts)


def read_delivery_lines(spark: SparkSession, base: str, pattern: str) -> DataFrame:
    """(file_name, line_no, line) of the text files ``base/pattern``, numbered from 1 per file.

    ``file_name`` is the path relative to ``base``.  Lines are split on LF
    only, so a carriage return stays for the parser to judge.  Numbering is
    distributed: each file split counts its lines, a window over the
    per-split table (one row per split, partitioned by file) turns counts into
    offsets, and a join adds the offset to each line's position within its
    split.  The per-split table is broadcast: it has one row for many megabytes
    of text, and the text itself is never shuffled.  The row ids are
    stable for a given file listing, and callers store the numbered lines
    once, so every later pass sees the same numbers.
    """
    base = base.rstrip("/")
    base_path = urlparse(base).path if "://" in base or base.startswith("file:") else base
    text = spark.read.option("lineSep", "\n").text(f"{base}/{pattern}")
    located = text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
    )
    splits = located.groupBy("_path", "_block").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    by_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(by_file), F.lit(0)))
    numbered = located.join(F.broadcast(splits), ["_path", "_block"])
    relative = F.regexp_extract(
        F.col("_path"), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/]*)?\Q" + base_path + r"\E/(.*)$", 1)
    return numbered.select(
        F.url_decode(relative).alias("file_name"),
        (F.col("_rid") - F.col("_first") + F.col("_offset") + 1).alias("line_no"),
        "line",
    )
