"""Raw text files read line by line, so a damaged line can't reach its neighbours.

Every line is a record of its own and is parsed alone: a quote that never closes ends with its line. A
damaged line keeps its raw text in ``_corrupt_record`` and has no other values. Empty lines are no records.

Delimited files without a known schema get one from all of their values.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from quarry.session import ensure_utc
from quarry.sources.files import CORRUPT

_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^(?i)[+-]?(nan|inf|infinity)$"
_TIMESTAMP = r"^\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d{1,9})?)?\s*(Z|[+-]\d{1,2}(:?\d{2})?)?)?$"
#: Types from the narrowest on, each with the Spark type that holds it.
TYPES = {"integer": LongType(), "number": DoubleType(), "timestamp": TimestampType(), "text": StringType()}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line`` and ``source_file`` for every line that isn't empty."""
    ensure_utc(spark)
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.regexp_replace("value", "\r$", "").alias("line"), F.col("_metadata.file_path").alias("source_file"))
    return lines.where("line != ''")


def _split(lines: DataFrame, count: int, sep: str, quote: str | None) -> DataFrame:
    """``values``, an array of ``count`` texts or NULL for a line with another number of fields."""
    if quote is None:
        found = F.split("line", "\\Q" + sep + "\\E", -1)
        return lines.withColumn("values", F.when(F.size(found) == count, found))
    names = [f"f{i}" for i in range(count)]
    options = {"sep": sep, "quote": quote, "escape": quote, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "maxCharsPerColumn": "-1"}
    parsed = F.from_csv("line", ", ".join(f"{n} string" for n in [*names, CORRUPT]), options)
    rows = lines.withColumn("_parsed", parsed)
    return rows.withColumn("values", F.when(F.col(f"_parsed.{CORRUPT}").isNull(), F.array(*[F.col(f"_parsed.{n}") for n in names]))).drop("_parsed")


def _header(lines: DataFrame, sep: str, quote: str | None) -> list[str]:
    """The fields of the first line."""
    line = lines.select("line").first()["line"]
    return line.split(sep) if quote is None else next(csv.reader([line], delimiter=sep, quotechar=quote))


def _typed(value: Column, kind) -> Column:
    return value if isinstance(kind, StringType) else F.btrim(value).try_cast(kind)


def land_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",", quote: str | None = '"') -> DataFrame:
    """The columns of ``schema`` in the order of the files' header, damaged lines, and ``source_file``.

    A line is damaged if its number of fields differs from the header's. Columns that the header lacks are
    NULL. A value that doesn't fit its column's type is NULL.
    """
    lines = read_lines(spark, path)
    fields = [f for f in schema.fields if f.name != CORRUPT]
    if lines.isEmpty():
        return spark.createDataFrame([], StructType([*fields, StructField(CORRUPT, StringType()), StructField("source_file", StringType())]))
    header = _header(lines, sep, quote)
    rows = _split(lines.where(F.col("line") != lines.select("line").first()["line"]), len(header), sep, quote)
    columns = [_typed(F.get("values", F.lit(header.index(f.name))), f.dataType) if f.name in header else F.lit(None).cast(f.dataType) for f in fields]
    return rows.select(*[c.alias(f.name) for c, f in zip(columns, fields, strict=True)],
                       F.when(F.col("values").isNull(), F.col("line")).alias(CORRUPT), "source_file")


def land_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns of ``schema`` from one JSON object per line, damaged lines, and ``source_file``."""
    fields = [f for f in schema.fields if f.name != CORRUPT]
    # In brackets, text after the object makes the line invalid.
    only = F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]")))
    whole = only.isNotNull() & F.ltrim("line").startswith("{") & F.try_variant_get(only, "$[1]", "variant").isNull()
    rows = read_lines(spark, path).withColumn("_ok", whole).withColumn("_row", F.when(F.col("_ok"), F.from_json("line", StructType(fields))))
    return rows.select(*[F.col(f"_row.{f.name}").alias(f.name) for f in fields], F.when(~F.col("_ok"), F.col("line")).alias(CORRUPT), "source_file")


def filled(column: str, kind) -> Column:
    """Whether a value is more than NULL, empty text or white space."""
    known = F.col(column).isNotNull()
    return known & F.col(column).rlike(r"\S") if isinstance(kind, StringType) else known


def landing_report(name: str, table: DataFrame, schema: StructType) -> DataFrame:
    """Rows, damaged lines and filled values of one landed table."""
    values = sum((F.count_if(filled(f.name, f.dataType)) for f in schema.fields if f.name != CORRUPT), F.lit(0))
    return table.agg(F.count("*").alias("rows"), F.count_if(F.col(CORRUPT).isNotNull()).alias("corrupt_rows"), values.alias("filled_values")).select(
        F.lit(name).alias("file_name"), "rows", "corrupt_rows", F.col("filled_values").cast("long"))


# ---------------------------------------------------------------- unknown schemas

def infer_schema(rows: DataFrame, columns: list[str | None]) -> DataFrame:
    """Per column of ``values``: ``position``, ``column_name``, ``inferred_type``, ``row_count`` and ``empty_count``.

    The type is the first of integer, number, timestamp and text that every value fits. What fits is counted
    per column in one pass over all rows. White space around values and empty values are ignored.
    """
    aggregates = []
    for i in range(len(columns)):
        value = F.btrim(F.get("values", F.lit(i)), F.lit(" \t\r\n\f\x0b"))
        empty = F.coalesce(value == "", F.lit(True))
        integer = value.rlike(r"^[+-]?\d+$") & value.try_cast("bigint").isNotNull()
        timestamp = value.rlike(_TIMESTAMP) & value.try_cast("timestamp").isNotNull()
        aggregates.append(F.struct(F.count_if(empty).alias("empty"), F.count_if(~empty & integer).alias("integer"),
                                   F.count_if(~empty & value.rlike(_NUMBER)).alias("number"), F.count_if(~empty & timestamp).alias("timestamp")))
    found = rows.agg(F.count("*").alias("rows"), F.array(*aggregates).alias("found"))
    each = found.select("rows", F.posexplode("found").alias("at", "c"))
    given = F.col("rows") - F.col("c.empty")
    kind = F.when(given == 0, "text")
    for name in ("integer", "number", "timestamp"):
        kind = kind.when(F.col(f"c.{name}") == given, name)
    names = F.array(*[F.lit(name).cast("string") for name in columns])
    return each.select((F.col("at") + 1).alias("position"), F.get(names, F.col("at")).alias("column_name"), kind.otherwise("text").alias("inferred_type"),
                       F.col("rows").alias("row_count"), F.col("c.empty").alias("empty_count"))


def _fields_of(spark: SparkSession, path: str, sep: str, header: bool, quote: str | None) -> tuple[DataFrame, list[str | None]]:
    lines = read_lines(spark, path)
    first = _header(lines, sep, quote)
    rows = lines.where(F.col("line") != lines.select("line").first()["line"]) if header else lines
    return _split(rows, len(first), sep, quote), list(first) if header else [None] * len(first)


def inferred_schema(spark: SparkSession, path: str, sep: str = ",", header: bool = True, quote: str | None = '"') -> DataFrame:
    """The schema of delimited files, see :func:`infer_schema`. Without a header the columns have no name."""
    return infer_schema(*_fields_of(spark, path, sep, header, quote))


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = True, quote: str | None = '"') -> DataFrame:
    """Delimited files with typed columns, also unquoted ones and those without a header (``_c0``, ``_c1``, ...).

    Lines with another number of fields than the first are kept in ``_corrupt_record``.
    """
    rows, columns = _fields_of(spark, path, sep, header, quote)
    types = {row["position"] - 1: TYPES[row["inferred_type"]] for row in infer_schema(rows, columns).collect()}
    values = [_typed(F.get("values", F.lit(i)), types[i]).alias(name or f"_c{i}") for i, name in enumerate(columns)]
    return rows.select(*values, F.when(F.col("values").isNull(), F.col("line")).alias(CORRUPT))
