"""Reads a folder of CSV files of any header, each in UTF-8 or Latin-1.

Latin-1 gives every byte a character, so all files are first read that way, split over
tasks like any text.  A file whose lines are all valid UTF-8 then has its fields decoded
again from the same bytes.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from croplens.sources.csv_lines import BROADCAST_BLOCKS, field_at, header_places, split_fields
from croplens.sources.landing import BYTE_ORDER_MARK, LATIN1, MISSING_TOKENS

_OPTIONS = {"encoding": LATIN1, "header": "true", "escape": '"', "mode": "PERMISSIVE"}

#: Types a column may have, narrowest first, with the form of their values.
_FORMS = {
    "bigint": r"^[+-]?[0-9]+$",
    "double": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$",
    "boolean": "^(true|false)$",
    "date": "^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}


def _bytes_as_utf8(text: Column) -> Column:
    return F.encode(text, LATIN1).cast("string")


def typed_text(text: Column, dtype: str) -> Column:
    """The text as ``dtype``; NULL where it has another form."""
    return F.when(text.rlike(_FORMS[dtype]), text.try_cast(dtype)) if dtype in _FORMS else text.try_cast(dtype)


def _text_fields(spark: SparkSession, path: str, names: list[str] | None) -> DataFrame:
    """The named columns of all files as text, found by each file's own header; by default
    those of all headers."""
    source = F.col("_metadata.file_path")
    lines = spark.read.text(path).where("value NOT IN ('', '\r')").select(source.alias("of_file"), "value", F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("at"))
    files = lines.groupBy("of_file").agg(F.bool_and(F.is_valid_utf8("value")).alias("utf8"), F.min_by("value", "at").alias("header"))
    header = F.when(F.col("utf8"), F.col("header")).otherwise(F.decode(F.col("header").cast("binary"), LATIN1))
    files = files.select("of_file", "utf8", split_fields(F.regexp_replace(header, f"^{BYTE_ORDER_MARK}|\r$", "")).alias("header"))
    found = files.groupBy("header").agg(F.min("of_file").alias("of_file"), F.count("*").alias("n")).orderBy("of_file").collect()
    headers = [r.header for r in found]
    names = names or list(dict.fromkeys(chain.from_iterable(headers)))
    files = files.select("of_file", "utf8", header_places(F.col("header"), names).alias("places"))
    if sum(r.n for r in found) <= BROADCAST_BLOCKS:
        files = F.broadcast(files)
    places = [f"field_{k}" for k in range(max(map(len, headers), default=1))]
    fields = (spark.read.schema(StructType([StructField(p, StringType()) for p in places])).options(**_OPTIONS).csv(path)
              .select(F.array(*places).alias("fields"), source.alias("file")).join(files, F.col("file") == F.col("of_file"), "left"))
    columns = []
    for k, name in enumerate(names):
        raw = field_at(k)
        text = F.when(F.col("utf8"), _bytes_as_utf8(raw)).otherwise(raw)
        columns.append(F.when(~text.isin(*MISSING_TOKENS), text).alias(name))
    return fields.select(*columns)


def _found_types(rows: DataFrame) -> dict[str, str]:
    """The first type that fits all values of a column, from one pass; text if it has none."""
    checks = [F.struct(F.count(f"`{name}`").alias("n"), *[F.count(typed_text(F.col(f"`{name}`"), t)).alias(t) for t in _FORMS]).alias(str(k))
              for k, name in enumerate(rows.columns)]
    counts = rows.agg(*checks).first()
    return {name: next((t for t in _FORMS if counts[k].n and counts[k][t] == counts[k].n), "string")
            for k, name in enumerate(rows.columns)}


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """All data lines of the CSV files under ``path``.

    Values are found by each file's own header, so files may order their columns differently;
    a column that a file lacks is NULL there.

    '', 'NA', 'N/A', 'null' and '-' are NULL; other text stays as it is, outer blanks
    included.  Types are found from all values, or taken from ``schema``, which saves that
    pass; values that don't fit it become NULL.  Fields hold no line breaks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = _text_fields(spark, path, schema.names if schema else None)
    types = {f.name: f.dataType.simpleString() for f in schema} if schema else _found_types(rows)
    return rows.select(*[typed_text(F.col(f"`{name}`"), types[name]).alias(name) for name in rows.columns])
