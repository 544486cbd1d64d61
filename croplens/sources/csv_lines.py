"""Reads CSV files line by line in parallel, and still knows each line's number.

Spark splits a large file over tasks, none of which knows how many lines came before its
block.  So the lines are written once, each with its block.  The lines of every block are
counted, the counts before a block are added up, and a line's number follows from its place in
its block.  The same small table of blocks tells each line its file's encoding and header, so
files may be in UTF-8 or Latin-1 and order their columns as they like.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from croplens.session import join_path
from croplens.sources.landing import BYTE_ORDER_MARK, LATIN1, MISSING_TOKENS, UTF8
from croplens.sources.sinks import stage_table

#: Most blocks of files that are sent to every executor; each is a name and a header line.
BROADCAST_BLOCKS = 20_000
#: A quoted field with doubled quotes inside, or anything up to the next comma.
_FIELD = ',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def split_fields(line: Column) -> Column:
    """The fields of a CSV line as a list of texts; quotes around fields are taken off."""
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)),
        lambda f: F.when(f.startswith('"') & f.endswith('"') & (F.length(f) > 1), F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def header_places(header: Column, columns: Iterable[str]) -> Column:
    """Where a header has each of ``columns``, counted from 1; 0 where it lacks it.  Searching
    a header costs far more than reading a field, so it is done once a header, not per line."""
    return F.array(*[F.array_position(header, F.lit(c)).cast("int") for c in columns])


def field_at(k: int) -> Column:
    """The line's field under column ``k`` of its ``places``; NULL where the header or the line
    has none."""
    place = F.get("places", F.lit(k))
    return F.when(place > 0, F.get("fields", place - 1))


def raw_lines(reader, path: str, pattern: str = "*") -> DataFrame:
    """(file_name, block, line) of the files under ``path``; ``reader`` is ``spark.read`` or
    ``spark.readStream``."""
    lines = reader.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                        F.col("value").cast("binary").alias("line"))


def numbered_lines(lines: DataFrame, work_dir: str, columns: Iterable[str]) -> DataFrame:
    """The data lines of ``raw_lines`` as file_name, encoding, line_no, header, places and fields.

    ``line_no`` counts a file's non-empty lines from its header on, which is 1 and has no row;
    ``header`` and ``fields`` are lists of texts, and a line may have more or fewer fields than
    its header; ``places`` tells where the header has each of ``columns``.  Fields hold no line breaks.  The lines are kept in ``work_dir``, which the
    result reads."""
    placed = lines.where("line NOT IN (X'', X'0D')").withColumn("at", F.monotonically_increasing_id())
    stored = stage_table(placed, join_path(work_dir, "lines"))
    blocks = stored.groupBy("file_name", "block").agg(
        F.min("at").alias("first"), F.count("*").alias("n"), F.bool_and(F.is_valid_utf8(F.col("line").cast("string"))).alias("utf8"),
        F.min_by(F.when(F.col("block") == 0, F.col("line")), "at").alias("header"))
    whole = Window.partitionBy("file_name")
    before = F.sum("n").over(whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = stage_table(blocks.select("file_name", "block", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"),
                                       F.bool_and("utf8").over(whole).alias("utf8"), F.max("header").over(whole).alias("header")), join_path(work_dir, "blocks"))

    def decoded(name: str) -> Column:
        return F.regexp_replace(F.when(F.col("utf8"), F.col(name).cast("string")).otherwise(F.decode(name, LATIN1)), "\r$", "")

    known = blocks.select("file_name", "block", "shift", F.when(F.col("utf8"), UTF8).otherwise(LATIN1).alias("encoding"), "utf8",
                          split_fields(F.regexp_replace(decoded("header"), f"^{BYTE_ORDER_MARK}", "")).alias("header"))
    known = known.withColumn("places", header_places(F.col("header"), columns))
    small = blocks.limit(BROADCAST_BLOCKS + 1).count() <= BROADCAST_BLOCKS
    return (stored.join(F.broadcast(known) if small else known, ["file_name", "block"])
            .select("file_name", "encoding", (F.col("at") + F.col("shift")).alias("line_no"), "header", "places", split_fields(decoded("line")).alias("fields"))
            .where("line_no > 1"))


def named_fields(columns: Iterable[str]) -> list[Column]:
    """The fields of ``numbered_lines`` under its ``columns``; NULL where the file or the line has
    none, or where the field says that the value is missing."""
    return [F.when(~field_at(k).isin(*MISSING_TOKENS), field_at(k)).alias(c) for k, c in enumerate(columns)]


def csv_files(spark: SparkSession, path: str, work_dir: str, columns: tuple[str, ...], pattern: str = "*.csv") -> DataFrame:
    """Data lines of the CSV files under ``path``: file_name, encoding, line_no and the named
    header ``columns`` as text, in lower case."""
    lines = numbered_lines(raw_lines(spark.read, path, pattern), work_dir, columns)
    return lines.select("file_name", "encoding", "line_no", *[field.alias(c.lower()) for c, field in zip(columns, named_fields(columns), strict=True)])
