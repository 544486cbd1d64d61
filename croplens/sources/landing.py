"""Reading the raw CSV files dropped in the landing folder.

The landing table holds one row per file with the file's bytes.  Everything here is
a Spark SQL expression evaluated next to the scan:

* encoding: ``is_valid_utf8`` over the bytes picks UTF-8, else ISO-8859-1 (which
  decodes any byte string, so no third choice is ever needed); a UTF-8 byte-order
  mark is dropped;
* lines: ``split`` on LF with a trailing CR removed, exploded with their position;
* fields: ``from_csv`` with RFC 4180 quoting (doubled quotes inside quoted fields),
  no trimming, with a fixed all-text schema, so there is no inference pass.

Files are independent, so the work spreads over as many tasks as there are files;
a file's lines are produced by the task that reads it.  ``csv_lines`` reads files on disk
instead, large ones by several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


# Header of every landing file, in file order.
LANDING_HEADER = ("DEPARTAMENTO", "PROVINCIA", "CULTIVO", "ANO", "MES", "SIEMBRA", "COSECHA",
                  "PRODUCCION", "VERDE_ACTUAL", "PRECIO_CHACRA")
# The same fields under the crop table's names, in the same order.
CROP_FIELD_NAMES = ("department", "province", "crop", "year", "period", "sown", "harvested",
                    "production", "standing", "price")
CROP_FIELD_TYPES = ("string", "string", "string", "int", "int", "double", "double", "double",
                    "double", "double")
# Field values written for a missing value; compared exactly.
MISSING_TOKENS = ("", "NA", "N/A", "null", "-")

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _strip_cr(line: Column) -> Column:
    return F.when(line.endswith(F.lit("\r")), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


BYTE_ORDER_MARK = "\ufeff"


def decoded_files(landing: DataFrame) -> DataFrame:
    """file_name, modified_at, n_bytes, encoding and the decoded text of each file."""
    raw_text = F.col("content").cast("string")
    valid = F.is_valid_utf8(raw_text)
    text = F.when(valid, raw_text).otherwise(F.decode(F.col("content"), LATIN1))
    decoded = landing.select(
        "file_name", "modified_at",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        F.when(valid, F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding"),
        text.alias("text"),
    )
    t = F.col("text")
    no_bom = F.when((F.col("encoding") == UTF8) & t.startswith(F.lit(BYTE_ORDER_MARK)),
                    t.substr(F.lit(2), F.length(t))).otherwise(t)
    return decoded.withColumn("text", no_bom)


def _count_lf(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))).cast("bigint")


def file_manifest(landing: DataFrame) -> DataFrame:
    """Per file: size in bytes, modification time, LF count (header included),
    encoding and the header line (NULL for an empty file)."""
    files = decoded_files(landing)
    first_line = F.substring_index(F.col("text"), "\n", 1)
    return files.select(
        "file_name", "n_bytes", "modified_at",
        _count_lf(F.col("text")).alias("n_lines"),
        "encoding",
        F.when(F.col("n_bytes") > 0, _strip_cr(first_line)).alias("header"),
    )


def file_lines(landing: DataFrame) -> DataFrame:
    """Every non-empty line: file_name, encoding, line_no (1-based among non-empty
    lines, header = 1) and the line without its terminator."""
    files = decoded_files(landing)
    lines = F.filter(
        F.transform(F.split(F.col("text"), "\n"), lambda l: _strip_cr(l)),
        lambda l: l != F.lit(""),
    )
    return files.select("file_name", "encoding", F.posexplode(lines).alias("pos", "line")).select(
        "file_name", "encoding", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def _null_tokens(c: Column) -> Column:
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def _parsed_fields(landing: DataFrame) -> DataFrame:
    schema = ", ".join(f"f{i} string" for i in range(len(LANDING_HEADER)))
    data = file_lines(landing).filter(F.col("line_no") > 1)
    return data.select(
        "file_name", "encoding", "line_no",
        F.from_csv(F.col("line"), schema, CSV_OPTIONS).alias("r"),
    )


def csv_scan_any_encoding(landing: DataFrame) -> DataFrame:
    """Data lines as text fields named after the header in lower case, with the
    file's encoding and line number; missing-value tokens become NULL."""
    parsed = _parsed_fields(landing)
    return parsed.select(
        "file_name", "encoding", "line_no",
        *[_null_tokens(F.col(f"r.f{i}")).alias(h.lower()) for i, h in enumerate(LANDING_HEADER)],
    )


#: Decimal numbers; a cast alone would also take ``12d`` and ``NaN``.
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def crop_csv_load(landing: DataFrame, observation: Observation | str | None = None) -> DataFrame:
    """Data lines typed into the crop table's columns.

    A numeric field that is present but not a number (such as ``s/d``) becomes NULL;
    with an ``observation`` those fields are counted as ``unreadable_numbers`` (and
    the rows as ``rows``) while the result is computed, without a second pass.  A stream
    takes a name instead and reports the counts in its progress.
    """
    return _typed_lines(csv_scan_any_encoding(landing), observation).drop("line_no")


def landed_crop_records(text: DataFrame, observation: Observation | None = None) -> DataFrame:
    """The rows of ``csv_scan_any_encoding`` as typed crop records: ``record_id`` joins file name and
    line number, so that a file read again gives its rows the same keys."""
    key = F.concat_ws(":", "file_name", F.col("line_no").cast("string"))
    return _typed_lines(text, observation).select(key.alias("record_id"), *CROP_FIELD_NAMES)


def _typed_lines(text: DataFrame, observation: Observation | str | None) -> DataFrame:
    typed = []
    unreadable = []
    for header, name, dtype in zip(LANDING_HEADER, CROP_FIELD_NAMES, CROP_FIELD_TYPES):
        source = F.col(header.lower())
        if dtype == "string":
            typed.append(source.alias(name))
        else:
            value = F.when(source.rlike(NUMBER), source.try_cast(dtype))
            typed.append(value.alias(name))
            unreadable.append(F.when(source.isNotNull() & value.isNull(), 1).otherwise(0))
    out = text.select("file_name", "line_no", *typed, (sum(unreadable[1:], unreadable[0])).alias("_bad"))
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"),
                          F.coalesce(F.sum("_bad"), F.lit(0)).alias("unreadable_numbers"))
    return out.drop("_bad")


def file_head_tail(landing: DataFrame, n: int = 5) -> DataFrame:
    """The first and last ``n`` lines of every file, with their line numbers.

    Lines end at LF (a trailing CR removed); a final LF starts no new line; empty
    lines count.  Only the ends of each file are cut out (``substring_index``), so
    no array of all lines is built.
    """
    files = decoded_files(landing)
    text = F.col("text")
    body = F.when(text.endswith(F.lit("\n")), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)
    framed = files.select("file_name", body.alias("body"), (F.length(text) == 0).alias("empty"))
    n_lines = F.when(F.col("empty"), F.lit(0)).otherwise(_count_lf(F.col("body")) + 1)
    head = F.split(F.substring_index(F.col("body"), "\n", n), "\n")
    tail = F.split(F.substring_index(F.col("body"), "\n", -n), "\n")
    ends = framed.filter(~F.col("empty")).select(
        "file_name", n_lines.alias("n"),
        F.array(
            F.struct(F.lit("head").alias("position"), head.alias("lines")),
            F.struct(F.lit("tail").alias("position"), tail.alias("lines")),
        ).alias("ends"),
    )
    exploded = ends.select("file_name", "n", F.inline("ends")).select(
        "file_name", "n", "position", F.posexplode("lines").alias("i", "line"))
    first_no = F.when(F.col("position") == "head", F.lit(1)).otherwise(
        F.col("n") - F.least(F.col("n"), F.lit(n)) + 1)
    return exploded.select(
        "file_name", "position", (first_no + F.col("i")).cast("bigint").alias("line_no"),
        _strip_cr(F.col("line")).alias("line"),
    )


def landing_folder(spark, path: str, pattern: str = "*.csv") -> DataFrame:
    """Files of a landing folder in the same shape as the landing table
    (file_name, modified_at, content), through Spark's binary file source."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path))
    return files.select(F.col("path").alias("file_name"),
                        F.col("modificationTime").alias("modified_at"), "content")
