"""Keeps a stored table up to date with a growing folder of CSV files.

A file stream remembers which files were loaded.  Every batch of new files has folders of its
own, which a batch that is repeated after a stop writes anew, so no line is loaded twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from croplens.session import join_path, work_folder
from croplens.sources.csv_folder import typed_text
from croplens.sources.csv_lines import named_fields, numbered_lines, raw_lines

log = logging.getLogger(__name__)


def load_new_files(spark: SparkSession, source: str, target: str, schema: StructType) -> DataFrame:
    """Loads the CSV files under ``source`` that earlier runs haven't, and returns all records.

    Values go to the columns of ``schema`` by each file's own header; a column it lacks is NULL,
    and so is a value that doesn't fit its type.  Under ``target`` the job keeps ``records``,
    ``faulty`` (lines with more or fewer fields than their header, with file and line number),
    ``files`` (lines loaded and faulty lines of each file) and the stream's own ``progress``."""
    records, faulty, files = (join_path(target, name) for name in ("records", "faulty", "files"))
    spark.createDataFrame([], schema).write.mode("ignore").parquet(join_path(records, "batch=start"))

    def load(batch: DataFrame, number: int) -> None:
        with work_folder(spark, "csv-load") as work_dir:
            lines = numbered_lines(batch, work_dir, schema.names).withColumn("whole", F.size("fields") == F.size("header"))
            columns = [typed_text(text, f.dataType.simpleString()).alias(f.name) for f, text in zip(schema, named_fields(schema.names), strict=True)]
            lines.where("whole").select(*columns).write.mode("overwrite").parquet(join_path(records, f"batch={number}"))
            lines.where("NOT whole").select("file_name", "line_no", "fields").write.mode("overwrite").parquet(join_path(faulty, f"batch={number}"))
            counts = lines.groupBy("file_name").agg(F.count_if("whole").alias("n_loaded"), F.count_if(~F.col("whole")).alias("n_faulty"))
            counts.write.mode("overwrite").parquet(path := join_path(files, f"batch={number}"))
            log.info("batch %s: %s", number, spark.read.parquet(path).selectExpr("count(*) AS files", "sum(n_loaded) AS loaded", "sum(n_faulty) AS faulty").first())

    (raw_lines(spark.readStream, source).writeStream.foreachBatch(load).trigger(availableNow=True)
     .option("checkpointLocation", join_path(target, "progress")).start().awaitTermination())
    return spark.read.schema(schema).parquet(records).select(*schema.names)
