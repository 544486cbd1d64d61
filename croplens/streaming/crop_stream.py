"""Crop reports kept up to date as record files arrive.

Records arrive as Parquet files in a folder; Structured Streaming picks up new
files in modification order (optionally a few per micro-batch) and its checkpoint
records which files and which aggregation state each batch committed, so a
restarted query neither skips nor re-counts a file.

* The clean table is an append-only file sink: the sink's own commit log makes
  each batch's files visible exactly once.
* The monthly series and the department-year totals are stateful aggregations
  in complete mode; each update rewrites the small result table (one row per
  month, or per department and year) from the batch's full aggregate, so a
  replayed batch rewrites the same rows.  Late records simply update their
  month or year: the state holds one row per key, and the key lists (months,
  departments × years × crops) are bounded, so nothing needs a watermark to
  evict state and no late record is dropped.
* A distinct count is not a streaming aggregate, so distinct crops per
  department and year are kept as state at (department, year, crop) grain and
  rolled up in each update.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from croplens.functions.crop import month_key
from croplens.operators.cleaning import clean_crops
from croplens.session import join_path
from croplens.sources.landing import crop_csv_load

log = logging.getLogger(__name__)


def record_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Crop record files of ``source_dir`` matching ``pattern`` as a stream."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a stream, be it one Parquet file or a folder of them; files are
    taken in order of their modification time."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream doesn't take a single file's path, but takes a pattern that only it matches.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(writer, available_now: bool):
    query = (writer.trigger(availableNow=True) if available_now
             else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    return query


def stream_clean_records(stream: DataFrame, output_dir: str, checkpoint_dir: str,
                         available_now: bool = True):
    """Appends cleaned, enriched records to a Parquet table at ``output_dir``."""
    writer = (clean_crops(stream).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir)
              .option("path", output_dir)
              .outputMode("append"))
    return _run(writer, available_now)


def stream_crop_csv_load(files: DataFrame, output_dir: str, checkpoint_dir: str,
                         available_now: bool = True):
    """Appends the typed lines of arriving landing files to a Parquet table.

    Fields that should be numbers but aren't are stored as NULL and counted in the
    progress of each batch, under ``landing``."""
    writer = (crop_csv_load(files, "landing").writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir)
              .option("path", output_dir)
              .outputMode("append"))
    query = _run(writer, available_now)
    for progress in query.recentProgress:
        log.info("batch %s: %s", progress.batchId, progress.observedMetrics.get("landing"))
    return query


def _replace_with(result_dir: str, order: list[Column]):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode: the batch is the whole (small) result table.  One task sorts it once,
        # where a global sort computes the state twice and has each of its ranges sorted apart.
        batch.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").parquet(result_dir)
    return write


def monthly_series_state(stream: DataFrame) -> DataFrame:
    return (clean_crops(stream)
            .groupBy(month_key().alias("month_key"))
            .agg(F.sum("production").alias("total_production"),
                 F.avg("price").alias("avg_price"),
                 F.count(F.lit(1)).alias("n_records")))


def stream_monthly_series(stream: DataFrame, result_dir: str, checkpoint_dir: str,
                          available_now: bool = True):
    """Maintains the monthly series; ``result_dir`` is replaced on each update."""
    writer = (monthly_series_state(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_replace_with(result_dir, [F.asc_nulls_first("month_key")])))
    return _run(writer, available_now)


def department_year_crop_state(stream: DataFrame) -> DataFrame:
    """Running sums per (department, year, crop) over clean rows with production > 0."""
    return (clean_crops(stream).filter(F.col("production") > 0)
            .groupBy("department", "year", "crop")
            .agg(F.sum("production").alias("production_sum"),
                 F.sum("price").alias("price_sum"),
                 F.count(F.lit(1)).alias("n_rows")))


def roll_up_department_year(state: DataFrame) -> DataFrame:
    """Department-year totals from the (department, year, crop) state rows."""
    return state.groupBy("department", "year").agg(
        F.sum("production_sum").alias("total_production"),
        (F.sum("price_sum") / F.sum("n_rows")).alias("avg_price"),
        F.sum(F.when(F.col("crop").isNotNull(), F.col("n_rows")).otherwise(0)).cast("bigint").alias("n_records"),
        F.count("crop").cast("bigint").alias("n_crops"),
    )


def stream_department_year_production(stream: DataFrame, result_dir: str, checkpoint_dir: str,
                                      available_now: bool = True):
    """Maintains yearly production per department, late records included."""
    replace = _replace_with(result_dir, [F.asc_nulls_first("department"), F.asc_nulls_first("year")])

    def write(batch: DataFrame, batch_id: int) -> None:
        replace(roll_up_department_year(batch), batch_id)

    writer = (department_year_crop_state(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write))
    return _run(writer, available_now)


def run_folders(root: str) -> tuple[str, str]:
    """Result and checkpoint folders of one streaming query under ``root``."""
    return join_path(root, "result"), join_path(root, "checkpoint")
