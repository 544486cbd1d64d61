"""Forecasts a year's production per crop and month, and checks it against what came."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplens.operators.forecasts import forecast_production, monthly_production
from croplens.operators.learning import regression_metrics
from croplens.session import join_path, work_folder
from croplens.sources.sinks import read_csv, stage_table, write_report_csv

log = logging.getLogger(__name__)

FORECAST_YEAR = 2023


def forecast_job(accepted: DataFrame, output_root: str, year: int = FORECAST_YEAR) -> DataFrame:
    """Writes ``forecasts`` (crop, period, forecast, actual_production) and ``errors`` (RMSE, MAE
    and R squared) as one CSV file each under ``output_root``; returns the forecasts.

    ``accepted`` are curated records; those from ``year`` on only serve to compare."""
    path = join_path(output_root, "forecasts")
    with work_folder(accepted.sparkSession, "forecast") as work:
        monthly = stage_table(monthly_production(accepted), join_path(work, "monthly"))
        compared = (forecast_production(monthly, year).join(monthly, ["crop", "period"], "left")
                    .select("crop", "period", "forecast", F.coalesce("production", F.lit(0.0)).alias("actual_production")))
        write_report_csv(compared.orderBy("crop", "period"), path)
    forecasts = read_csv(accepted.sparkSession, path, compared.schema)
    errors = regression_metrics(forecasts, "actual_production", "forecast")
    write_report_csv(errors, join_path(output_root, "errors"))
    log.info("errors of the forecast for %s: %s", year, {r.metric: r.value for r in errors.collect()})
    return forecasts
