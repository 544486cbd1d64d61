"""Library queries over the stored tables against their DuckDB statements (sf0.01)."""

from __future__ import annotations

import pytest

from croplens.operators import cleaning, learning, reports, survey_sql
from croplens.plans import on_tables
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "clean_crops": cleaning.CLEAN_CROPS_SQL,
    "drop_incomplete": cleaning.DROP_INCOMPLETE_SQL,
    "drop_negative": cleaning.DROP_NEGATIVE_SQL,
    "efficiency_tier": cleaning.EFFICIENCY_TIER_SQL,
    "month_key": cleaning.MONTH_KEY_SQL,
    "ml_rows": cleaning.ML_ROWS_SQL,
    "dataset_counts": cleaning.DATASET_COUNTS_SQL,
    "crop_measure_correlation": cleaning.CROP_MEASURE_CORRELATION_SQL,
    "department_year_production": reports.DEPARTMENT_YEAR_PRODUCTION_SQL,
    "department_production_summary": reports.DEPARTMENT_PRODUCTION_SUMMARY_SQL,
    "crop_efficiency_report": reports.CROP_EFFICIENCY_REPORT_SQL,
    "department_statistics": reports.DEPARTMENT_STATISTICS_SQL,
    "yearly_trend": reports.YEARLY_TREND_SQL,
    "crop_totals": reports.CROP_TOTALS_SQL,
    "production_heatmap": reports.PRODUCTION_HEATMAP_SQL,
    "monthly_series": reports.MONTHLY_SERIES_SQL,
    "production_rank": reports.PRODUCTION_RANK_SQL,
    "top_efficient_crops": reports.TOP_EFFICIENT_CROPS_SQL,
    "grouped_metrics": reports.GROUPED_METRICS_SQL,
    "column_roles": survey_sql.COLUMN_ROLES_SQL,
    "missing_values": survey_sql.MISSING_VALUES_SQL,
    "numeric_summary": survey_sql.NUMERIC_SUMMARY_SQL,
    "describe_table": survey_sql.DESCRIBE_TABLE_SQL,
    "categorical_cardinality": survey_sql.CATEGORICAL_CARDINALITY_SQL,
    "category_values": survey_sql.CATEGORY_VALUES_SQL,
    "impute_mean": survey_sql.IMPUTE_MEAN_SQL,
    "standardize": learning.STANDARDIZE_SQL,
    "median_threshold": learning.MEDIAN_THRESHOLD_SQL,
    "train_test_split": learning.TRAIN_TEST_SPLIT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    rows = getattr(on_tables, name)(spark, sf001).collect()
    assert_same_rows(rows, duckdb_rows(sf001, CASES[name]), name)


@pytest.mark.parametrize("name", ["department_production_summary", "crop_totals", "numeric_summary",
                                  "categorical_cardinality", "dataset_counts"])
def test_odd_tables(spark, data_root, name):
    odd = f"{data_root}/odd"
    sql = {**CASES}[name]
    assert_same_rows(getattr(on_tables, name)(spark, odd).collect(), duckdb_rows(odd, sql), name)


def test_report_order(spark, sf001):
    rows = on_tables.department_production_summary(spark, sf001).collect()
    values = [r.avg_annual_production for r in rows]
    assert values == sorted(values, reverse=True)
    years = [r.year for r in on_tables.yearly_trend(spark, sf001).collect()]
    assert years[0] is None or years == sorted(years)
