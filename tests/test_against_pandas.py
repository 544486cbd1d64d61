"""Profiling and repair of the survey table, compared with pandas."""

from __future__ import annotations

import pandas as pd
import pytest

from croplens.operators import cleaning, profiling
from croplens.sources.tables import farm_survey, table_path

NUMERIC = ["survey_id", "plots", "household_size", "area_ha", "yield_t_ha", "income", "altitude_m", "form_version"]


@pytest.fixture(scope="module")
def survey(sf001) -> pd.DataFrame:
    return pd.read_parquet(table_path(sf001, "farm_survey"))


def test_numeric_summary(spark, sf001, survey):
    found = {r.column_name: r[1:] for r in profiling.numeric_summary(farm_survey(spark, sf001)).collect()}
    for name in NUMERIC:
        expected = survey[name].astype("float64").describe()
        assert found[name] == pytest.approx(tuple(expected), rel=1e-9), name


def test_missing_values(spark, sf001, survey):
    found = {r[0]: r[1] for r in profiling.missing_values(farm_survey(spark, sf001)).select("column_name", "n_missing").collect()}
    expected = survey.isna().sum()
    assert found == expected[expected > 0].to_dict()


def test_missing_numbers_become_the_mean(spark, sf001, survey):
    repaired = cleaning.impute_mean(farm_survey(spark, sf001)).toPandas()
    for name in ("area_ha", "yield_t_ha", "income"):
        expected = survey[name].fillna(survey[name].mean()).sort_values()
        assert repaired[name].sort_values().tolist() == pytest.approx(expected.tolist()), name


def test_missing_text_becomes_unknown(spark, sf001, survey):
    repaired = cleaning.impute_unknown(farm_survey(spark, sf001)).toPandas()
    for name in ("district", "producer_type", "main_crop", "remarks"):
        assert sorted(repaired[name]) == sorted(survey[name].fillna("Unknown")), name
