"""DuckDB statements of the profiling and repair operators over ``farm_survey``.

The survey's columns, in table order, with their SQL types; the statements are
spelled out from this list so that each one reads as plain SQL over the table.
"""

from __future__ import annotations

# farm_survey columns in table order: (name, DuckDB type, role, floating point).
SURVEY_COLUMNS = (
    ("survey_id", "BIGINT", "numeric", False),
    ("district", "VARCHAR", "categorical", False),
    ("producer_type", "VARCHAR", "categorical", False),
    ("main_crop", "VARCHAR", "categorical", False),
    ("plots", "INTEGER", "numeric", False),
    ("household_size", "INTEGER", "numeric", False),
    ("area_ha", "DOUBLE", "numeric", True),
    ("yield_t_ha", "DOUBLE", "numeric", True),
    ("income", "DOUBLE", "numeric", True),
    ("altitude_m", "INTEGER", "numeric", False),
    ("irrigated", "BOOLEAN", "other", False),
    ("survey_date", "DATE", "other", False),
    ("form_version", "INTEGER", "numeric", False),
    ("remarks", "VARCHAR", "categorical", False),
    ("blank_col", "DOUBLE", "numeric", True),
)
_SPARK_TYPE = {"BIGINT": "bigint", "VARCHAR": "string", "INTEGER": "int", "DOUBLE": "double",
               "BOOLEAN": "boolean", "DATE": "date"}


def _missing(name: str, is_float: bool) -> str:
    return f"({name} IS NULL OR isnan({name}))" if is_float else f"({name} IS NULL)"


def _value(name: str, is_float: bool) -> str:
    return f"CAST(CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS DOUBLE)" if is_float \
        else f"CAST({name} AS DOUBLE)"


def _union(selects: list[str]) -> str:
    return "\nUNION ALL\n".join(selects)


def _missing_counts_cte() -> str:
    parts = [
        f"SELECT {i + 1} AS position, '{n}' AS column_name, '{_SPARK_TYPE[t]}' AS data_type, "
        f"'{r}' AS role, {str(f).upper()} AS float_like, "
        f"CAST(count(*) FILTER (WHERE {_missing(n, f)}) AS BIGINT) AS n_missing, "
        f"CAST(count(*) AS BIGINT) AS n_rows FROM farm_survey"
        for i, (n, t, r, f) in enumerate(SURVEY_COLUMNS)
    ]
    return "WITH per_column AS (\n" + _union(parts) + "\n)\n"


_NUMERIC = [(i, n, f) for i, (n, t, r, f) in enumerate(SURVEY_COLUMNS) if r == "numeric"]
_TEXT = [(i, n) for i, (n, t, r, f) in enumerate(SURVEY_COLUMNS) if r == "categorical"]

TABLE_SHAPE_SQL = f"SELECT CAST(count(*) AS BIGINT) AS n_rows, {len(SURVEY_COLUMNS)} AS n_columns FROM farm_survey"

COLUMN_ROLES_SQL = _missing_counts_cte() + """
SELECT position, column_name, data_type, role,
       role = 'numeric' AND (float_like OR n_missing > 0) AS continuous
FROM per_column
"""

MISSING_VALUES_SQL = _missing_counts_cte() + """
SELECT column_name, n_missing, 100.0 * n_missing / n_rows AS pct_missing
FROM per_column WHERE n_missing > 0
"""

ML_READINESS_SQL = _missing_counts_cte() + """
SELECT CAST(count(*) FILTER (WHERE role = 'numeric') AS INTEGER) AS n_numeric,
       count(*) FILTER (WHERE role = 'numeric') >= 3 AS fit_for_aggregation,
       arg_min(column_name, position) FILTER (WHERE role = 'numeric' AND (float_like OR n_missing > 0))
         AS regression_target,
       arg_min(column_name, position) FILTER (WHERE role = 'categorical') AS classification_target
FROM per_column
"""

CONTINUOUS_RANGES_SQL = _union([
    f"SELECT '{n}' AS column_name, min({_value(n, f)}) AS min, max({_value(n, f)}) AS max "
    f"FROM farm_survey HAVING {str(f).upper()} OR count(*) FILTER (WHERE {_missing(n, f)}) > 0"
    for i, n, f in _NUMERIC
])

NUMERIC_SUMMARY_SQL = _union([
    f"SELECT '{n}' AS column_name, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, "
    f"min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, "
    f"quantile_cont(v, 0.75) AS q3, max(v) AS max FROM (SELECT {_value(n, f)} AS v FROM farm_survey)"
    for i, n, f in _NUMERIC
])

DESCRIBE_TABLE_SQL = _union(
    [f"SELECT '{n}' AS column_name, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, "
     f"min(v) AS min_number, max(v) AS max_number, CAST(NULL AS VARCHAR) AS min_text, "
     f"CAST(NULL AS VARCHAR) AS max_text FROM (SELECT {_value(n, f)} AS v FROM farm_survey)"
     for i, n, f in _NUMERIC]
    + [f"SELECT '{n}', CAST(count({n}) AS BIGINT), NULL, NULL, NULL, NULL, min({n}), max({n}) FROM farm_survey"
       for i, n in _TEXT]
)

CATEGORICAL_CARDINALITY_SQL = _union([
    f"SELECT '{n}' AS column_name, CAST(count(DISTINCT {n}) AS BIGINT) AS n_distinct, "
    f"CAST(count(DISTINCT {n}) + max(CASE WHEN {n} IS NULL THEN 1 ELSE 0 END) AS BIGINT) "
    f"AS n_distinct_with_null FROM farm_survey"
    for i, n in _TEXT[:5]
])

CATEGORY_VALUES_SQL = "WITH pairs AS (\n" + _union([
    f"SELECT DISTINCT {i + 1} AS position, '{n}' AS column_name, {n} AS value FROM farm_survey"
    for i, n in _TEXT[:5]
]) + """
), small AS (SELECT position FROM pairs GROUP BY position HAVING count(*) <= 20)
SELECT column_name, value FROM pairs WHERE position IN (SELECT position FROM small)
ORDER BY position, value ASC NULLS FIRST
"""

PROFILE_REPORT_SQL = f"""
SELECT 'n_rows' AS item, CAST(count(*) AS VARCHAR) AS value FROM farm_survey
UNION ALL SELECT 'n_columns', '{len(SURVEY_COLUMNS)}'
UNION ALL SELECT 'n_numeric', '{sum(1 for c in SURVEY_COLUMNS if c[2] == "numeric")}'
UNION ALL SELECT 'n_categorical', '{sum(1 for c in SURVEY_COLUMNS if c[2] == "categorical")}'
UNION ALL SELECT 'n_other', '{sum(1 for c in SURVEY_COLUMNS if c[2] == "other")}'
UNION ALL SELECT 'numeric_columns', '{", ".join(c[0] for c in SURVEY_COLUMNS if c[2] == "numeric")}'
UNION ALL SELECT 'categorical_columns', '{", ".join(c[0] for c in SURVEY_COLUMNS if c[2] == "categorical")}'
UNION ALL SELECT 'other_columns', '{", ".join(c[0] for c in SURVEY_COLUMNS if c[2] == "other")}'
UNION ALL SELECT 'total_missing', CAST(CAST(
  {" + ".join(f"count(*) FILTER (WHERE {_missing(n, f)})" for n, t, r, f in SURVEY_COLUMNS)}
  AS BIGINT) AS VARCHAR) FROM farm_survey
"""

DROP_EMPTY_ROWS_SQL = "SELECT * FROM farm_survey WHERE NOT (" + " AND ".join(
    _missing(n, f) for n, t, r, f in SURVEY_COLUMNS) + ")"

IMPUTE_UNKNOWN_SQL = "SELECT * REPLACE (" + ", ".join(
    f"coalesce({n}, 'Unknown') AS {n}" for i, n in _TEXT) + ") FROM farm_survey"

IMPUTE_MEAN_SQL = "SELECT * REPLACE (" + ", ".join(
    f"coalesce({_value(n, f)}, (SELECT avg({_value(n, f)}) FROM farm_survey)) AS {n}"
    for i, n, f in _NUMERIC) + ") FROM farm_survey"


PUBLISH_CLEAN_DATASET_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(*) FILTER (WHERE NOT ({" AND ".join(_missing(n, f) for n, t, r, f in SURVEY_COLUMNS)})) AS BIGINT)
         AS rows_after
FROM farm_survey
"""
