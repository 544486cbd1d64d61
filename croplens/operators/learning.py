"""Features, labels, split, models and evaluation for the crop learning tasks.

Scaling statistics and the median are a few scalars from one aggregate each; the
split is a hash of the record key, so it is repeatable on any cluster; the models
are MLlib estimators whose training passes are distributed aggregations.  Metrics
are computed in Spark from a confusion table or one aggregate, never by pulling
predictions to the driver.
"""

from __future__ import annotations

from math import ceil

from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplens.functions.crop import split_bucket
from croplens.operators.quantiles import lower_median

# Model inputs, in the order the models see them.
FEATURES = ("sown", "harvested", "standing", "price")
SCALED_SUFFIX = "_scaled"


def scaled_names(columns=FEATURES) -> list[str]:
    return [f"{c}{SCALED_SUFFIX}" for c in columns]


def assemble_features(df: DataFrame, columns=FEATURES, output: str = "features") -> DataFrame:
    """Adds the feature list ``[sown, harvested, standing, price]`` as array<double>."""
    return df.withColumn(output, F.array(*[F.col(c).cast("double") for c in columns]))


def scaling_stats(df: DataFrame, columns=FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and sample stddev of each column, from one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def standardize(df: DataFrame, columns=FEATURES, fit_on: DataFrame | None = None) -> DataFrame:
    """Adds ``<column>_scaled = (x - mean) / sample stddev`` for each column.

    The statistics come from ``fit_on`` (default: ``df`` itself).  A constant
    column (stddev 0, or a single row) scales to 0.
    """
    stats = scaling_stats(fit_on if fit_on is not None else df, columns)
    scaled = {}
    for c in columns:
        mean, std = stats[c]
        if mean is None:
            scaled[f"{c}{SCALED_SUFFIX}"] = F.lit(None).cast("double")
        elif not std:
            scaled[f"{c}{SCALED_SUFFIX}"] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            scaled[f"{c}{SCALED_SUFFIX}"] = (F.col(c) - F.lit(mean)) / F.lit(std)
    return df.withColumns(scaled)


def median_threshold(df: DataFrame, column: str = "production", relative_error: float = 0.0) -> float:
    """Median of ``column`` as an observed value.

    With ``relative_error`` 0 it is exact: the smallest value with at least half of
    the rows at or below it (see ``quantiles.lower_median``).  Otherwise it is the
    ``percentile_approx`` sketch value within that rank error.
    """
    if relative_error <= 0:
        value = lower_median(df, column)
    else:
        accuracy = max(1, int(round(1.0 / relative_error)))
        value = df.agg(F.percentile_approx(column, 0.5, accuracy)).first()[0]
    if value is None:
        raise ValueError(f"no values of {column} to take a median of")
    return float(value)


def median_label(df: DataFrame, column: str, threshold: float, output: str = "label") -> DataFrame:
    """``label`` 1.0 strictly above the threshold, else 0.0."""
    return df.withColumn(output, F.when(F.col(column) > F.lit(threshold), 1.0).otherwise(0.0))


def regression_label(df: DataFrame, column: str = "production", output: str = "label") -> DataFrame:
    """The unscaled target as ``label``."""
    return df.withColumn(output, F.col(column).cast("double"))


def train_test_split(df: DataFrame, key: str = "record_id", train_percent: int = 80,
                     seed: int = 123) -> DataFrame:
    """Adds ``bucket`` (0-99, from the key's MD5) and ``is_train`` (bucket below
    ``train_percent``).  Copies of a record share a side; the split does not
    depend on partitioning, row order or cluster size."""
    return df.withColumn("bucket", split_bucket(key, seed)).withColumn(
        "is_train", F.col("bucket") < F.lit(train_percent))


#: Least number of partitions of the network's training rows, and most rows of one on
#: average.  Gradient sums are added partition by partition, so these numbers are part of
#: the model's definition.  Many rows make many partitions, which keep all cores of a
#: cluster busy in each pass.
TRAINING_PARTITIONS = 16
PARTITION_ROWS = 250_000


def training_layout(df: DataFrame, key: str = "record_id", partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """Training rows hashed by ``key`` over a given number of partitions and sorted in each.

    L-BFGS can stop early or late on tiny rounding differences; with this layout the
    fitted model depends on neither how the rows arrived nor the cluster.  Without the
    key column all columns take its place.  The shuffle is paid once, before the passes
    that reuse the persisted rows."""
    keys = [key] if key in df.columns else df.columns
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


def _vectors(df: DataFrame, inputs) -> DataFrame:
    return VectorAssembler(inputCols=list(inputs), outputCol="features").transform(df)


def mlp_classifier(train: DataFrame, test: DataFrame, inputs=None, layers=(4, 8, 6, 2),
                   block_size: int = 128, seed: int = 123, max_iter: int = 100, tol: float = 1e-4,
                   partitions: int | None = None):
    """Fits a feed-forward network (L-BFGS) on ``train`` and scores ``test``.

    Returns ``(model, scored)``; ``scored`` is ``test`` plus ``prediction``.  Each pass runs
    as ``partitions`` tasks, by default as many as the number of rows asks for.  The
    training vectors are persisted for the iterations and released afterwards."""
    inputs = list(inputs or scaled_names())
    partitions = partitions or max(TRAINING_PARTITIONS, ceil(train.count() / PARTITION_ROWS))
    fit_rows = _vectors(training_layout(train, partitions=partitions), inputs).select("features", "label")
    fit_rows = fit_rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        estimator = MultilayerPerceptronClassifier(
            layers=list(layers), blockSize=block_size, seed=seed, maxIter=max_iter, tol=tol,
            solver="l-bfgs", featuresCol="features", labelCol="label")
        model = estimator.fit(fit_rows)
    finally:
        fit_rows.unpersist()
    scored = model.transform(_vectors(test, inputs)).drop("features", "rawPrediction", "probability")
    return model, scored


def tree_regressor(train: DataFrame, test: DataFrame, inputs=None, max_depth: int = 10,
                   min_instances_per_node: int = 5, max_bins: int = 32, seed: int = 123):
    """Fits a regression tree on ``train`` and scores ``test``; ``(model, scored)``."""
    inputs = list(inputs or scaled_names())
    fit_rows = _vectors(train, inputs).select("features", "label")
    fit_rows = fit_rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        estimator = DecisionTreeRegressor(
            maxDepth=max_depth, minInstancesPerNode=min_instances_per_node, maxBins=max_bins,
            seed=seed, featuresCol="features", labelCol="label")
        model = estimator.fit(fit_rows)
    finally:
        fit_rows.unpersist()
    scored = model.transform(_vectors(test, inputs)).drop("features")
    return model, scored


def _metric_rows(frame: DataFrame, names) -> DataFrame:
    structs = [F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names]
    return frame.select(F.inline(F.array(*structs)))


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy, class-weighted F1 and weighted recall, as (metric, value) rows.

    Per class of the true labels: precision = tp / predicted (0 when never
    predicted), recall = tp / support, F1 = 2pr / (p + r) (0 when p + r = 0); the
    weights are the class shares.  Weighted recall always equals accuracy."""
    confusion = scored.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).count()
    by_label = confusion.groupBy("l").agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col("l") == F.col("p"), F.col("count")).otherwise(0)).alias("tp"))
    by_prediction = confusion.groupBy(F.col("p").alias("l")).agg(F.sum("count").alias("predicted"))
    per_class = by_label.join(by_prediction, "l", "left").select(
        "support", "tp",
        F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0).alias("precision"),
        (F.col("tp") / F.col("support")).alias("recall"))
    per_class = per_class.withColumn(
        "f1", F.when(F.col("precision") + F.col("recall") > 0,
                     2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
        .otherwise(0.0))
    totals = per_class.agg(
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("f1"),
        (F.sum(F.col("support") * F.col("recall")) / F.sum("support")).alias("weighted_recall"))
    return _metric_rows(totals, ("accuracy", "f1", "weighted_recall"))


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """RMSE, MAE and R² (against the scored rows' own label mean), from one aggregate."""
    err = F.col(prediction) - F.col(label)
    stats = scored.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("sst"))
    stats = stats.withColumn("r2", F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")))
    return _metric_rows(stats, ("rmse", "mae", "r2"))


def feature_importances(spark, model, names=FEATURES) -> DataFrame:
    """The tree's importance of each named feature, in input order (one row per
    feature, read from the fitted model)."""
    values = model.featureImportances.toArray().tolist()
    rows = [(str(n), float(v)) for n, v in zip(names, values)]
    return spark.createDataFrame(rows, "feature string, importance double")


# ------------------------------------------------------------------ DuckDB SQL
# The deterministic learning steps stated in DuckDB SQL over ``crop_records``.

_LEARNING_ROWS_SQL = """
WITH measured AS (
  SELECT * REPLACE (
    CASE WHEN isnan(sown) THEN NULL ELSE sown END AS sown,
    CASE WHEN isnan(harvested) THEN NULL ELSE harvested END AS harvested,
    CASE WHEN isnan(production) THEN NULL ELSE production END AS production,
    CASE WHEN isnan(standing) THEN NULL ELSE standing END AS standing,
    CASE WHEN isnan(price) THEN NULL ELSE price END AS price)
  FROM crop_records
),
ml AS (
  SELECT record_id, sown, harvested, production, standing, price FROM measured
  WHERE sown IS NOT NULL AND harvested IS NOT NULL AND production IS NOT NULL AND price IS NOT NULL
    AND production >= 0 AND price >= 0 AND standing IS NOT NULL
    AND sown > 0 AND harvested > 0 AND production > 0 AND standing > 0
)
"""

_SCALED_SQL = _LEARNING_ROWS_SQL + """
, scaled AS (
  SELECT *,
    CASE WHEN coalesce(stddev_samp(sown) OVER (), 0) = 0 THEN 0.0
         ELSE (sown - avg(sown) OVER ()) / stddev_samp(sown) OVER () END AS sown_scaled,
    CASE WHEN coalesce(stddev_samp(harvested) OVER (), 0) = 0 THEN 0.0
         ELSE (harvested - avg(harvested) OVER ()) / stddev_samp(harvested) OVER () END AS harvested_scaled,
    CASE WHEN coalesce(stddev_samp(standing) OVER (), 0) = 0 THEN 0.0
         ELSE (standing - avg(standing) OVER ()) / stddev_samp(standing) OVER () END AS standing_scaled,
    CASE WHEN coalesce(stddev_samp(price) OVER (), 0) = 0 THEN 0.0
         ELSE (price - avg(price) OVER ()) / stddev_samp(price) OVER () END AS price_scaled
  FROM ml
)
"""

ASSEMBLE_FEATURES_SQL = _LEARNING_ROWS_SQL + """
SELECT record_id, [sown, harvested, standing, price] AS features FROM ml
"""

STANDARDIZE_SQL = _SCALED_SQL + """
SELECT record_id, sown_scaled, harvested_scaled, standing_scaled, price_scaled FROM scaled
"""

REGRESSION_LABEL_SQL = _SCALED_SQL + """
SELECT record_id, sown_scaled, harvested_scaled, standing_scaled, price_scaled, production AS label
FROM scaled
"""

MEDIAN_THRESHOLD_SQL = _LEARNING_ROWS_SQL + """
SELECT quantile_disc(production, 0.5) AS median FROM ml
"""

MEDIAN_LABEL_SQL = _LEARNING_ROWS_SQL + """
SELECT record_id, production,
       CASE WHEN production > (SELECT quantile_disc(production, 0.5) FROM ml) THEN 1.0 ELSE 0.0 END AS label
FROM ml
"""

TRAIN_TEST_SPLIT_SQL = _LEARNING_ROWS_SQL + """
, b AS (
  SELECT record_id, CAST(('0x' || substr(md5('123:' || record_id), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket
  FROM ml
)
SELECT record_id, bucket, bucket < 80 AS is_train FROM b
"""
