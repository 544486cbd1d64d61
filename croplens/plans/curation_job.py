"""Turns delivered crop records into a table that reports can trust.

Each record is kept once, whatever the number of its deliveries, and names get one
spelling.  Records that can't be used go to a quarantine table with the reason, so that
they can be mended at their source.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from croplens.functions.missing import present_value
from croplens.operators.names import unify_names
from croplens.operators.yields import is_implausible, measured_yields, typical_yields
from croplens.session import join_path, work_folder
from croplens.sources.sinks import stage_table, write_report_csv

log = logging.getLogger(__name__)


class Curated(NamedTuple):
    """The written tables; both have the columns of the records and ``problem``."""

    accepted: DataFrame
    quarantine: DataFrame


def _problem() -> Column:
    """The first reason that applies; NULL for a usable record."""
    missing = F.greatest(*[F.col(c).isNull() for c in ("sown", "harvested", "production", "price")])
    return (F.when(missing, "incomplete").when((F.col("production") < 0) | (F.col("price") < 0), "negative")
            .when(is_implausible(), "outlier"))


def curate_records(records: DataFrame, output_root: str) -> Curated:
    """Writes the tables ``accepted`` and ``quarantine`` and the report ``problems``
    (records per problem) under ``output_root``, replacing those of an earlier run.

    NaN is stored as NULL.  Records are incomplete without sown, harvested, production or
    price, negative if production or price is, and outliers if their yield is implausible."""
    with work_folder(records.sparkSession, "crop-curation") as work:
        present = records.dropDuplicates(["record_id"]).select(
            *[present_value(f.name, f.dataType).alias(f.name) for f in records.schema])
        once = stage_table(unify_names(present, "department", "crop"), join_path(work, "records"))
        typical = stage_table(typical_yields(measured_yields(once)), join_path(work, "yields"))
        judged = once.join(typical, "crop", "left").withColumn("problem", _problem()).select(*records.columns, "problem")
        tables = Curated(stage_table(judged.where("problem IS NULL"), join_path(output_root, "accepted")),
                         stage_table(judged.where("problem IS NOT NULL"), join_path(output_root, "quarantine")))
    problems = tables.quarantine.groupBy("problem").agg(F.count("*").alias("n_records")).orderBy("problem")
    write_report_csv(problems, join_path(output_root, "problems"))
    log.info("records per problem: %s", {r.problem: r.n_records for r in problems.collect()})
    return tables
