"""How late crop records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Months after which a record counts as late.
LATE_MONTHS = 6


def late_record_report(records: DataFrame) -> DataFrame:
    """Per month of arrival (UTC): records, those without a usable period, late ones, and
    the mean and largest delay of the late ones in months.

    Deliveries of the same record_id are copies and count once.  A period is usable if it
    is six digits that end in 01 to 12."""
    day = F.col("loaded_at")
    if dict(records.dtypes)["loaded_at"] == "timestamp":
        # Whatever the session's time zone is.
        day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    month = F.col("period") % 100
    usable = F.col("period").between(100_000, 999_999) & month.between(1, 12)
    delay = F.year(day) * 12 + F.month(day) - F.when(usable, F.floor(F.col("period") / 100) * 12 + month)
    late = F.when(F.col("delay") >= LATE_MONTHS, F.col("delay"))
    return (records.select("record_id", "loaded_at", "period").dropDuplicates(["record_id"])
            .select((F.year(day) * 100 + F.month(day)).cast("int").alias("arrival_month"), delay.cast("int").alias("delay"))
            .groupBy("arrival_month").agg(
                F.count("*").alias("n_records"), F.count_if(F.col("delay").isNull()).alias("n_unknown"),
                F.count(late).alias("n_late"), F.avg(late).alias("avg_months_late"), F.max(late).alias("max_months_late"))
            .orderBy("arrival_month"))
