"""Approximate distinct counts for long histories.

HyperLogLog++ sketches (``approx_count_distinct``) merge map-side, so the
shuffle carries one small sketch per task and group instead of every distinct
value; a relative standard deviation of 1% keeps estimates well within 5%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.periods import monday_col

RSD = 0.01


def approx_weekly_reporters(obs: DataFrame, rsd: float = RSD) -> DataFrame:
    """Per reporting week (Monday start): exact reports and estimated distinct authors."""
    return (obs.groupBy(monday_col("timestamp").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.approx_count_distinct("generated_by", rsd).cast("double").alias("authors_estimate")))


def approx_monthly_observers(chk: DataFrame, rsd: float = RSD) -> DataFrame:
    """Per calendar month: exact checklists and estimated distinct observers."""
    return (chk.groupBy(F.trunc(F.to_date("date_of_observation"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("checklists"),
                 F.approx_count_distinct("observer", rsd).cast("double").alias("observers_estimate")))
