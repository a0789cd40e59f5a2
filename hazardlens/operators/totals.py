"""Daily totals of hazard reports, from which dashboards count without reading the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BREAKDOWNS = ("category", "location", "generated_by", "observation_type")
COUNTS = ("total", "open", "closed", "ontime")
DAILY_TOTALS = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("breakdown", T.StringType()), T.StructField("value", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in COUNTS])


def daily_totals(obs: DataFrame) -> DataFrame:
    """Per date, breakdown and value: reports, open and closed ones, and those closed on time.

    A report is on time if it is closed and its own date isn't after its due
    date.  NULL and '' are separate values.
    """
    date, closed = F.to_date("timestamp"), F.col("status") == "Closed"
    values = F.array(*[F.struct(F.lit(b).alias("breakdown"), F.col(b).alias("value")) for b in BREAKDOWNS])
    rows = obs.select(date.alias("date"), (F.col("status") == "Open").alias("open"), closed.alias("closed"),
                      (closed & (date <= F.col("due_date"))).alias("ontime"), F.explode(values).alias("v"))
    return rows.groupBy("date", "v.breakdown", "v.value").agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(c).alias(c) for c in COUNTS[1:]])


def totals_between(totals: DataFrame, breakdown: str, start=None, end=None) -> DataFrame:
    """Counts per value of ``breakdown`` over all dates, or from ``start`` to ``end`` inclusive."""
    wanted = F.col("breakdown") == breakdown
    if start is not None:
        wanted = wanted & (F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        wanted = wanted & (F.col("date") <= F.lit(end).cast("date"))
    return totals.where(wanted).groupBy("value").agg(*[F.sum(c).alias(c) for c in COUNTS])
