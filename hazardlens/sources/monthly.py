"""Stored tables split by month, of which an edit rewrites only the months it touches.

Every month of a table is a folder of its own.  An edit writes new folders for
the months whose rows change, and then a manifest that names these and, for all
other months, the folders written earlier.  Readers follow the newest manifest
(see ``publish``), so tables changed together switch together.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from hazardlens.sources.publish import new_version, published_tables, write_manifest

UNDATED = "undated"


def month_of(time: str) -> Column:
    """The month a row is kept in, by its column ``time``."""
    return F.coalesce(F.date_format(time, "'m'yyyy-MM"), F.lit(UNDATED))


def months_in(rows: DataFrame, time: str) -> list[str]:
    """The months that hold ``rows``: one short value per month reaches the driver."""
    return [r[0] for r in rows.select(month_of(time)).distinct().collect()]


def months_published(spark: SparkSession, base: str) -> dict[str, dict[str, str]]:
    """Folder of every month of every table under ``base``; empty before the first version."""
    try:
        return published_tables(spark, base)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def read_months(spark: SparkSession, base: str, name: str, schema: StructType,
                months: Iterable[str] | None = None) -> DataFrame:
    """Table ``name``, or only its rows in ``months``."""
    folders = months_published(spark, base).get(name, {})
    found = [folders[m] for m in (folders if months is None else months) if m in folders]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def publish_months(spark: SparkSession, base: str, tables: dict[str, tuple]) -> None:
    """Replace months of tables and publish them together.

    ``tables`` maps a name to (rows, time column, months): ``rows`` are all rows
    that ``months`` hold from now on, or the whole table if ``months`` is None.
    They may also be a function of the rows written so far, by table.  Rows that
    stay in their month may follow as a fourth part: they are written as they
    are read, month by month, and not shuffled again.
    """
    version, current = new_version(), months_published(spark, base)
    written: dict[str, DataFrame] = {}
    for name, (rows, time, months, *staying) in tables.items():
        rows = rows(written) if callable(rows) else rows
        path = f"{base}/{name}/{version}"
        # Large months are spread over several tasks and files.
        placed = rows.withColumn("in_month", month_of(time)).hint("rebalance", "in_month")
        for part in staying:
            placed = placed.unionByName(part.withColumn("in_month", month_of(time)))
        placed.write.partitionBy("in_month").parquet(path)
        kept = {} if months is None else {m: p for m, p in current.get(name, {}).items() if m not in set(months)}
        new = spark.read.schema(placed.schema).parquet(path)
        current[name] = kept | {m: f"{path}/in_month={m}" for m, in new.select("in_month").distinct().collect()}
        written[name] = new.drop("in_month")
    write_manifest(spark, base, version, current)
