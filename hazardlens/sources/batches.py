"""Rows that streams write batch by batch, each batch read once.

Every attempt at a micro-batch has a folder of its own under
``<store>/<table>``; a marker under ``<store>/_commits`` names the attempt that
counts.  Rows of attempts cut short have no marker and aren't read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

BATCH = "_batch"
ATTEMPT = "_attempt"
# Rows without a key that a stream adds to a stored table lie under this prefix and the table's name.
STREAMED = "streamed_"


def read_store(spark: SparkSession, store: str, table: str, schema=None) -> DataFrame:
    """All committed rows written to ``table`` by a streaming job (with their batch number)."""
    try:
        rows = spark.read.option("recursiveFileLookup", "true").parquet(f"{store}/{table}")
        commits = spark.read.option("recursiveFileLookup", "true").parquet(f"{store}/_commits")
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema.add(BATCH, "long"))
    return rows.join(commits, [BATCH, ATTEMPT], "left_semi").drop(ATTEMPT)
