"""Checklists and answers kept in buckets, so that joining them moves no rows.

Both tables are written into the same number of buckets by checklist id, and
sorted within them.  Spark then joins bucket by bucket: every checklist ranking
and KPI that needs both reads its answers where they lie.  A checklist has a
bounded number of answers, so buckets are as even as its ids' hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardlens.sources import schemas
from hazardlens.sources.tables import check_schema, load_table

BUCKET_KEYS = {"bbs_checklists": "id", "bbs_checklist_answers": "checklist_id"}


def save_in_buckets(spark: SparkSession, root: str, prefix: str, buckets: int = 256) -> None:
    """Write both tables of ``root`` as catalog tables ``<prefix>_<name>``, which must not exist yet.

    Choose ``buckets`` so that one holds a few hundred MB of answers.
    """
    for name, key in BUCKET_KEYS.items():
        # Rows of a bucket come together first, so that each is one file.
        (load_table(spark, root, name).repartition(buckets, key)
         .write.bucketBy(buckets, key).sortBy(key).format("parquet").saveAsTable(f"{prefix}_{name}"))


def bucketed_tables(spark: SparkSession, prefix: str) -> tuple[DataFrame, DataFrame]:
    """(checklists, answers) as saved under ``prefix``, for the checklist reports' operators."""
    found = []
    for name in BUCKET_KEYS:
        table = spark.table(f"{prefix}_{name}")
        check_schema(table.schema, schemas.ALL[name], name)
        found.append(table)
    return found[0], found[1]
