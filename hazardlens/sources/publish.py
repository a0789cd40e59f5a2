"""Writing new table versions and switching readers to them.

Parquet folders cannot be updated in place, so every edit writes the next
version of each table it changes to a new folder, and only then writes a small
manifest naming those folders.  Readers follow the newest manifest, so a
cascade (reports and their comments, checklists and their answers) becomes
visible all at once or not at all.  Inputs are never overwritten.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def new_version() -> str:
    """A name for a new version; names sort by creation time, so the newest manifest names the current tables."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, base: str, tables: dict) -> dict[str, str]:
    """Write each table to ``base/<name>/<version>`` and then the manifest; return the paths.

    A value may also be a function of the tables written before it (as read
    back from their new folders), so a derived table such as a list of
    released files is computed from the written data instead of recomputing
    its inputs.
    """
    version = new_version()
    paths: dict[str, str] = {}
    written: dict[str, DataFrame] = {}
    for name, table in tables.items():
        df = table(written) if callable(table) else table
        path = f"{base}/{name}/{version}"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
        written[name] = spark.read.parquet(path)
    write_manifest(spark, base, version, paths)
    return paths


def write_manifest(spark: SparkSession, base: str, version: str, tables: dict) -> None:
    """Make ``tables`` (name to folder, or to folders by part) the current ones under ``base``."""
    manifest = json.dumps({"version": version, "tables": tables}, sort_keys=True)
    (spark.createDataFrame([(manifest,)], "value string").coalesce(1)
     .write.mode("errorifexists").text(f"{base}/_manifests/{version}"))


def published_tables(spark: SparkSession, base: str) -> dict[str, str]:
    """Table name -> folder of the newest complete version published under ``base``.

    Only manifests are read (one small text file per version); a version whose
    manifest was never written is invisible.
    """
    manifests = spark.read.text(f"{base}/_manifests/*")
    newest = manifests.select(F.get_json_object("value", "$.version").alias("v"), "value") \
        .orderBy(F.desc("v")).limit(1).collect()
    if not newest:
        return {}
    return dict(json.loads(newest[0]["value"])["tables"])


def read_published(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The current version of table ``name`` published under ``base``."""
    return spark.read.parquet(published_tables(spark, base)[name])


def read_feeds(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` as published by every feed under ``base``, each feed's newest version once.

    A feed that runs again publishes a new version in place of its old one, so
    rows without a key can be appended without being stored twice.
    """
    manifests = spark.read.text(f"{base}/*/_manifests/*").select(
        F.get_json_object("value", "$.version").alias("v"),
        F.get_json_object("value", f"$.tables.{name}").alias("path"))
    feed = F.regexp_extract("path", rf"([^/]+)/{name}/[^/]+\z", 1)
    newest = (manifests.where("path IS NOT NULL").groupBy(feed.alias("feed"))
              .agg(F.max_by("path", "v").alias("path")).collect())  # one short row per feed
    return spark.read.parquet(*([r.path for r in newest] or [f"{base}/{name}"]))


def unseen(df: DataFrame, stored_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose keys are not among ``stored_keys``.

    The stored keys are first cut down to those present in ``df`` with a semi
    join, which scans the (large) store without shuffling it when ``df`` is
    small; the anti join then only sees the few keys that repeat.
    """
    repeated = stored_keys.join(df.select(*keys), keys, "left_semi")
    return df.join(repeated, keys, "left_anti")


def append_once(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows of ``df`` whose keys are not yet stored at ``path``.

    Re-running after a stop appends nothing twice: rows already committed by
    the earlier run are found by their keys.  Spark's commit protocol makes
    each append all-or-nothing.
    """
    spark = df.sparkSession
    try:
        new = unseen(df, spark.read.parquet(path).select(*keys), keys)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        new = df
    new.write.mode("append").parquet(path)
