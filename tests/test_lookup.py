"""Looking up a few reports by id in a large table that is sorted by time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hazardlens.operators.observations import reports_named
from hazardlens.plans.edits import cluster_tables, lookup_options
from hazardlens.sources import schemas
from hazardlens.sources.tables import load_table
from tests.conftest import data_dir, rows_of


def _rows_read(df) -> int:
    """How many rows the Parquet scan of ``df`` hands on, before the filter on single rows."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_lookup_reads_only_row_groups_that_may_hold_the_ids(spark, scratch):
    # Ids that have nothing to do with the order of the rows, so that every file spans nearly all ids.
    table = spark.range(0, 40000, 1, 20).select(F.pmod(F.col("id") * 7919, F.lit(40009)).alias("id"), F.col("id").alias("place"))
    wanted = [r.id for r in table.where("place in (5, 39000)").collect()]
    for name, options in (("plain", {"parquet.enable.dictionary#id": "false"}), ("lookup", lookup_options("id"))):
        table.write.options(**options).parquet(f"{scratch}/{name}")
        found = reports_named(spark.read.parquet(f"{scratch}/{name}"), *wanted)
        assert sorted(r.place for r in found.collect()) == [5, 39000]
    assert _rows_read(reports_named(spark.read.parquet(f"{scratch}/plain"), *wanted)) > 30000
    assert _rows_read(reports_named(spark.read.parquet(f"{scratch}/lookup"), *wanted)) < 10000


def test_clustered_tables_keep_their_rows(spark, scratch):
    root = data_dir("odd")
    counts = {r.table_name: r.row_count for r in cluster_tables(spark, root, f"{scratch}/out").collect()}
    assert set(counts) == set(schemas.STORED)
    for name in ("observations", "bbs_checklists", "comments"):
        assert rows_of(load_table(spark, f"{scratch}/out", name)) == rows_of(load_table(spark, root, name))


def test_lookup_of_no_and_unknown_ids(spark):
    reports = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (None, None)], "id long, at timestamp")
    assert reports_named(reports).count() == 0
    assert reports_named(reports, 2).count() == 0
    assert [r.id for r in reports_named(reports, 1, 1).collect()] == [1]
