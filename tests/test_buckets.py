"""Bucketed checklist tables: same reports, and no shuffle of the answers."""

from __future__ import annotations

import uuid

from hazardlens.operators import checklists as bbs
from hazardlens.plans import reports
from hazardlens.sources.bucketed import bucketed_tables, save_in_buckets
from hazardlens.sources.tables import load_table
from tests.conftest import data_dir, rows_of


def test_bucketed_answers_are_joined_in_place(spark):
    root, prefix = data_dir("sf0.01"), f"test_{uuid.uuid4().hex[:12]}"
    save_in_buckets(spark, root, prefix, buckets=4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        chk, ans = bucketed_tables(spark, prefix)
        scoped = bbs.scope_checklists(chk, reports.DASHBOARD_PERIOD, as_of=reports.DASHBOARD_AS_OF)
        facts = bbs.answer_facts(ans, scoped)
        plan = facts._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        emp, items = (load_table(spark, root, name) for name in ("employees", "bbs_observation_items"))
        assert rows_of(facts) == rows_of(reports.answer_facts(spark, root))
        assert rows_of(bbs.bbs_kpis(scoped, ans)) == rows_of(reports.bbs_kpis(spark, root))
        assert rows_of(bbs.top_unsafe_employees(facts, emp)) == rows_of(reports.top_unsafe_employees(spark, root))
        assert rows_of(bbs.top_unsafe_items(facts, items)) == rows_of(reports.top_unsafe_items(spark, root))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
