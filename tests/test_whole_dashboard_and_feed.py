"""The checklist dashboard against figures counted by hand, and a whole administration feed on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json

from hazardlens.operators.dashboards import bbs_dashboard
from hazardlens.plans import edits
from hazardlens.sources import schemas
from hazardlens.sources.publish import read_published

T = dt.datetime
TABLES = {
    "users": [(1, "kim"), (2, "lee")],
    "departments": [(1, "Paint")],
    "employees": [(1, "Ana", 1), (2, "Bo", 1)],
    "bbs_observation_items": [(1, "Gloves", True), (2, "Helmet", True)],
    # The last checklist is from the week before.
    "bbs_checklists": [(1, "kim", 1, 1, T(2024, 3, 4, 9)), (2, "kim", 1, 1, T(2024, 3, 5, 9)), (3, "lee", 1, 2, T(2024, 3, 5, 9)),
                       (4, "kim", 1, 1, T(2024, 2, 28, 9))],
    "bbs_checklist_answers": [(1, 1, "unsafe", 1), (1, 2, "safe", 2), (2, 1, "unsafe", 3), (3, 1, "safe", 4), (3, 2, "safe", 5),
                              (4, 2, "unsafe", 6)],
}


def _dashboard(spark, without=()):
    names = ("bbs_checklists", "bbs_checklist_answers", "bbs_observation_items", "employees", "departments")
    tables = [spark.createDataFrame([] if name in without else TABLES[name], schemas.ALL[name]) for name in names]
    return json.loads(bbs_dashboard(*tables, week_start=dt.date(2024, 3, 4), daily_target=1).toJSON().first())


def test_dashboard_of_one_week(spark):
    found = _dashboard(spark)
    assert (found["start_date"], found["end_date"]) == ("2024-03-04", "2024-03-09")
    assert found["kpis"] == {"total_reports": 3, "safe": 3, "unsafe": 2, "safe_pct": 60.0, "unsafe_pct": 40.0}
    assert [(r["label"], r["count"]) for r in found["top_unsafe_items"]] == [("Gloves", 2)]
    assert [(r["name"], r["count"]) for r in found["top_unsafe_employees"]] == [("Ana", 2)]
    assert [(r["name"], r["safe_rate"]) for r in found["top_safe_rate_employees"]] == [("Bo", 100.0), ("Ana", 33.3)]
    assert [(r["department"], r["count"]) for r in found["top_unsafe_departments"]] == [("Paint", 2)]
    (violation,) = found["violations"]
    assert (violation["employee_name"], violation["label"], violation["count"]) == ("Ana", "Gloves", 2)
    assert [o["date"][:10] for o in violation["occurrences"]] == ["2024-03-04", "2024-03-05"]
    assert [(r["observer"], r["date"], r["count"]) for r in found["daily_submissions"]] == [
        ("kim", "2024-03-04", 1), ("kim", "2024-03-05", 1), ("lee", "2024-03-05", 1)]
    assert [(r["observer"], r["days"], r["percent"]) for r in found["observer_compliance"]] == [("kim", 2, 33), ("lee", 1, 17)]
    assert found["overall_compliance"] == {"observers": 2, "overall": 25, "met": False}


def test_dashboard_without_checklists(spark):
    found = _dashboard(spark, without=("bbs_checklists", "bbs_checklist_answers"))
    assert (found["kpis"]["total_reports"], found["kpis"]["safe"], found["kpis"]["unsafe"]) == (0, 0, 0)
    assert found["violations"] == found["daily_submissions"] == found["observer_compliance"] == []


def test_administration_feed_changes_all_tables_together(spark, scratch):
    feed = [("user", "add", None, None, None, None, "dan", None),
            ("user", "add", None, None, None, None, "kim", None),  # taken
            ("department", "add", None, None, None, None, "Mill", None),
            ("item", "toggle", None, None, None, 2, None, None),
            ("employee", "delete", None, None, 2, None, None, None),
            ("observer", "rename", None, None, None, None, "kim", "kit"),
            ("observer", "delete", None, None, None, None, "lee", None),
            # Nobody is called kim any more, so this deletes nothing.
            ("observer", "delete", None, None, None, None, "kim", None)]
    changes = [(seq, T(2024, 3, 10), "admin", *change) for seq, change in enumerate(feed, 1)]
    for name, rows in {**TABLES, "admin_changes": changes}.items():
        spark.createDataFrame(rows, schemas.ALL[name]).coalesce(1).write.parquet(f"{scratch}/in/{name}.parquet")
    counts = {r.table_name: r.row_count for r in edits.admin_change_batch(spark, f"{scratch}/in", f"{scratch}/out").collect()}

    def rows(name, *columns):
        return sorted(tuple(r) for r in read_published(spark, f"{scratch}/out", name).select(*columns).collect())

    assert rows("users", "username") == [("dan",), ("kim",), ("lee",)]
    assert rows("roster_refusals", "change_seq", "reason") == [(2, "name_taken")]
    assert rows("departments", "name") == [("Mill",), ("Paint",)]
    assert rows("bbs_observation_items", "id", "is_active") == [(1, True), (2, False)]
    assert rows("employees", "id") == [(1,)]
    assert rows("bbs_checklists", "id", "observer") == [(1, "kit"), (2, "kit"), (4, "kit")]
    assert rows("bbs_checklist_answers", "answer_seq") == [(1,), (2,), (3,), (6,)]
    assert counts["bbs_checklists"] == 3 and counts["bbs_checklist_answers"] == 4 and counts["users"] == 3
