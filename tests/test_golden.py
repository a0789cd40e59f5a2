"""Hand-checked results on a small fixture covering the odd cases of each rule."""

from __future__ import annotations

import datetime as dt

import pytest

from hazardlens.operators import checklists as bbs
from hazardlens.operators import compliance as comp
from hazardlens.operators import observations as sor
from hazardlens.sources import schemas

T = dt.datetime
D = dt.date


def _obs_row(i, ts, cat, typ, loc, status, due, by):
    return (i, ts, cat, typ, f"desc {i}", None, "", loc, None, due, status, by, None, None, None, None)


@pytest.fixture(scope="module")
def tables(spark):
    obs = spark.createDataFrame([
        _obs_row(1, T(2024, 1, 8, 8), "physical", "Unsafe Act", "Warehouse", "Closed", D(2024, 1, 8), "ana"),
        _obs_row(2, T(2024, 1, 8, 12), "physical", "Unsafe Condition", "Warehouse", "Closed", D(2024, 1, 7), "ana"),
        _obs_row(3, T(2024, 1, 8, 23, 59, 59), "chemical", "Unsafe Act", "Office", "Open", D(2024, 1, 20), "ana"),
        _obs_row(4, T(2024, 1, 9, 9), "chemical", "Unsafe Act", "", "Closed", None, "ben"),
        _obs_row(5, T(2024, 1, 9, 9), "electrical", "Unsafe Condition", "Office", "In Progress", D(2024, 1, 20), "ben"),
        _obs_row(6, T(2024, 1, 14, 10), "physical", "Unsafe Act", None, "Open", D(2024, 1, 20), "ben"),
        _obs_row(7, T(2024, 1, 10, 10), "physical", "Unsafe Act", "Warehouse", "Open", None, "ghost"),
    ], schemas.OBSERVATIONS)
    users = spark.createDataFrame([(1, "ana"), (2, "ben"), (3, "cy")], schemas.USERS)
    dept = spark.createDataFrame([(1, "Assembly"), (2, "Paint")], schemas.DEPARTMENTS)
    emp = spark.createDataFrame([(1, "Sam", 1), (2, "Sam", 2), (3, "Lee", 9)], schemas.EMPLOYEES)
    items = spark.createDataFrame([(1, "Gloves", True), (2, "Posture", True), (3, "Tools", False)],
                                  schemas.ITEMS)
    chk = spark.createDataFrame([
        (1, "ana", 1, 1, T(2024, 1, 8, 9)), (2, "ana", 2, 2, T(2024, 1, 9, 9)),
        (3, "ben", 9, 3, T(2024, 1, 10, 9)), (4, "ana", 1, 1, T(2024, 1, 13, 15))],
        schemas.CHECKLISTS)
    ans = spark.createDataFrame([
        (1, 1, "unsafe", 1), (1, 2, "safe", 2), (2, 1, "unsafe", 3), (2, 3, "unsafe", 4),
        (3, 1, "safe", 5), (3, 2, "unsafe", 6), (4, 1, "unsafe", 7), (4, 1, "safe", 8)],
        schemas.ANSWERS)
    return dict(obs=obs, users=users, dept=dept, emp=emp, items=items, chk=chk, ans=ans)


def test_observation_kpis(tables):
    s = sor.observation_summary(tables["obs"]).first()
    assert (s.total, s.open, s.closed, s.unsafe_acts, s.unsafe_conditions) == (7, 3, 3, 5, 2)
    assert s.closure_rate == 42.86
    k = sor.observation_kpis(tables["obs"]).first()
    assert (k.ontime, k.total_closure_rate, k.ontime_closure_rate) == (1, 42.86, 33.33)


def test_status_share(tables):
    got = {r.status: (r["count"], r.share) for r in sor.status_share(tables["obs"]).collect()}
    assert got == {"Open": (3, 50.0), "Closed": (3, 50.0)}


def test_page(tables):
    page = sor.page_observations(tables["obs"], limit=3, offset=3).orderBy("rank").collect()
    assert [r.id for r in page] == [4, 3, 2]
    assert [r.rank for r in page] == [4, 5, 6]
    assert {(r.page, r.total_pages, r.total) for r in page} == {(2, 3, 7)}
    with pytest.raises(ValueError):
        sor.page_observations(tables["obs"], limit=0)


def test_sor_compliance(tables):
    grid = comp.sor_compliance_grid(tables["obs"], tables["users"], "2024-01-10")
    assert grid.count() == 18
    per = {r.username: r.percent for r in
           comp.sor_user_compliance(tables["obs"], tables["users"], "2024-01-08").collect()}
    assert per == {"ana": 17, "ben": 0, "cy": 0}
    lead = comp.sor_leadership_compliance(tables["obs"], tables["users"], "2024-01-08").first()
    assert (lead.users, lead.hits, lead.percent, lead.met) == (3, 1, 6, False)


def test_bbs_kpis_and_midnight_reading(tables):
    scoped = bbs.scope_checklists(tables["chk"], "weekly", week_start="2024-01-08")
    k = bbs.bbs_kpis(scoped, tables["ans"]).first()
    assert (k.total_reports, k.safe_pct, k.unsafe_pct) == (4, 37.5, 62.5)
    literal = bbs.scope_checklists(tables["chk"], "weekly", week_start="2024-01-08",
                                   end_at_midnight=True)
    k = bbs.bbs_kpis(literal, tables["ans"]).first()
    assert (k.total_reports, k.safe_pct, k.unsafe_pct) == (3, 33.3, 66.7)


def test_bbs_compliance_averages_rounded_percents(tables):
    per = comp.bbs_observer_compliance(tables["chk"], "2024-01-08")
    assert {r.observer: r.percent for r in per.collect()} == {"ana": 50, "ben": 17}
    overall = comp.bbs_overall_compliance(per).first()
    assert (overall.observers, overall.overall, overall.met) == (2, 34, False)


def test_rankings(tables):
    scoped = bbs.scope_checklists(tables["chk"], "weekly", week_start="2024-01-08")
    facts = bbs.answer_facts(tables["ans"], scoped)
    items = [(r.label, r["count"]) for r in bbs.top_unsafe_items(facts, tables["items"]).orderBy("rank").collect()]
    assert items == [("Gloves", 3), ("Posture", 1), ("Tools", 1)]
    emps = [(r.employee_id, r["count"]) for r in
            bbs.top_unsafe_employees(facts, tables["emp"]).orderBy("rank").collect()]
    assert emps == [(1, 2), (2, 2), (3, 1)]
    rates = [(r.employee_id, r.safe_rate, r.answers) for r in
             bbs.top_safe_rate_employees(facts, tables["emp"]).orderBy("rank").collect()]
    assert rates == [(1, 50.0, 4), (3, 50.0, 2), (2, 0.0, 2)]
    depts = [(r.department, r["count"]) for r in
             bbs.top_unsafe_departments(facts, tables["dept"]).orderBy("rank").collect()]
    assert depts == [("Assembly", 2), ("Paint", 2)]


def test_violation_drill_down(tables):
    scoped = bbs.scope_checklists(tables["chk"], "weekly", week_start="2024-01-08")
    facts = bbs.answer_facts(tables["ans"], scoped)
    rows = bbs.violation_occurrences(facts, tables["emp"], tables["items"], tables["dept"]).collect()
    got = {(r.employee_name, r.label): (r["count"], r.departments, len(r.dates)) for r in rows}
    assert got == {("Sam", "Gloves"): (3, ["Assembly", "Paint"], 3),
                   ("Sam", "Tools"): (1, ["Paint"], 1),
                   ("Lee", "Posture"): (1, [], 0)}


def test_matrix_uses_latest_answer(tables):
    m = bbs.checklist_matrix(tables["chk"], tables["ans"], tables["items"], tables["dept"], tables["emp"])
    got = {(r.checklist_id, r.item_id): r.cell for r in m.collect()}
    assert got == {(4, 1): "Safe", (4, 2): "-", (2, 1): "Unsafe", (2, 2): "-",
                   (1, 1): "Unsafe", (1, 2): "Safe"}


def test_empty_input_gives_zeros(spark):
    empty = spark.createDataFrame([], schemas.OBSERVATIONS)
    s = sor.observation_summary(empty).first()
    assert (s.total, s.open, s.closed, s.closure_rate) == (0, 0, 0, 0.0)
    share = {r.status: r.share for r in sor.status_share(empty).collect()}
    assert share == {"Open": 0.0, "Closed": 0.0}
