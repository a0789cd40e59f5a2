"""Collated text, monthly tables, renames and spellings, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from hazardlens.operators import names, totals
from hazardlens.operators.observations import filter_observations
from hazardlens.plans import edits, reports, upkeep
from hazardlens.sources import ingest, schemas
from hazardlens.sources.monthly import months_published, read_months
from hazardlens.sources.publish import read_published
from hazardlens.sources.tables import load_table, table_path
from tests.conftest import data_dir, rows_of


def _rows(spark, schema, *rows):
    """Rows given as dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _store(spark, root, **tables):
    for name, rows in tables.items():
        _rows(spark, schemas.ALL[name], *rows).write.parquet(table_path(root, name))
    return root


def test_collated_text_is_an_option(spark, scratch):
    root = _store(spark, scratch, observations=[{"id": i, "generated_by": who} for i, who in enumerate(["Ana", "ana", "Aná", "ana ", "Bo"])])
    assert reports.count_by_reporter(spark, root).count() == 5
    spark.conf.set("hazardlens.collation", "UNICODE_CI_AI")
    try:
        found = reports.count_by_reporter(spark, root).collect()
        assert sorted(r["count"] for r in found) == [1, 1, 3]
        assert filter_observations(load_table(spark, root, "observations"), generated_by="ANA").count() == 3
        assert reports.observation_kpis(spark, root).count() == 1
    finally:
        spark.conf.unset("hazardlens.collation")


@pytest.mark.parametrize("item, stored_id", [("-5", -5), ('"-5"', None), ('" 5"', None), ('"5"', 5), ("5", 5), ("5.0", None), ("null", None), ('""', None)])
def test_item_ids_are_integers_or_digit_strings(spark, item, stored_id):
    feed = _rows(spark, schemas.CHECKLIST_SUBMISSIONS, {
        "submission_id": 1, "observer": "o", "department_id": "1", "employee_id": "1", "date_of_observation": "2024-01-02T03:04",
        "answers": f'[{{"item_id": {item}, "value": "safe"}}]'})
    _headers, answers, rejected = ingest.ingest_checklists(feed)
    assert [r.item_id for r in answers.collect()] == ([] if stored_id is None else [stored_id])
    assert rejected.count() == (stored_id is None)


def test_accepted_comments_reach_the_reports(spark, scratch):
    when = dt.datetime(2024, 1, 2)
    root = _store(spark, f"{scratch}/stored", observations=[{"id": 1}, {"id": 2}], comments=[{"observation_id": 1, "comment_text": "old", "created_at": when}])
    posts = _store(spark, f"{scratch}/posts", comments=[{"observation_id": i, "comment_text": text, "created_at": when} for i, text in ((1, " new "), (2, "x"), (2, " "))])
    for _ in range(2):  # a feed taken twice counts once
        edits.ingest_comments(spark, posts, out=f"{scratch}/added")
    assert rows_of(reports.comment_counts(spark, root)) == rows_of(spark.createDataFrame([(1, 1), (2, 0)]))
    assert rows_of(reports.comment_counts(spark, [root, f"{scratch}/added"])) == rows_of(spark.createDataFrame([(1, 2), (2, 1)]))


def test_an_edit_writes_only_its_months(spark, scratch):
    reports_by_month = [{"id": 10 * m + d, "timestamp": dt.datetime(2024, m, d), "status": "Open", "location": f"hall {d}"} for m in (1, 2, 3, 4) for d in (1, 2)]
    status = {"change_seq": 1, "observation_id": 21, "kind": "status", "status": "Closed"}
    moved = {"change_seq": 2, "observation_id": 31, "kind": "edit", "timestamp": "2024-05-06T07:08", "location": "hall 9"}
    gone = {"change_seq": 3, "observation_id": 41, "kind": "delete"}
    base, folders = f"{scratch}/base", []
    for n, changes in enumerate(([], [status], [status, moved], [status, moved, gone], [status, moved, gone])):
        root = _store(spark, f"{scratch}/{n}", observations=reports_by_month, observation_submissions=[], observation_changes=changes)
        found = upkeep.refresh_daily_totals(spark, root, out=base)
        now = read_months(spark, base, "observations", schemas.OBSERVATIONS)
        assert rows_of(found) == rows_of(totals.daily_totals(now))
        assert rows_of(totals.totals_between(found, "location").select("value", "total")) == rows_of(now.groupBy("location").count())
        folders.append(months_published(spark, base)["observations"])
    changed = [{m for m in {**a, **b} if a.get(m) != b.get(m)} for a, b in zip(folders, folders[1:])]
    assert changed == [{"m2024-02"}, {"m2024-03", "m2024-05"}, {"m2024-04"}, set()]
    assert totals.totals_between(found, "location", "2024-05-01", "2024-05-31").collect()[0].value == "hall 9"


def test_unchanged_reports_stay_in_place_when_their_month_is_written(spark, scratch, monkeypatch):
    stored = [{"id": i, "timestamp": dt.datetime(2024, 1 + i % 2, 1 + i % 28), "status": "Open"} for i in range(1000)]
    status = {"change_seq": 1, "observation_id": 20, "kind": "status", "status": "Closed"}
    root = _store(spark, f"{scratch}/in", observations=stored, observation_submissions=[], observation_changes=[status])
    moved, write = [], upkeep.publish_months

    def counted(spark, base, tables):
        moved.append(tables["observations"][0].count())
        write(spark, base, tables)

    monkeypatch.setattr(upkeep, "publish_months", counted)
    upkeep.refresh_daily_totals(spark, root, out=f"{scratch}/base")
    now = read_months(spark, f"{scratch}/base", "observations", schemas.OBSERVATIONS)
    assert (now.count(), [r.id for r in now.where("status = 'Closed'").collect()]) == (1000, [20])
    assert moved[0] == 1000 and moved[1] < 10


def test_daily_totals_refresh_twice_changes_nothing(spark, scratch):
    root = data_dir("sf0.01")
    first = rows_of(upkeep.refresh_daily_totals(spark, root, out=scratch))
    before = months_published(spark, scratch)
    assert rows_of(upkeep.refresh_daily_totals(spark, root, out=scratch)) == first
    assert months_published(spark, scratch) == before


def test_swapped_names_keep_their_history(spark, scratch):
    changes = [("edit", 1, "tmp"), ("edit", 2, "ana"), ("edit", 1, "bo"), ("edit", 3, "cy2"), ("edit", 3, "cy"), ("delete", 4, None)]
    root = _store(
        spark, f"{scratch}/in", users=[{"id": i, "username": n} for i, n in enumerate(["ana", "bo", "cy", "di"], 1)],
        admin_changes=[{"change_seq": i, "entity": "user", "action": a, "user_id": u, "name": n} for i, (a, u, n) in enumerate(changes)],
        observations=[{"id": i, "generated_by": n} for i, n in enumerate(["ana", "ana", "bo", "di", "Ana", None])],
        bbs_checklists=[{"id": 1, "observer": "bo"}], comments=[{"observation_id": 1, "user": "ana"}, {"observation_id": 1, "user": None}])
    found = upkeep.carry_renames_to_history(spark, root, out=f"{scratch}/out").orderBy("user_id").collect()
    assert [tuple(r) for r in found] == [(1, "ana", "bo", 2, 0, 1), (2, "bo", "ana", 1, 1, 0)]
    after = {name: read_published(spark, f"{scratch}/out", name) for name in ("observations", "bbs_checklists", "comments")}
    assert [r.generated_by for r in after["observations"].orderBy("id").collect()] == ["bo", "bo", "ana", "di", "Ana", None]
    assert after["bbs_checklists"].first().observer == "ana" and after["comments"].columns == schemas.COMMENTS.names
    assert sorted(r.user or "" for r in after["comments"].collect()) == ["", "bo"]


def test_spellings_become_one(spark, scratch):
    people = ["José", "jose", "jose", "JOSE", "JOSE", "jose ", "Jo-se", "", None, "ß", "SS", "ﬁ", "fi"]
    root = _store(spark, f"{scratch}/in", observations=[{"id": i, "generated_by": n, "location": "José"} for i, n in enumerate(people)])
    found = upkeep.unify_report_spellings(spark, root, out=f"{scratch}/out")
    unified = {(r.field, r.value): r.unified for r in found.collect()}
    assert {unified["generated_by", n] for n in ("José", "jose", "JOSE")} == {"JOSE"}
    assert all(unified["generated_by", n] == n for n in ("jose ", "Jo-se")) and unified["location", "José"] == "José"
    after = read_published(spark, f"{scratch}/out", "observations")
    assert [r.generated_by for r in after.orderBy("id").collect()][:9] == ["JOSE"] * 5 + ["jose ", "Jo-se", "", None]
    assert names.unified_spellings(after).where("value <> unified").count() == 0
