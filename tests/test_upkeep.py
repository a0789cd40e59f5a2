"""Store refresh, report history and answer edits, checked by hand and by their laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hazardlens.operators import changes as ch
from hazardlens.plans import edits, reports
from hazardlens.sources import schemas
from hazardlens.sources.publish import read_feeds, read_published
from hazardlens.sources.tables import load_enlarged, load_table
from tests.conftest import data_dir, rows_of


def _rows(spark, schema, *rows):
    """Rows given as dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_refresh_fills_the_stored_tables_once(spark, scratch):
    root = data_dir("odd")
    first = edits.nightly_store_refresh(spark, root, out=scratch).orderBy("month").collect()
    again = edits.nightly_store_refresh(spark, root, out=scratch).orderBy("month").collect()
    assert sum(r.new_reports for r in first) > 0 and sum(r.new_checklists for r in first) > 0
    assert all(r.new_reports == r.new_checklists == 0 for r in again)
    same = ["month", "reports", "open", "checklists", "safe", "unsafe"]
    assert [[r[c] for c in same] for r in first] == [[r[c] for c in same] for r in again]

    added = load_table(spark, scratch, "bbs_checklist_answers")
    sent = edits.checklist_submission_answers(spark, root)
    columns = ["checklist_id", "item_id", "value"]
    assert rows_of(added.select(*columns)) == rows_of(sent.select(*columns))
    old = load_table(spark, root, "bbs_checklist_answers").agg(F.max("answer_seq")).first()[0]
    numbers = added.agg(F.min("answer_seq"), F.count_distinct("answer_seq"), F.count("*")).first()
    assert numbers[0] == old + 1 and numbers[1] == numbers[2]
    reports_now = load_enlarged(spark, root, scratch, "observations")
    assert reports_now.count() == sum(r.reports for r in first)


def test_comment_feeds_append_and_replace_only_themselves(spark, scratch):
    root = data_dir("odd")
    one = edits.ingest_comments(spark, root, out=scratch, feed="monday").count()
    edits.ingest_comments(spark, root, out=scratch, feed="monday")
    assert read_feeds(spark, scratch, "comments").count() == one
    edits.ingest_comments(spark, root, out=scratch, feed="tuesday")
    assert read_feeds(spark, scratch, "comments").count() == 2 * one


def test_history_by_hand(spark):
    at = [dt.datetime(2024, 1, d) for d in range(1, 9)]
    obs = _rows(spark, schemas.OBSERVATIONS, {"id": 1, "status": "Open", "initial_image_data_url": "a"},
                {"id": 2, "status": "Open"})
    feed = _rows(
        spark, schemas.OBSERVATION_CHANGES,
        {"change_seq": 1, "changed_at": at[1], "observation_id": 1, "kind": "status", "status": "Closed",
         "corrective_photo_path": "p"},
        {"change_seq": 2, "changed_at": at[2], "observation_id": 1, "kind": "edit", "timestamp": "nonsense"},
        {"change_seq": 3, "changed_at": at[3], "observation_id": 1, "kind": "edit",
         "timestamp": "2024-02-01T10:00", "category": "physical"},
        {"change_seq": 4, "changed_at": at[4], "observation_id": 1, "kind": "delete"},
        {"change_seq": 5, "changed_at": at[5], "observation_id": 1, "kind": "status", "status": "Open"},
        {"change_seq": 6, "changed_at": at[6], "observation_id": 9, "kind": "status", "status": "Open"})
    got = ch.observation_history(obs, feed).orderBy("id", "version").collect()
    assert [(r.id, r.version, r.change_seq, r.valid_from, r.valid_to, r.status) for r in got] == [
        (1, 0, None, None, at[1], "Open"), (1, 1, 1, at[1], at[3], "Closed"),
        (1, 2, 3, at[3], at[4], "Open"), (2, 0, None, None, None, "Open")]
    assert (got[2].category, got[2].corrective_photo_data_url, got[2].initial_image_data_url) == (
        "physical", "p", "a")


def test_open_states_are_the_changed_reports(spark):
    root = data_dir("odd")
    history = edits.observation_history(spark, root).where(F.col("valid_to").isNull())
    assert rows_of(history.select(*ch.OBS_COLUMNS)) == rows_of(edits.observation_change_batch(spark, root))


def test_answer_edits_by_hand(spark):
    ans = _rows(spark, schemas.ANSWERS, *[
        {"checklist_id": c, "item_id": 1, "value": "unsafe", "answer_seq": c} for c in (1, 2, 3)])
    items = spark.createDataFrame([(1, "a", True), (2, "b", False)], schemas.ITEMS)
    chk = _rows(spark, schemas.CHECKLISTS, {"id": 1}, {"id": 2}, {"id": 3})
    feed = _rows(
        spark, schemas.CHECKLIST_ANSWER_EDITS,
        {"edit_seq": 1, "checklist_id": 1, "answers": '[{"item_id":1,"value":"safe"},{"item_id":2,"value":"safe"}]'},
        {"edit_seq": 2, "checklist_id": 1, "answers": '[{"item_id":1,'},
        {"edit_seq": 3, "checklist_id": 2, "answers": "[]"},
        {"edit_seq": 4, "checklist_id": 9, "answers": '[{"item_id":1,"value":"safe"}]'})
    got = ch.replace_answers(ans, items, feed, chk)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, "safe", 4), (3, 1, "unsafe", 3)]


def test_suggested_categories_of_later_reports(spark):
    root = data_dir("sf0.01")
    reviewed = load_table(spark, root, "reviewed_reports").select(F.col("report_id").alias("id"), "category")
    suggested = reports.predict_observation_category(spark, root).where("source = 'reviewed'")
    right = suggested.join(reviewed, "id").where(F.col("category").isin(
        "physical", "chemical", "biological", "mechanical", "ergonomical", "electrical"))
    assert right.agg(F.avg((F.col("category") == F.col("suggested_category")).cast("int"))).first()[0] >= 0.75


def test_pages_publish_their_second_result(spark, scratch):
    root = data_dir("sf0.01")
    page = reports.observation_report_page(spark, root, out=f"{scratch}/page")
    summary = read_published(spark, f"{scratch}/page", "summary")
    assert page.count() > 0
    assert rows_of(summary) == rows_of(reports.observation_report_summary(spark, root))
    reports.sor_weekly_compliance(spark, root, out=f"{scratch}/week")
    pooled = read_published(spark, f"{scratch}/week", "leadership")
    assert rows_of(pooled) == rows_of(reports.sor_leadership_compliance(spark, root))
