"""Validation of raw form posts, with odd rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from hazardlens.sources import ingest, schemas

T = dt.datetime


def _obs_post(i, ts, cat="physical", desc="Cable across walkway", due="2024-03-10", status=None,
              user="ana", image=None):
    return (i, T(2024, 3, 1), user, ts, cat, "Unsafe Act", desc, None, "", "Hall", None, due, status,
            image)


def test_observation_posts(spark):
    # made-up posts covering each refusal reason and each default
    rows = [
        _obs_post(1, "2024-03-04T09:30"),
        _obs_post(2, "2024-03-04 09:30:15", status="", user=None, image="../a b/Ünïcode pic.JPG"),
        _obs_post(3, None),
        _obs_post(4, "2024-03-04T09:30", cat="0"),
        _obs_post(5, "2024-03-04T09:30", desc=""),
        _obs_post(6, "04/03/2024 09:30"),
        _obs_post(7, "2024-02-30T09:30"),
        _obs_post(8, "2024-03-04T09:30", due="0000-00-00", desc="   "),
        _obs_post(8, "2024-03-04T09:30", due="0000-00-00", desc="   "),
    ]
    feed = spark.createDataFrame(rows, schemas.OBSERVATION_SUBMISSIONS)
    accepted, rejected = ingest.ingest_observations(feed)
    got = {r.id: r for r in accepted.collect()}
    assert sorted(got) == [1, 2, 8]
    assert got[1].timestamp == T(2024, 3, 4, 9, 30) and got[1].status == "Open"
    assert got[1].corrective_actions == "" and got[1].assign_to == ""
    assert got[2].status == "" and got[2].generated_by == "Anonymous"
    assert got[2].timestamp == T(2024, 3, 4, 9, 30, 15)
    assert got[2].initial_image_filename == "../a b/Ünïcode pic.JPG"
    assert got[2].initial_image_data_url == "uploads/0000000000000002_ncodepic.JPG"
    assert got[8].due_date is None and got[8].description == "   "
    assert got[1].initial_image_data_url is None
    reasons = {r.submission_id: r.reason for r in rejected.collect()}
    assert reasons == {3: "missing_timestamp", 4: "missing_category", 5: "missing_description",
                       6: "bad_timestamp", 7: "bad_timestamp"}


def test_checklist_posts(spark):
    # made-up checklist posts: id text, dates and answer JSON in every odd shape
    rows = [
        (1, T(2024, 3, 1), "ana", " 12", "7", "2024-03-04T09:30",
         '[{"item_id":1,"value":"safe"},{"item_id":"2","value":"Safe"},{"item_id":1,"value":null}]'),
        (2, T(2024, 3, 1), None, "1", "1", "2024-03-04T09:30", '[{"item_id":1,"value":"safe"}]'),
        (3, T(2024, 3, 1), "ana", "12abc", "1", "2024-03-04T09:30", '[{"item_id":1,"value":"safe"}]'),
        (4, T(2024, 3, 1), "ana", "1", "0", "2024-03-04T09:30", '[{"item_id":1,"value":"safe"}]'),
        (5, T(2024, 3, 1), "ana", "1", "2", "2024-03-04", '[{"item_id":1,"value":"safe"}]'),
        (6, T(2024, 3, 1), "ana", "1", "2", "2024-03-04 09:30", '{"item_id":1,"value":"safe"}'),
        (7, T(2024, 3, 1), "ana", "1", "2", "2024-03-04 09:30", "[]"),
        (8, T(2024, 3, 1), "ana", "1", "2", "2024-03-04 09:30", '[{"item_id":1,"value":"safe"'),
        (9, T(2024, 3, 1), "ana", "1", "2", "2024-03-04 09:30", '[{"item_id":"1a","value":"safe"}]'),
        (10, T(2024, 3, 1), "ana", "1", "2", "2024-03-04 09:30", '[{"value":"safe"}]'),
        (11, T(2024, 3, 1), "ana", "", "2", "2024-03-04 09:30", '[{"item_id":1,"value":" safe"}]'),
    ]
    feed = spark.createDataFrame(rows, schemas.CHECKLIST_SUBMISSIONS)
    headers, answers, rejected = ingest.ingest_checklists(feed)
    h = headers.collect()
    assert [(r.id, r.department_id, r.employee_id, r.answer_count) for r in h] == [(1, 12, 7, 3)]
    got = sorted((r.position, r.item_id, r.value) for r in answers.collect())
    assert got == [(1, 1, "safe"), (2, 2, "unsafe"), (3, 1, "unsafe")]
    reasons = {r.submission_id: r.reason for r in rejected.collect()}
    assert reasons == {2: "missing_observer", 3: "bad_department", 4: "bad_employee", 5: "bad_date",
                       6: "bad_answers", 7: "bad_answers", 8: "bad_answers", 9: "bad_answers",
                       10: "bad_answers", 11: "bad_department"}


def test_comment_trimming(spark):
    # made-up comments: padded, whitespace-only and NUL/vertical-tab edges
    rows = [(1, None, "  fixed\t\n", T(2024, 1, 1)), (1, "bo", " \t\r\n\x00\x0b", T(2024, 1, 1)),
            (2, "bo", " kept ", T(2024, 1, 2)), (2, "bo", "dup", T(2024, 1, 2)),
            (2, "bo", "dup", T(2024, 1, 2))]
    comments = spark.createDataFrame(rows, schemas.COMMENTS)
    accepted, rejected = ingest.ingest_comments(comments)
    got = sorted((r.observation_id, r.user, r.comment_text) for r in accepted.collect())
    assert got == [(1, "Anonymous", "fixed"), (2, "bo", "dup"), (2, "bo", "dup"),
                   (2, "bo", "kept")]
    assert rejected.count() == 1


def test_photo_manifest_paths_are_unique(spark):
    rows = [_obs_post(i, "2024-03-04T09:30", image=name)
            for i, name in enumerate(["a.png", "a.png", "dir/ü.png", "", None], start=1)]
    manifest = ingest.photo_manifest(spark.createDataFrame(rows, schemas.OBSERVATION_SUBMISSIONS))
    got = {r.submission_id: (r.safe_name, r.target_path) for r in manifest.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[3][0] == ".png"
    assert len({p for _, p in got.values()}) == 3
