"""Streaming jobs against their batch counterparts, exports read back, drift and plan checks."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from hazardlens.operators import classify, sketches
from hazardlens.operators import observations as sor
from hazardlens.sources import export, ingest, schemas
from hazardlens.sources.tables import SchemaDriftError, check_files, load_table
from hazardlens.streaming import jobs
from tests.conftest import data_dir, rows_of

T = dt.datetime


def _stream_twice(spark, scratch, df, schema, start, halves=None):
    """Feed half the rows, run, stop; feed the rest, resume from the checkpoint."""
    feed, store, ckpt = f"{scratch}/feed", f"{scratch}/store", f"{scratch}/ckpt"
    if halves is None:
        ordered = df.orderBy(df.columns[0]).collect()
        halves = (ordered[: len(ordered) // 2], ordered[len(ordered) // 2:])
    for part, rows in enumerate(halves):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{feed}/part-{part}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{feed}/part-*")
        start(stream, store, ckpt)
    return store


def _observations_into(root):
    return lambda stream, store, ckpt: jobs.ingest_observations_stream(stream, root, store, ckpt)


def _store_rows(spark, root, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.ALL[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")


def test_streamed_ingestion_equals_batch(spark, scratch):
    # made-up posts: a resend split across the two runs and a late, back-dated report
    rows = [(i, T(2024, 3, 1, 0, i), "ana", "2024-03-04T09:30" if i != 4 else "2023-01-02T08:00",
             "physical", "Unsafe Act", "text", None, "", "Hall", None, "2024-03-10", None, None)
            for i in range(1, 9)]
    refused = (20, T(2024, 3, 1, 0, 30), "ana", "", "physical", "x", "text", None, None, None,
               None, None, None, None)
    # copies of post 2 arrive in both runs, copies of the refused post 20 too
    first = rows[:5] + [rows[1], refused]
    second = rows[5:] + [rows[1], rows[1], refused]
    feed = spark.createDataFrame(first + second, schemas.OBSERVATION_SUBMISSIONS)
    batch, rejected = ingest.ingest_observations(feed)
    # Post 3 is stored already.
    _store_rows(spark, f"{scratch}/tables", observations=batch.where("id = 3").collect())
    store = _stream_twice(spark, scratch, feed, schemas.OBSERVATION_SUBMISSIONS,
                          _observations_into(f"{scratch}/tables"), halves=(first, second))
    assert rows_of(jobs.appended(spark, store, "accepted_observations")) == rows_of(batch)
    assert rows_of(spark.read.parquet(f"{store}/observation_rejects")) == rows_of(rejected)
    assert rows_of(load_table(spark, [f"{scratch}/tables", store], "observations")) == rows_of(batch)


def test_streamed_checklists_join_the_stored_ones(spark, scratch):
    # made-up posts: 7 is stored already, 9 is sent in both runs
    def post(i, answers):
        return (i, T(2024, 3, 4), "ana", "1", "2", "2024-03-04T09:30", answers)

    _store_rows(spark, f"{scratch}/tables", bbs_checklists=[(7, "ana", 1, 2, T(2024, 3, 4, 9, 30))],
                bbs_checklist_answers=[(7, 1, "safe", 40)])
    both = '[{"item_id": 1, "value": "safe"}, {"item_id": 2, "value": null}]'
    store = _stream_twice(spark, scratch, None, schemas.CHECKLIST_SUBMISSIONS,
                          lambda stream, store, ckpt: jobs.ingest_checklists_stream(stream, f"{scratch}/tables", store, ckpt),
                          halves=([post(7, both), post(9, both)], [post(9, both), post(8, both), post(10, "[]")]))
    roots = [f"{scratch}/tables", store]
    assert sorted(r.id for r in load_table(spark, roots, "bbs_checklists").collect()) == [7, 8, 9]
    answers = load_table(spark, roots, "bbs_checklist_answers").orderBy("answer_seq").collect()
    assert [tuple(r) for r in answers] == [(7, 1, "safe", 40), (9, 1, "safe", 41), (9, 2, "unsafe", 42),
                                           (8, 1, "safe", 43), (8, 2, "unsafe", 44)]
    accepted = jobs.appended(spark, store, "accepted_checklists")
    assert sorted((r.id, r.answer_count) for r in accepted.collect()) == [(7, 2), (8, 2), (9, 2)]


def test_streamed_comments_are_counted(spark, scratch):
    # made-up comments; the repeated post counts twice, the empty one never
    stored = (1, "ana", "seen", T(2024, 3, 4))
    _store_rows(spark, f"{scratch}/tables", comments=[stored])
    posts = [(1, None, " done ", T(2024, 3, 5)), (2, "bo", "why?", T(2024, 3, 5)), (2, "bo", " ", T(2024, 3, 6))]
    store = _stream_twice(spark, scratch, None, schemas.COMMENTS, jobs.ingest_comments_stream,
                          halves=(posts, posts[1:2]))
    reports = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    counts = sor.comment_counts(reports, load_table(spark, [f"{scratch}/tables", store], "comments"))
    assert rows_of(counts) == rows_of(spark.createDataFrame([(1, 2), (2, 2), (3, 0)], "id long, n long"))


def test_stopped_stream_repeats_its_last_batch_without_writing_twice(spark, scratch):
    # made-up posts; post 1 is sent again in every part, and one post has no id
    def post(i):
        return (i, T(2024, 3, 1), "ana", "2024-03-04T09:30", "physical", "Unsafe Act", "text",
                None, None, None, None, None, None, None)

    parts = ([post(1), post(1), post(2), post(None)], [post(1), post(3)], [post(1), post(3), post(4), post(None)])
    tables = f"{scratch}/tables"
    _store_rows(spark, tables, observations=[])
    store = _stream_twice(spark, scratch, None, schemas.OBSERVATION_SUBMISSIONS, _observations_into(tables),
                          halves=parts[:2])
    # The state of a run that stopped after writing its last batch but before noting it as done.
    last = max(int(os.path.basename(f)) for f in glob.glob(f"{scratch}/ckpt/commits/[0-9]*"))
    shutil.copytree(f"{scratch}/ckpt", f"{scratch}/stopped", ignore=lambda folder, names: (
        [n for n in names if n in (str(last), f".{last}.crc")] if folder.endswith("/commits") else []))
    spark.createDataFrame(parts[2], schemas.OBSERVATION_SUBMISSIONS).coalesce(1).write.parquet(f"{scratch}/feed/part-2")
    feed = (spark.readStream.schema(schemas.OBSERVATION_SUBMISSIONS).option("maxFilesPerTrigger", 1)
            .parquet(f"{scratch}/feed/part-*"))
    jobs.ingest_observations_stream(feed, tables, store, f"{scratch}/stopped")
    ids = [r.id for r in load_table(spark, [tables, store], "observations").select("id").collect()]
    assert sorted(ids, key=lambda i: i or 0) == [None, 1, 2, 3, 4]


def test_streamed_counts_equal_batch_counts(spark, scratch):
    root = data_dir("sf0.01")
    obs = load_table(spark, root, "observations")
    store = _stream_twice(spark, scratch, obs, schemas.OBSERVATIONS, jobs.daily_report_counts_stream)
    got = jobs.final_counts(spark, store, "daily_report_counts", ["generated_by", "date"])
    expected = obs.groupBy("generated_by", F.to_date("timestamp").alias("date")).count()
    assert rows_of(got) == rows_of(expected)


def test_schema_drift_fails(spark, scratch):
    bad = spark.createDataFrame([(1, "Paint")], "id int, name string")
    bad.write.parquet(f"{scratch}/departments.parquet")
    with pytest.raises(SchemaDriftError):
        load_table(spark, scratch, "departments")


def test_one_file_without_a_column_fails(spark, scratch):
    path = f"{scratch}/some tables/departments.parquet"
    whole = spark.createDataFrame([(1, "Paint")], schemas.ALL["departments"])
    whole.coalesce(1).write.parquet(path)
    whole.coalesce(1).write.mode("append").parquet(path)
    check_files(spark, f"{scratch}/some tables", ["departments"])
    whole.select("id").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaDriftError):
        check_files(spark, f"{scratch}/some tables", ["departments"])


def test_date_filter_reaches_the_scan(spark, capsys):
    obs = load_table(spark, data_dir("sf0.01"), "observations")
    sor.filter_observations(obs, status="Closed", start_date="2024-01-01",
                            end_date="2024-01-31").explain()
    plan = capsys.readouterr().out
    assert "PushedFilters" in plan and "timestamp" in plan.split("PushedFilters")[1]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_observation_csv_round_trip(spark, scratch):
    # made-up rows with quotes, commas, newlines and padding in the text
    rows = [(1, T(2024, 1, 1), "physical", "Unsafe Act", 'He said "stop", then\nleft', None, "",
             " Hall 1 ", None, None, "Open", "ana", None, None, None, None)]
    obs = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    path = f"{scratch}/obs_csv"
    export.export_observations_csv(obs, path)
    with open(glob.glob(f"{path}/part-*.csv")[0], newline="", encoding="utf-8") as fh:
        got = list(csv.reader(fh))
    assert got[0] == [h for h, _ in export.OBSERVATION_CSV_COLUMNS]
    assert got[1][5] == 'He said "stop", then\nleft'
    assert got[1][4] == " Hall 1 "
    assert got[1][6] == ""


def test_document_is_one_json_file(spark, scratch):
    doc = sor.sor_dashboard(load_table(spark, data_dir("sf0.01"), "observations"))
    export.write_document(doc, f"{scratch}/doc")
    files = [f for f in glob.glob(f"{scratch}/doc/part-*") if os.path.getsize(f) > 0]
    assert len(files) == 1
    parsed = json.loads(open(files[0], encoding="utf-8").read())
    assert parsed["total"] == sum(e["count"] for e in parsed["by_category"])


def test_approximate_authors_within_five_percent(spark):
    obs = load_table(spark, data_dir("sf0.01"), "observations")
    approx = sketches.approx_weekly_reporters(obs)
    exact = obs.groupBy(F.date_trunc("week", "timestamp").cast("date").alias("week_start")).agg(
        F.count_distinct("generated_by").alias("n"))
    for r in approx.join(exact, "week_start").collect():
        assert abs(r.authors_estimate - r.n) <= 0.05 * r.n


def test_category_model_held_out_accuracy(spark):
    # made-up descriptions whose words relate to the category
    words = {"physical": "noise heat vibration", "chemical": "acid solvent fumes",
             "biological": "mould bacteria waste", "mechanical": "gear belt press",
             "ergonomical": "lifting posture reach", "electrical": "cable socket wiring"}
    rnd = random.Random(3)
    rows = []
    for i in range(1200):
        cat = rnd.choice(sorted(words))
        text = " ".join(rnd.choice(words[cat].split()) for _ in range(3)) + " near the line"
        rows.append((i, T(2024, 1, 1), cat, "Unsafe Act", text, None, None, None, None, None,
                     "Open", "ana", None, None, None, None))
    obs = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    assert classify.held_out_accuracy(obs) > 0.9


def test_checklist_report_csv_round_trip(spark, scratch):
    from hazardlens.operators import checklists as bbs
    from hazardlens.sources.tables import load_table_as

    root = data_dir("sf0.01")
    items = load_table(spark, root, "bbs_observation_items")
    report = bbs.checklist_report(load_table(spark, root, "bbs_checklists"),
                                  load_table(spark, root, "bbs_checklist_answers"), items,
                                  load_table(spark, root, "departments"),
                                  load_table(spark, root, "employees"),
                                  date_from="2024-01-01", date_to="2024-03-31")
    header = export.export_checklist_report_csv(report, items, f"{scratch}/report")
    assert len(header) == len(set(header))
    back = spark.read.options(**export.CSV_OPTIONS).option("multiLine", "true").csv(f"{scratch}/report")
    assert back.columns == header
    assert back.count() == report.count()
    with open(sorted(glob.glob(f"{scratch}/report/part-*.csv"))[0], encoding="utf-8") as fh:
        fh.readline()
        first = fh.readline()
    assert first.startswith('"')
    dept = load_table(spark, data_dir("odd"), "departments")
    export.write_csv(dept, f"{scratch}/dept")
    again = load_table_as(spark, f"{scratch}/dept", "departments", "csv")
    assert sorted(map(tuple, again.fillna("").collect())) == sorted(map(tuple, dept.fillna("").collect()))


def test_replayed_batch_is_written_once(spark, scratch):
    from hazardlens.streaming.jobs import _once

    store = f"{scratch}/store"
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")

    def write(df, batch_id, put):
        put(df, "rows")

    run = _once(store, write)
    run(batch, 0)
    run(batch, 0)  # the same batch replayed after a stop
    run(batch.where("k = 2"), 1)
    # an attempt cut short before its commit marker: rows written, never committed
    (batch.withColumn("_batch", F.lit(2).cast("long")).withColumn("_attempt", F.lit("lost"))
     .write.parquet(f"{store}/rows/batch-000000002/attempt-lost"))
    got = sorted((r.k, r._batch) for r in jobs.read_store(spark, store, "rows").collect())
    assert got == [(1, 0), (2, 0), (2, 1)]
