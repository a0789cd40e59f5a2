"""Documents and nested results against independent computations."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from hazardlens.operators import checklists as bbs
from hazardlens.operators import observations as sor
from hazardlens.plans import documents, reports
from hazardlens.sources import export
from hazardlens.sources.tables import load_table, table_path
from tests.conftest import data_dir


def _duck(root, *names):
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{table_path(root, n)}')")
    return con


def test_dashboard_parts_equal_the_single_reports(spark):
    root = data_dir("sf0.01")
    doc = documents.sor_dashboard_document(spark, root).first()
    kpis = reports.observation_kpis(spark, root).first()
    assert (doc.total, doc.open, doc.closed) == (kpis.total, kpis.open, kpis.closed)
    assert (doc.total_closure_rate, doc.ontime_closure_rate) == (kpis.total_closure_rate,
                                                                 kpis.ontime_closure_rate)
    for field, job, col in [("by_category", reports.count_by_category, "category"),
                            ("by_location", reports.count_by_location, "location"),
                            ("by_reporter", reports.count_by_reporter, "generated_by"),
                            ("by_type", reports.count_by_type, "observation_type")]:
        ranked_rows = [(r[col], r["count"]) for r in job(spark, root).orderBy("rank").collect()]
        assert [(e.key, e["count"]) for e in doc[field]] == ranked_rows
    status = {r.location: (r.open, r.closed) for r in reports.location_status(spark, root).collect()}
    assert {e.location: (e.open, e.closed) for e in doc.location_status} == status


def test_answer_map_matches_sql(spark):
    root = data_dir("odd")
    got = {r.checklist_id: dict(r.answers) for r in reports.answer_map(spark, root).collect()}
    con = _duck(root, "bbs_checklist_answers")
    rows = con.execute("""SELECT checklist_id, item_id, arg_max(value, answer_seq)
                          FROM bbs_checklist_answers GROUP BY 1, 2""").fetchall()
    expected = {}
    for cid, item, value in rows:
        expected.setdefault(cid, {})[item] = value
    assert got == expected


def test_checklist_report_matches_sql(spark):
    root = data_dir("sf0.01")
    got = {r.checklist_id: (r.row_number, r.Date, r.Observer, r.Department, r.Employee, list(r.cells))
           for r in documents.checklist_report_export(spark, root).collect()}
    con = _duck(root, "bbs_checklists", "bbs_checklist_answers", "bbs_observation_items",
                "departments", "employees")
    rows = con.execute("""
        WITH k AS (
          SELECT c.*, d.name AS dn, e.name AS en FROM bbs_checklists c
          JOIN departments d ON d.id = c.department_id JOIN employees e ON e.id = c.employee_id
          WHERE c.date_of_observation >= TIMESTAMP '2024-01-01' AND c.date_of_observation < TIMESTAMP '2024-04-01'),
        l AS (SELECT checklist_id, item_id, arg_max(value, answer_seq) AS v FROM bbs_checklist_answers
              GROUP BY 1, 2),
        cells AS (
          SELECT k.id, list(coalesce(upper(substr(l.v, 1, 1)) || substr(l.v, 2), '-') ORDER BY i.id) AS cells
          FROM k CROSS JOIN (SELECT id FROM bbs_observation_items WHERE is_active) i
          LEFT JOIN l ON l.checklist_id = k.id AND l.item_id = i.id GROUP BY k.id)
        SELECT k.id, row_number() OVER (ORDER BY k.date_of_observation DESC, k.id DESC),
               strftime(k.date_of_observation, '%d %b %Y, %H:%M'), k.observer, k.dn, k.en, cells.cells
        FROM k JOIN cells USING (id)""").fetchall()
    assert got == {r[0]: (r[1], r[2], r[3], r[4], r[5], list(r[6])) for r in rows}


def test_report_with_photos_attaches_bytes(spark, scratch):
    obs = load_table(spark, data_dir("sf0.01"), "observations")
    rows = obs.select("id", "initial_image_data_url", "corrective_photo_data_url")
    with_path = rows.where(F.col("initial_image_data_url").isNotNull()).orderBy("id").first()
    photo = os.path.join(scratch, with_path.initial_image_data_url)
    os.makedirs(os.path.dirname(photo), exist_ok=True)
    with open(photo, "wb") as fh:
        fh.write(b"\x89PNG made-up bytes for the test")
    joined = export.report_with_photos(rows, export.photo_files(spark, scratch))
    by_id = {r.id: r for r in joined.collect()}
    assert len(by_id) == rows.count()
    assert bytes(by_id[with_path.id].before_image) == b"\x89PNG made-up bytes for the test"
    assert sum(1 for r in by_id.values() if r.before_image is not None) == 1
    assert all(r.after_image is None for r in by_id.values())


def test_only_reports_with_a_stored_photo_are_joined(spark, monkeypatch):
    paths = [None, "", "a", "b", "gone"]
    rows = spark.createDataFrame([(i, paths[i % 5] if i < 10 else f"lost{i}", paths[i // 2 % 5] if i < 10 else None) for i in range(2000)],
                                 "id long, initial_image_data_url string, corrective_photo_data_url string")
    photos = spark.createDataFrame([("a", bytearray(b"1")), ("b", bytearray(b"2")), ("", bytearray(b"3")), (None, bytearray(b"4"))],
                                   "path string, content binary")
    joined, join = [], export._with_photo
    monkeypatch.setattr(export, "_with_photo", lambda part, *rest: joined.append(part) or join(part, *rest))
    content = {"a": b"1", "b": b"2"}
    found = {r.id: (r.before_image, r.after_image) for r in export.report_with_photos(rows, photos).collect()}
    assert found == {r.id: (content.get(r.initial_image_data_url), content.get(r.corrective_photo_data_url)) for r in rows.collect()}
    assert joined[0].count() < 20
    # Under this collation "A" names the file "a".
    collated = [t.withColumns({c: F.collate(c, "UNICODE_CI_AI") for c, kind in t.dtypes if kind == "string"})
                for t in (rows.withColumn("initial_image_data_url", F.upper("initial_image_data_url")), photos)]
    assert export.report_with_photos(*collated).where("before_image IS NOT NULL").count() == 4


def test_report_page_summary_counts_the_filtered_set(spark):
    root = data_dir("sf0.01")
    obs, comments = load_table(spark, root, "observations"), load_table(spark, root, "comments")
    rows, summary = sor.observation_report_page(obs, comments, 16, 0, category="mechanical",
                                                status="Open", start_date="2024-01-01",
                                                end_date="2024-03-31")
    s = summary.first()
    assert s.total == s.open == rows.first().total
    assert bbs.observer_activity(load_table(spark, root, "bbs_checklists")).first().reports > 0
