"""Runnable export jobs: dashboards as JSON documents, CSV reports, photo-bearing rows.

Each job writes its files to ``out`` (by default a fresh folder under the
shared ``spark.checkpoint.dir``) and returns the rows it wrote.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from hazardlens.operators import checklists as bbs
from hazardlens.operators import dashboards, sketches
from hazardlens.operators import observations as sor
from hazardlens.plans.reports import DASHBOARD_AS_OF, DASHBOARD_PERIOD, DAILY_TARGET
from hazardlens.session import new_output_dir
from hazardlens.sources import export
from hazardlens.sources.tables import load_table


def _t(spark, root, name):
    return load_table(spark, root, name)


def sor_dashboard_document(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The all-time hazard-report dashboard, written as one JSON text file."""
    doc = sor.sor_dashboard(_t(spark, root, "observations"))
    path = out or new_output_dir(spark, "sor_dashboard")
    export.write_document(doc, path)
    return spark.read.schema(doc.schema).json(path)


def bbs_dashboard_document(spark: SparkSession, root: str, period: str = DASHBOARD_PERIOD,
                           as_of=DASHBOARD_AS_OF, week_start=None, department_id=None,
                           out: str | None = None) -> DataFrame:
    """The checklist dashboard for a period, written as one JSON text file.

    The period's answer facts feed six parts of the document, so they are
    kept (memory, then disk) while the document is written.
    """
    chk = _t(spark, root, "bbs_checklists")
    scoped = bbs.scope_checklists(chk, period, as_of=as_of, week_start=week_start,
                                  department_id=department_id)
    facts = bbs.answer_facts(_t(spark, root, "bbs_checklist_answers"), scoped).persist(
        StorageLevel.MEMORY_AND_DISK)
    doc = dashboards.bbs_dashboard(
        chk, _t(spark, root, "bbs_checklist_answers"),
        _t(spark, root, "bbs_observation_items"), _t(spark, root, "employees"),
        _t(spark, root, "departments"), period=period, as_of=as_of, week_start=week_start,
        department_id=department_id, daily_target=DAILY_TARGET, facts=facts)
    path = out or new_output_dir(spark, "bbs_dashboard")
    try:
        export.write_document(doc, path)
    finally:
        facts.unpersist()
    return spark.read.schema(doc.schema).json(path)


def bbs_all_time_dashboard(spark: SparkSession, root: str, day=DASHBOARD_AS_OF) -> DataFrame:
    """The all-time checklist dashboard as one row, with the submissions of ``day``."""
    return dashboards.bbs_all_time_dashboard(
        *[_t(spark, root, name) for name in ("bbs_checklists", "bbs_checklist_answers",
                                             "bbs_observation_items", "employees", "departments")],
        day=day)


REPORT_RANGE = dict(date_from="2024-01-01", date_to="2024-03-31")


def checklist_report_export(spark: SparkSession, root: str, out: str | None = None,
                            **filters) -> DataFrame:
    """The checklist report for a filter, written as Parquet rows and as CSV; returns the rows.

    The rows are computed once: the CSV is written from the stored rows.
    """
    items = _t(spark, root, "bbs_observation_items")
    report = bbs.checklist_report(_t(spark, root, "bbs_checklists"),
                                  _t(spark, root, "bbs_checklist_answers"), items,
                                  _t(spark, root, "departments"), _t(spark, root, "employees"),
                                  **(filters or REPORT_RANGE))
    base = out or new_output_dir(spark, "checklist_report")
    report.write.mode("errorifexists").parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    export.export_checklist_report_csv(rows, items, f"{base}/csv")
    return rows


def observations_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole hazard-report table as a CSV export; returns the rows written."""
    path = out or new_output_dir(spark, "observations_csv")
    export.export_observations_csv(_t(spark, root, "observations"), path)
    return spark.read.options(**export.CSV_OPTIONS).option("multiLine", "true").csv(path)


def report_with_photos(spark: SparkSession, root: str, photo_root: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Report display rows with before/after photo bytes, written as Parquet.

    Photos come from the ``photo_files`` table, or from the files under
    ``photo_root`` when given.  This is the data behind document and workbook
    exports; the rows are written once and returned as read back.
    """
    rows = sor.observation_report_rows(_t(spark, root, "observations"), "initial_image_data_url",
                                       "corrective_photo_data_url")
    photos = (export.photo_files(spark, photo_root) if photo_root
              else export.newest_photos(_t(spark, root, "photo_files")))
    path = out or new_output_dir(spark, "report_with_photos")
    export.report_with_photos(rows, photos).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def approx_weekly_reporters(spark, root):
    """Per reporting week: exact reports and an estimate (within a few percent) of distinct authors."""
    return sketches.approx_weekly_reporters(_t(spark, root, "observations"))


def approx_monthly_observers(spark, root):
    """Per month: exact checklists and an estimate (within a few percent) of distinct observers."""
    return sketches.approx_monthly_observers(_t(spark, root, "bbs_checklists"))
