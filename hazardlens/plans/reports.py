"""Runnable report jobs: ``job(spark, root, **settings) -> DataFrame``.

Each job reads the stored tables under ``root`` with their declared schemas
and runs one operator over the whole tables.  The keyword settings are the
job's standard report parameters (the reporting week, the dashboard period
and its end date, page sizes, filters); callers pass their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.operators import checklists as bbs
from hazardlens.operators import compliance as comp
from hazardlens.operators import observations as sor
from hazardlens.session import new_output_dir
from hazardlens.sources.publish import publish
from hazardlens.sources.tables import load_table, table_counts

# Standard report settings.
REPORT_WEEK = "2024-03-04"          # week shown by the weekly compliance reports
DASHBOARD_PERIOD = "quarterly"      # checklist dashboard period ...
DASHBOARD_AS_OF = "2024-06-28"      # ... ending on this day
DAILY_TARGET = 3                    # reports (or checklists) a day that meet the target
GOAL_PERCENT = 80                   # compliance goal
HISTORY_WEEKS = ("2023-01-02", "2024-12-23")  # first and last week of the compliance history
WORKLIST_DAY = "2024-12-30"         # the work lists show what was overdue on this day
LEARN_UNTIL = "2024-07-01"          # category suggestions learn from reports reviewed before it


def _t(spark, root, name):
    return load_table(spark, root, name)


# ---------------------------------------------------------------- tables

def load_safety_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the eight stored tables; fails on schema drift."""
    return table_counts(spark, root)


# ---------------------------------------------------------------- hazard reports

def observation_kpis(spark, root):
    """All-time counts (total, open, closed, on time) with closure and on-time closure rates."""
    return sor.observation_kpis(_t(spark, root, "observations"))


def observation_summary(spark, root):
    """Headline counts over all reports (status and observation type) with the closure rate."""
    return sor.observation_summary(_t(spark, root, "observations"))


def observation_kpis_by_month(spark, root):
    """The report KPIs per calendar month of the reported time."""
    return sor.observation_kpis_by_month(_t(spark, root, "observations"))


def count_by_category(spark, root):
    """Reports per exact category value, ranked by count then value."""
    return sor.count_by_category(_t(spark, root, "observations"))


def count_by_location(spark, root):
    """Reports per exact location value (NULL and '' apart), ranked by count then value."""
    return sor.count_by_location(_t(spark, root, "observations"))


def count_by_reporter(spark, root):
    """Reports per author string, ranked by count then author."""
    return sor.count_by_reporter(_t(spark, root, "observations"))


def count_by_type(spark, root):
    """Reports per exact observation type, ranked by count then type."""
    return sor.count_by_type(_t(spark, root, "observations"))


def location_status(spark, root):
    """Open and closed reports per location, every location included."""
    return sor.location_status(_t(spark, root, "observations"))


def status_share(spark, root):
    """Open and Closed as shares of open + closed; other statuses ignored."""
    return sor.status_share(_t(spark, root, "observations"))


def top_reporters(spark, root, k: int = 5):
    """The k authors with the most reports."""
    return sor.top_reporters(_t(spark, root, "observations"), k)


def filter_options(spark, root):
    """Distinct non-empty values offered in the location, category, assignee and description filters."""
    return sor.filter_options(_t(spark, root, "observations"))


def filter_observations(spark, root, location="Assembly Hall 1", status="Closed",
                        start_date="2024-01-01", end_date="2024-06-30", **other):
    """Reports matching the given exact filters and whole-day date range."""
    return sor.filter_observations(_t(spark, root, "observations"), location=location,
                                   status=status, start_date=start_date, end_date=end_date, **other)


def observations_by_id(spark, root):
    """Current rows of every report named in the change feed."""
    changes = _t(spark, root, "observation_changes")
    return sor.observations_by_id(_t(spark, root, "observations"), changes, "observation_id")


def observation_report_rows(spark, root):
    """Display rows of the report table with placeholders for empty fields."""
    return sor.observation_report_rows(_t(spark, root, "observations"))


def page_observations(spark, root, limit: int = 50, offset: int = 100):
    """One page of all reports, newest first, with total, page and page count."""
    return sor.page_observations(_t(spark, root, "observations"), limit, offset)


def report_page_starts(spark, root, limit: int = 50):
    """The first report of every page of the report list, to open deep pages directly."""
    return sor.page_starts(_t(spark, root, "observations"), limit)


def observation_report_page(spark, root, limit: int = 16, offset: int = 0, category="mechanical",
                            status="Open", start_date="2024-01-01", end_date="2024-03-31",
                            out=None, **other):
    """The filtered report list page: one page newest first with comment counts and paging totals.

    The page is published together with the header counts of the same filters.
    """
    rows, summary = sor.observation_report_page(
        _t(spark, root, "observations"), _t(spark, root, "comments"), limit, offset,
        category=category, status=status, start_date=start_date, end_date=end_date, **other)
    paths = publish(spark, out or new_output_dir(spark, "report_page"), {"page": rows, "summary": summary})
    return spark.read.parquet(paths["page"])


def observation_report_summary(spark, root, category="mechanical", status="Open",
                               start_date="2024-01-01", end_date="2024-03-31", **other):
    """Header counts of the report list page for the same filters."""
    _rows, summary = sor.observation_report_page(
        _t(spark, root, "observations"), _t(spark, root, "comments"), 16, 0,
        category=category, status=status, start_date=start_date, end_date=end_date, **other)
    return summary


def comment_counts(spark, root):
    """Comments per report (0 when none); comments on unknown reports ignored."""
    return sor.comment_counts(_t(spark, root, "observations"), _t(spark, root, "comments"))


def comment_threads(spark, root):
    """Comments of existing reports numbered oldest first within each report."""
    return sor.comment_threads(_t(spark, root, "observations"), _t(spark, root, "comments"))


def overdue_worklist(spark, root, as_of=WORKLIST_DAY):
    """Per assignee, the unfinished reports past their due date, longest overdue first, with the newest comment."""
    return sor.overdue_worklist(_t(spark, root, "observations"), _t(spark, root, "comments"), as_of)


def sor_dashboard(spark, root):
    """The all-time report dashboard as one row (KPIs and the five breakdowns)."""
    return sor.sor_dashboard(_t(spark, root, "observations"))


# ---------------------------------------------------------------- hazard-report compliance

def sor_compliance_grid(spark, root, week_start=REPORT_WEEK, target=DAILY_TARGET):
    """Every roster user x Monday..Saturday of the week: reports filed and whether the target was hit."""
    return comp.sor_compliance_grid(_t(spark, root, "observations"), _t(spark, root, "users"),
                                    week_start, target)


def sor_user_compliance(spark, root, week_start=REPORT_WEEK, target=DAILY_TARGET):
    """Per roster user: days of the week meeting the target and the percent of six."""
    return comp.sor_user_compliance(_t(spark, root, "observations"), _t(spark, root, "users"),
                                    week_start, target)


def sor_leadership_compliance(spark, root, week_start=REPORT_WEEK, target=DAILY_TARGET,
                              threshold=GOAL_PERCENT):
    """Pooled weekly compliance over the whole roster and whether it meets the goal."""
    return comp.sor_leadership_compliance(_t(spark, root, "observations"),
                                          _t(spark, root, "users"), week_start, target, threshold)


def sor_weekly_compliance(spark, root, week_start=REPORT_WEEK, target=DAILY_TARGET, out=None):
    """The wide weekly table: per roster user, Monday..Saturday counts, hits and percent.

    It is published together with the pooled percent of the whole roster.
    """
    table, _leadership = comp.sor_weekly_compliance(_t(spark, root, "observations"),
                                                    _t(spark, root, "users"), week_start, target)
    wide = table.select("row_number", "user_id", "username", *comp.DAY_NAMES, "hits", "percent")
    paths = publish(spark, out or new_output_dir(spark, "weekly_compliance"),
                    {"compliance": wide, "leadership": lambda written: comp.leadership(written["compliance"], GOAL_PERCENT)})
    return spark.read.parquet(paths["compliance"])


def sor_compliance_history(spark, root, target=DAILY_TARGET):
    """Compliance of every roster user for every week of the reporting history."""
    return comp.sor_compliance_history(_t(spark, root, "observations"), _t(spark, root, "users"),
                                       target, *HISTORY_WEEKS)


def sor_leadership_by_week(spark, root, target=DAILY_TARGET, threshold=GOAL_PERCENT):
    """Pooled roster compliance per week of the history, with the goal flag."""
    return comp.sor_leadership_by_week(_t(spark, root, "observations"), _t(spark, root, "users"),
                                       target, threshold, *HISTORY_WEEKS)


# ---------------------------------------------------------------- checklist dashboard

def _scoped(spark, root, period=DASHBOARD_PERIOD, as_of=DASHBOARD_AS_OF, week_start=None,
            department_id=None):
    return bbs.scope_checklists(_t(spark, root, "bbs_checklists"), period, as_of=as_of,
                                week_start=week_start, department_id=department_id)


def _facts(spark, root, **scope):
    return bbs.answer_facts(_t(spark, root, "bbs_checklist_answers"), _scoped(spark, root, **scope))


def scope_checklists(spark, root, **scope):
    """Checklists inside the dashboard period (and department, if given)."""
    return _scoped(spark, root, **scope)


def answer_facts(spark, root, **scope):
    """Answers of the period's checklists with the checklist's observer, department, employee and time."""
    return _facts(spark, root, **scope)


def bbs_kpis(spark, root, **scope):
    """Checklists filed in the period and the safe/unsafe answer counts and shares."""
    return bbs.bbs_kpis(_scoped(spark, root, **scope), _t(spark, root, "bbs_checklist_answers"))


def bbs_kpis_by_department(spark, root, **scope):
    """The period's checklist KPIs per checklist department (orphans kept, unnamed)."""
    return bbs.bbs_kpis_by_department(_scoped(spark, root, **scope),
                                      _t(spark, root, "bbs_checklist_answers"),
                                      _t(spark, root, "departments"))


def observer_activity(spark, root):
    """All-time checklists, distinct observers and checklists per observer."""
    return bbs.observer_activity(_t(spark, root, "bbs_checklists"))


def daily_submissions(spark, root, **scope):
    """Checklists per observer per day in the period."""
    return bbs.daily_submissions(_scoped(spark, root, **scope))


def top_unsafe_items(spark, root, k=5, **scope):
    """The k checkpoints most often marked unsafe in the period."""
    return bbs.top_unsafe_items(_facts(spark, root, **scope), _t(spark, root, "bbs_observation_items"), k)


def top_unsafe_employees(spark, root, k=5, **scope):
    """The k employees (by id) with the most unsafe answers in the period."""
    return bbs.top_unsafe_employees(_facts(spark, root, **scope), _t(spark, root, "employees"), k)


def top_safe_rate_employees(spark, root, k=5, **scope):
    """The k employees with the highest safe share in the period."""
    return bbs.top_safe_rate_employees(_facts(spark, root, **scope), _t(spark, root, "employees"), k)


def top_safe_count_employees(spark, root, k=5):
    """All time, the k employees with the most safe answers."""
    return bbs.top_safe_count_employees(_t(spark, root, "bbs_checklist_answers"),
                                        _t(spark, root, "bbs_checklists"),
                                        _t(spark, root, "employees"), k)


def top_unsafe_departments(spark, root, k=5, **scope):
    """The k checklist departments (by id) with the most unsafe answers in the period."""
    return bbs.top_unsafe_departments(_facts(spark, root, **scope), _t(spark, root, "departments"), k)


def unsafe_departments_all_time(spark, root, k=5):
    """All time, the k department names with the most unsafe answers."""
    return bbs.unsafe_departments_all_time(_t(spark, root, "bbs_checklist_answers"),
                                           _t(spark, root, "bbs_checklists"),
                                           _t(spark, root, "departments"), k)


def top_violations_per_employee(spark, root, **scope):
    """For the names of the most unsafe employees, their most frequent unsafe checkpoints."""
    return bbs.top_violations_per_employee(_facts(spark, root, **scope),
                                           _t(spark, root, "employees"),
                                           _t(spark, root, "bbs_observation_items"))


def violation_occurrences(spark, root, **scope):
    """The drill-down rows with the dates and departments where each violation happened."""
    return bbs.violation_occurrences(_facts(spark, root, **scope), _t(spark, root, "employees"),
                                     _t(spark, root, "bbs_observation_items"),
                                     _t(spark, root, "departments"))


def employee_risk_ratio(spark, root):
    """Per employee, unsafe answers against those that the observed checkpoints lead to expect."""
    return bbs.employee_risk_ratio(_t(spark, root, "bbs_checklist_answers"), _t(spark, root, "bbs_checklists"),
                                   _t(spark, root, "employees"))


def unresolved_behaviours(spark, root):
    """Employee and checkpoint pairs whose latest observation was unsafe, with the length of that run."""
    return bbs.unresolved_behaviours(_t(spark, root, "bbs_checklist_answers"), _t(spark, root, "bbs_checklists"),
                                     _t(spark, root, "employees"), _t(spark, root, "bbs_observation_items"))


# ---------------------------------------------------------------- checklist compliance

def bbs_compliance_grid(spark, root, week_start=REPORT_WEEK, daily_target=DAILY_TARGET):
    """Observers active in the week x its six days: count, submitted flag and target flag."""
    return comp.bbs_compliance_grid(_t(spark, root, "bbs_checklists"), week_start, daily_target)


def bbs_observer_compliance(spark, root, week_start=REPORT_WEEK):
    """Per observer active in the week: days with a checklist and the percent of six."""
    return comp.bbs_observer_compliance(_t(spark, root, "bbs_checklists"), week_start)


def bbs_overall_compliance(spark, root, week_start=REPORT_WEEK, threshold=GOAL_PERCENT):
    """Mean of the observers' rounded percents for the week, with the goal flag."""
    return comp.bbs_overall_compliance(
        comp.bbs_observer_compliance(_t(spark, root, "bbs_checklists"), week_start), threshold)


def bbs_compliance_table(spark, root, week_start=REPORT_WEEK):
    """The wide weekly checklist table: one row per active observer with day counts and percent."""
    return comp.bbs_compliance_table(_t(spark, root, "bbs_checklists"), week_start).select(
        F.col("row_number").cast("int").alias("row_number"), "observer", *comp.DAY_NAMES,
        "percent")


# ---------------------------------------------------------------- checklist report

REPORT_FILTER = dict(date_from="2024-01-01", date_to="2024-06-30", department_id=12)


def filter_checklists(spark, root, **filters):
    """Checklists matching the report filters (department, employee, observer, dates)."""
    return bbs.filter_checklists(_t(spark, root, "bbs_checklists"), **(filters or REPORT_FILTER))


def answers_for_checklists(spark, root, **filters):
    """All answers of the checklists matching the report filters."""
    kept = bbs.filter_checklists(_t(spark, root, "bbs_checklists"), **(filters or REPORT_FILTER))
    return bbs.answers_for_checklists(_t(spark, root, "bbs_checklist_answers"), kept)


def checklist_details(spark, root):
    """Checklists with department and employee names, numbered newest first."""
    return bbs.checklist_details(_t(spark, root, "bbs_checklists"), _t(spark, root, "departments"),
                                 _t(spark, root, "employees"))


def checklist_matrix(spark, root):
    """Per checklist and active checkpoint, the latest answer as Safe, Unsafe or '-'."""
    return bbs.checklist_matrix(_t(spark, root, "bbs_checklists"),
                                _t(spark, root, "bbs_checklist_answers"),
                                _t(spark, root, "bbs_observation_items"),
                                _t(spark, root, "departments"), _t(spark, root, "employees"))


def answer_map(spark, root):
    """Per checklist, checkpoint id -> latest answer, for the edit form."""
    return bbs.answer_map(_t(spark, root, "bbs_checklist_answers"))


def list_items(spark, root):
    """Active checkpoints in id order, as offered on a new checklist."""
    return bbs.list_items(_t(spark, root, "bbs_observation_items"))


def search_employees(spark, root, department_id=2, q="ren", limit=10):
    """Employees of a department whose name contains the search text, first matches by name."""
    return bbs.search_employees(_t(spark, root, "employees"), department_id, q, limit)


def employee_directory(spark, root):
    """All employees with their department's name, numbered by id descending."""
    return bbs.employee_directory(_t(spark, root, "employees"), _t(spark, root, "departments"))


def list_departments_by_name(spark, root):
    """Departments in name order for pick lists."""
    return bbs.list_by_name(_t(spark, root, "departments"))


def list_employees_by_name(spark, root):
    """Employees in name order for pick lists."""
    return bbs.list_by_name(_t(spark, root, "employees"), dtype="long")


def list_users_by_name(spark, root):
    """The user roster in name order for pick lists."""
    return bbs.list_by_name(_t(spark, root, "users"), "username")


def available_names(spark, root):
    """Requested new account names (user adds in the admin feed) that are still free."""
    admin = _t(spark, root, "admin_changes")
    candidates = admin.where((F.col("entity") == "user") & (F.col("action") == "add"))
    return bbs.available_names(candidates, _t(spark, root, "users"), _t(spark, root, "bbs_checklists"))


def predict_observation_category(spark, root):
    """Suggested hazard category per report, from a model trained on standard categories."""
    from hazardlens.operators import classify

    return classify.predict_observation_category(
        _t(spark, root, "reviewed_reports"), _t(spark, root, "observations"), LEARN_UNTIL)
