"""The checklist dashboard packed as one document row.

Every part is a small result (a KPI row, top-5 lists, the per-observer
compliance of one week, the drill-down of at most 25 pairs).  Each part is
folded into one value by an aggregate and attached as a scalar subquery, so
the document is one row without any join between the parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.periods import period_bounds
from hazardlens.functions.rounding import pct
from hazardlens.operators import checklists as bbs
from hazardlens.operators import compliance as comp


def _as_list(df: DataFrame, order: list[str], fields: list | None = None):
    """The rows of a small result as a scalar array of structs, in ``order``.

    ``fields`` names the columns to keep, by default all.
    """
    rows = F.array_sort(F.collect_list(F.struct(*order, *[c for c in df.columns if c not in order])))
    if fields:
        rows = F.transform(rows, lambda r: F.struct(*[r[c].alias(c) for c in fields]))
    return df.agg(rows).scalar()


def _as_row(df: DataFrame):
    return df.agg(F.first(F.struct(*df.columns))).scalar()


def bbs_dashboard(chk: DataFrame, ans: DataFrame, items: DataFrame, emp: DataFrame,
                  dept: DataFrame, period: str = "weekly", as_of=None, week_start=None,
                  department_id=None, daily_target: int = 3, k: int = 5,
                  facts: DataFrame | None = None) -> DataFrame:
    """One row: period, KPIs, rankings, drill-down and the observers' compliance.

    ``facts`` may pass in the period's answer facts already computed (and kept).
    """
    start, end = period_bounds(period, as_of=as_of, week_start=week_start)
    scoped = bbs.scope_checklists(chk, period, as_of=as_of, week_start=week_start,
                                  department_id=department_id)
    if facts is None:
        facts = bbs.answer_facts(ans, scoped)
    table = comp.checklist_week_table(chk, period, week_start, as_of, department_id, daily_target)
    per_observer = table.select("observer", *comp.DAY_NAMES, "days", "percent")
    overall = comp.bbs_overall_compliance(per_observer)
    violations = bbs.violation_occurrences(facts, emp, items, dept, k, k)
    spark = chk.sparkSession
    return spark.range(1).select(
        F.lit(period).alias("period"),
        F.lit(start.isoformat()).cast("date").alias("start_date"),
        F.date_sub(F.lit(end.isoformat()).cast("date"), 1).alias("end_date"),
        F.lit(department_id).cast("long").alias("department_id"),
        _as_row(bbs.bbs_kpis(scoped, ans, facts)).alias("kpis"),
        _as_list(bbs.top_unsafe_items(facts, items, k), ["rank"]).alias("top_unsafe_items"),
        _as_list(bbs.top_unsafe_employees(facts, emp, k), ["rank"]).alias("top_unsafe_employees"),
        _as_list(bbs.top_safe_rate_employees(facts, emp, k), ["rank"]).alias("top_safe_rate_employees"),
        _as_list(bbs.top_unsafe_departments(facts, dept, k), ["rank"]).alias("top_unsafe_departments"),
        _as_list(violations.withColumn("place", -F.col("count")), ["employee_name", "place", "label"],
                 violations.columns).alias("violations"),
        _as_list(bbs.daily_submissions(scoped), ["observer", "date"]).alias("daily_submissions"),
        _as_list(per_observer, ["observer"]).alias("observer_compliance"),
        _as_row(overall).alias("overall_compliance"))


def bbs_all_time_dashboard(chk: DataFrame, ans: DataFrame, items: DataFrame, emp: DataFrame,
                           dept: DataFrame, day, k: int = 5) -> DataFrame:
    """One row over the whole history: KPIs, four top-``k`` lists and the submissions of ``day``.

    The answer shares and the items count all answers, also those whose
    checklist is gone; the other rankings need the checklist.
    """
    def top(ranking: DataFrame, *fields: str):
        return _as_list(ranking, ["rank"], list(fields))

    answers = ans.agg(F.count_if(F.col("value") == "safe").alias("safe"),
                      F.count_if(F.col("value") == "unsafe").alias("unsafe"))
    both = F.col("safe") + F.col("unsafe")
    shares = _as_row(answers.select(pct("safe", both, 1).alias("safe"),
                                    pct("unsafe", both, 1).alias("unsafe")))
    activity = _as_row(bbs.observer_activity(chk))
    submitted = bbs.daily_submissions(bbs.scope_checklists(chk, "daily", as_of=day))
    return chk.sparkSession.range(1).select(
        activity["reports"].alias("total_reports"), activity["unique_observers"].alias("unique_observers"),
        activity["avg_per_user"].alias("avg_per_user"),
        shares["safe"].alias("safe_pct"), shares["unsafe"].alias("unsafe_pct"),
        top(bbs.top_unsafe_items(ans, items, k), "label", "count").alias("violated_items"),
        top(bbs.top_unsafe_employees(bbs.answer_facts(ans, chk), emp, k), "name", "count").alias("unsafe_emps"),
        top(bbs.top_safe_count_employees(ans, chk, emp, k).withColumnRenamed("safe", "count"),
            "name", "count").alias("safe_emps"),
        top(bbs.unsafe_departments_all_time(ans, chk, dept, k), "department", "count").alias("unsafe_locations"),
        _as_list(submitted.select("observer", "count"), ["observer"]).alias("daily_submissions"))
