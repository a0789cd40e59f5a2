"""Behaviour-checklist dashboards, rankings, drill-downs and the report matrix.

Answers are a long table (checklist_id, item_id, value, answer_seq).  Counts
see every answer row, repeats included; where one answer per (checklist, item)
is needed, the one with the highest answer_seq wins.  Each query joins only
the dimensions it needs, and joins them before a top-k is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions.periods import period_bounds, within_days
from hazardlens.functions.ranking import ranked, ranked_small
from hazardlens.functions.rounding import div_round, pct, ratio_sort_key
from hazardlens.functions.text import given, like_escape, upper_first

SAFE, UNSAFE = "safe", "unsafe"


# ---------------------------------------------------------------- scope and filters

def scope_checklists(chk: DataFrame, period: str = "daily", as_of=None, week_start=None,
                     department_id=None, end_at_midnight: bool = False) -> DataFrame:
    """Checklists inside a dashboard period (whole days), optionally of one department."""
    start, end = period_bounds(period, as_of=as_of, week_start=week_start)
    scoped = chk.where(within_days("date_of_observation", start, end, end_at_midnight))
    if given(department_id):
        scoped = scoped.where(F.col("department_id") == int(department_id))
    return scoped


def filter_checklists(chk: DataFrame, department_id=None, employee_id=None, observer=None,
                      date_from=None, date_to=None) -> DataFrame:
    """Checklists matching the given filters; a filter of None, '' or 0 is not given.

    The department is the checklist's own.  date_to includes its whole day.
    """
    import datetime as dt

    from hazardlens.functions.periods import as_date, ts_literal

    cond = F.lit(True)
    if given(department_id):
        cond = cond & (F.col("department_id") == int(department_id))
    if given(employee_id):
        cond = cond & (F.col("employee_id") == int(employee_id))
    if given(observer):
        cond = cond & (F.col("observer") == F.lit(str(observer)))
    if given(date_from):
        cond = cond & (F.col("date_of_observation") >= ts_literal(date_from))
    if given(date_to):
        cond = cond & (F.col("date_of_observation")
                       < ts_literal(as_date(date_to) + dt.timedelta(days=1)))
    return chk.where(cond)


def answer_facts(ans: DataFrame, chk: DataFrame) -> DataFrame:
    """Answers of the given checklists with the checklist's observer, department, employee, time.

    Answers of unknown checklists drop out; orphan ids are kept as stored.
    """
    return ans.join(chk.withColumnRenamed("id", "checklist_id"), "checklist_id").select(
        "answer_seq", "checklist_id", "item_id", "value", "observer", "department_id",
        "employee_id", "date_of_observation")


def answers_for_checklists(ans: DataFrame, chk: DataFrame) -> DataFrame:
    """Answers belonging to a set of checklists (semi join, every repeat kept)."""
    return ans.join(chk.select(F.col("id").alias("checklist_id")), "checklist_id", "left_semi")


# ---------------------------------------------------------------- KPIs

def _safe_unsafe() -> list[Column]:
    return [F.count_if(F.col("value") == SAFE).alias("safe"),
            F.count_if(F.col("value") == UNSAFE).alias("unsafe")]


def bbs_kpis(scoped_chk: DataFrame, ans: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """One row: checklists in scope (with or without answers), safe and unsafe answers and shares.

    ``facts`` may pass in these checklists' answer facts already computed.
    """
    reports = scoped_chk.agg(F.count(F.lit(1))).scalar()
    counts = (answer_facts(ans, scoped_chk) if facts is None else facts).agg(*_safe_unsafe())
    both = F.col("safe") + F.col("unsafe")
    return counts.select(reports.alias("total_reports"), "safe", "unsafe",
                         pct("safe", both, 1).alias("safe_pct"),
                         pct("unsafe", both, 1).alias("unsafe_pct"))


def bbs_kpis_by_department(scoped_chk: DataFrame, ans: DataFrame, dept: DataFrame) -> DataFrame:
    """The KPIs per checklist department; orphan departments get a NULL name."""
    reports = scoped_chk.groupBy("department_id").agg(F.count(F.lit(1)).alias("total_reports"))
    counts = answer_facts(ans, scoped_chk).groupBy("department_id").agg(*_safe_unsafe())
    names = dept.select(F.col("id").alias("department_id"), F.col("name").alias("department"))
    both = F.coalesce("safe", F.lit(0)) + F.coalesce("unsafe", F.lit(0))
    return (reports.join(counts, "department_id", "left").join(names, "department_id", "left")
            .select("department_id", "department", "total_reports",
                    F.coalesce("safe", F.lit(0)).alias("safe"),
                    F.coalesce("unsafe", F.lit(0)).alias("unsafe"),
                    pct(F.coalesce("safe", F.lit(0)), both, 1).alias("safe_pct"),
                    pct(F.coalesce("unsafe", F.lit(0)), both, 1).alias("unsafe_pct")))


def observer_activity(chk: DataFrame) -> DataFrame:
    """One row: checklists, distinct observers (exact) and reports per observer."""
    agg = chk.agg(F.count(F.lit(1)).alias("reports"),
                  F.count_distinct("observer").alias("unique_observers"))
    return agg.select("reports", "unique_observers",
                      div_round("reports", "unique_observers", 2).alias("avg_per_user"))


def daily_submissions(scoped_chk: DataFrame) -> DataFrame:
    """Checklists per (observer, calendar day)."""
    return (scoped_chk.groupBy("observer", F.to_date("date_of_observation").alias("date"))
            .agg(F.count(F.lit(1)).alias("count")))


# ---------------------------------------------------------------- rankings

def _top(df: DataFrame, order: list, k: int, columns: list) -> DataFrame:
    return ranked_small(df.orderBy(*order).limit(k), order).select("rank", *columns)


def top_unsafe_items(facts: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """The k items with most unsafe answers; unknown items drop out, inactive ones count."""
    counts = (facts.where(F.col("value") == UNSAFE).groupBy("item_id")
              .agg(F.count(F.lit(1)).alias("count")))
    named = counts.join(items.select(F.col("id").alias("item_id"), "label"), "item_id")
    return _top(named, [F.desc("count"), F.asc("item_id")], k, ["item_id", "label", "count"])


def top_unsafe_employees(facts: DataFrame, emp: DataFrame, k: int = 5) -> DataFrame:
    """The k employees (by id) with most unsafe answers; unknown employees drop out."""
    counts = (facts.where(F.col("value") == UNSAFE).groupBy("employee_id")
              .agg(F.count(F.lit(1)).alias("count")))
    named = counts.join(emp.select(F.col("id").alias("employee_id"), "name"), "employee_id")
    return _top(named, [F.desc("count"), F.asc("employee_id")], k, ["employee_id", "name", "count"])


def top_safe_rate_employees(facts: DataFrame, emp: DataFrame, k: int = 5) -> DataFrame:
    """The k employees with the highest safe share, ordered before rounding.

    The share is ordered by an exact decimal key, so equal fractions tie (and
    fall to answers, then id) and different ones never do.
    """
    counts = facts.groupBy("employee_id").agg(F.count(F.lit(1)).alias("answers"),
                                              F.count_if(F.col("value") == SAFE).alias("safe"))
    named = (counts.where(F.col("answers") > 0)
             .join(emp.select(F.col("id").alias("employee_id"), "name"), "employee_id")
             .withColumn("_ratio", ratio_sort_key("safe", "answers")))
    order = [F.desc("_ratio"), F.desc("answers"), F.asc("employee_id")]
    top = _top(named, order, k, ["employee_id", "name", "answers", "safe"])
    return top.withColumn("safe_rate", pct("safe", "answers", 1))


def top_safe_count_employees(ans: DataFrame, chk: DataFrame, emp: DataFrame, k: int = 5) -> DataFrame:
    """All time, the k employees with most safe answers (zero counts qualify).

    Answers are first counted per checklist (map-side partial counts), so the
    join to checklists carries one row per checklist instead of one per answer.
    """
    per_checklist = ans.groupBy("checklist_id").agg(
        F.count_if(F.col("value") == SAFE).alias("n"))
    counts = (per_checklist.join(chk.select(F.col("id").alias("checklist_id"), "employee_id"),
                                 "checklist_id")
              .groupBy("employee_id").agg(F.sum("n").cast("long").alias("safe")))
    named = counts.join(emp.select(F.col("id").alias("employee_id"), "name"), "employee_id")
    return _top(named, [F.desc("safe"), F.asc("employee_id")], k, ["employee_id", "name", "safe"])


def top_unsafe_departments(facts: DataFrame, dept: DataFrame, k: int = 5) -> DataFrame:
    """The k checklist departments (by id) with most unsafe answers; orphans drop out."""
    counts = (facts.where(F.col("value") == UNSAFE).groupBy("department_id")
              .agg(F.count(F.lit(1)).alias("count")))
    named = counts.join(dept.select(F.col("id").alias("department_id"),
                                    F.col("name").alias("department")), "department_id")
    return _top(named, [F.desc("count"), F.asc("department_id")], k,
                ["department_id", "department", "count"])


def unsafe_departments_all_time(ans: DataFrame, chk: DataFrame, dept: DataFrame,
                                k: int = 5) -> DataFrame:
    """All time, the k department names with most unsafe answers (ids sharing a name merge).

    Unsafe answers are counted per checklist, then per department id, so the
    join to checklists carries one row per checklist and names are attached
    to one row per department.
    """
    per_checklist = (ans.where(F.col("value") == UNSAFE).groupBy("checklist_id")
                     .agg(F.count(F.lit(1)).alias("n")))
    per_id = (per_checklist.join(chk.select(F.col("id").alias("checklist_id"), "department_id"),
                                 "checklist_id")
              .groupBy("department_id").agg(F.sum("n").cast("long").alias("n")))
    named = per_id.join(dept.select(F.col("id").alias("department_id"),
                                    F.col("name").alias("department")), "department_id")
    per_name = named.groupBy("department").agg(F.sum("n").cast("long").alias("count"))
    return _top(per_name, [F.desc("count"), F.col("department").asc_nulls_first()], k,
                ["department", "count"])


def _top_name_ids(facts: DataFrame, emp: DataFrame, k: int) -> DataFrame:
    """(employee_id, employee_name) of every employee sharing a name with the k most unsafe.

    Namesakes merge in the drill-down, so all ids carrying those names are
    kept; the result is small and lets the facts be filtered by id before any
    other join.
    """
    names = top_unsafe_employees(facts, emp, k).select(F.col("name").alias("employee_name")).distinct()
    return (emp.select(F.col("id").alias("employee_id"), F.col("name").alias("employee_name"))
            .join(names, "employee_name", "left_semi"))


def _unsafe_of(facts: DataFrame, ids: DataFrame, items: DataFrame) -> DataFrame:
    return (facts.where(F.col("value") == UNSAFE).join(ids, "employee_id")
            .join(items.select(F.col("id").alias("item_id"), "label"), "item_id"))


def _ranked_violations(unsafe: DataFrame, m: int) -> DataFrame:
    """(employee_name, label, count, rank) of the ``m`` most frequent labels per name."""
    counts = unsafe.groupBy("employee_name", "label").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("employee_name").orderBy(F.desc("count"), F.col("label").asc_nulls_first())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= m)


def top_violations_per_employee(facts: DataFrame, emp: DataFrame, items: DataFrame,
                                k: int = 5, m: int = 5) -> DataFrame:
    """For the names of the k most unsafe employees, their m most frequent unsafe item labels.

    Namesakes merge and items sharing a label merge.
    """
    unsafe = _unsafe_of(facts, _top_name_ids(facts, emp, k), items)
    return _ranked_violations(unsafe, m).select("employee_name", "rank", "label", "count")


def violation_occurrences(facts: DataFrame, emp: DataFrame, items: DataFrame, dept: DataFrame,
                          k: int = 5, m: int = 5) -> DataFrame:
    """Each drill-down (name, label) row with when and in which departments it happened.

    Only checklists whose department exists are listed, so a list can be
    shorter than the count.  Lists are gathered for the labels that stay, at
    most k x m of them.  Departments keep their first-seen order.
    """
    unsafe = _unsafe_of(facts, _top_name_ids(facts, emp, k), items)
    top = _ranked_violations(unsafe, m)
    kept = top.select(F.col("employee_name").alias("_name"), F.col("label").alias("_label"))
    same = F.col("employee_name").eqNullSafe(F.col("_name")) & F.col("label").eqNullSafe(F.col("_label"))
    lists = (unsafe.join(kept, same, "left_semi")
             .join(dept.select(F.col("id").alias("department_id"), F.col("name").alias("department")), "department_id")
             .groupBy(F.col("employee_name").alias("_name"), F.col("label").alias("_label"))
             .agg(F.array_sort(F.collect_list(F.struct(F.col("date_of_observation").alias("date"), "department")))
                  .alias("_found")))
    nothing = F.array().cast(lists.schema["_found"].dataType)
    occurrences = F.coalesce("_found", nothing)
    return top.join(lists, same, "left").select(
        "employee_name", "label", "count", occurrences.alias("occurrences"),
        F.transform(occurrences, lambda o: o["date"]).alias("dates"),
        F.array_distinct(F.transform(occurrences, lambda o: o["department"])).alias("departments"))


# ---------------------------------------------------------------- report matrix

def checklist_details(chk: DataFrame, dept: DataFrame, emp: DataFrame) -> DataFrame:
    """Checklists with department and employee names, numbered newest first; orphans drop out."""
    joined = (chk.join(dept.select(F.col("id").alias("department_id"),
                                   F.col("name").alias("department_name")), "department_id")
              .join(emp.select(F.col("id").alias("employee_id"),
                               F.col("name").alias("employee_name")), "employee_id")
              .select("id", "observer", "department_id", "department_name", "employee_id",
                      "employee_name", "date_of_observation"))
    return ranked(joined, [F.desc("date_of_observation"), F.desc("id")], name="row_number",
                  dtype="long")


def latest_answers(ans: DataFrame) -> DataFrame:
    """One answer per (checklist, item): the value with the highest answer_seq."""
    return ans.groupBy("checklist_id", "item_id").agg(F.max_by("value", "answer_seq").alias("value"))


def active_item_ids(items: DataFrame):
    """The active item ids in id order as a scalar array (the item table is a small dimension)."""
    return items.where(F.col("is_active")).agg(F.sort_array(F.collect_list("id"))).scalar()


def checklist_matrix(chk: DataFrame, ans: DataFrame, items: DataFrame, dept: DataFrame,
                     emp: DataFrame) -> DataFrame:
    """(checklist, active item, cell) with cell 'Safe', 'Unsafe' or '-'.

    Each kept checklist is expanded by the active item list (a generator over
    a scalar subquery, not a join), then left-joined to the latest answers.
    """
    kept = (chk.join(dept.select(F.col("id").alias("department_id")), "department_id", "left_semi")
                .join(emp.select(F.col("id").alias("employee_id")), "employee_id", "left_semi"))
    cells = kept.select(F.col("id").alias("checklist_id"),
                        F.explode(active_item_ids(items)).alias("item_id"))
    latest = latest_answers(ans.join(items.where(F.col("is_active")).select(
        F.col("id").alias("item_id")), "item_id", "left_semi"))
    return (cells.join(latest, ["checklist_id", "item_id"], "left")
            .select("checklist_id", "item_id",
                    F.coalesce(upper_first("value"), F.lit("-")).alias("cell")))


def answer_map(ans: DataFrame) -> DataFrame:
    """Per checklist, item_id -> latest value for every answered item (inactive ones too)."""
    return (latest_answers(ans).groupBy("checklist_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("item_id", "value"))).alias("answers")))


def checklist_report(chk: DataFrame, ans: DataFrame, items: DataFrame, dept: DataFrame,
                     emp: DataFrame, **filters) -> DataFrame:
    """The checklist report rows: number, date text, names and one cell per active item.

    cells holds one entry per active item in id order.
    """
    kept = filter_checklists(chk, **filters)
    details = checklist_details(kept, dept, emp)
    # Only the report's own checklists have their answers aggregated.
    own = ans.join(kept.select(F.col("id").alias("checklist_id")), "checklist_id", "left_semi")
    matrix = checklist_matrix(kept, own, items, dept, emp)
    cells = (matrix.groupBy("checklist_id")
             .agg(F.array_sort(F.collect_list(F.struct("item_id", "cell"))).alias("c"))
             .select("checklist_id", F.transform("c", lambda x: x["cell"]).alias("cells")))
    no_items = F.array().cast("array<string>")
    return (details.join(cells, details["id"] == cells["checklist_id"], "left")
            .select(F.col("row_number").cast("int").alias("row_number"),
                    details["id"].alias("checklist_id"),
                    F.date_format("date_of_observation", "dd MMM yyyy, HH:mm").alias("Date"),
                    F.col("observer").alias("Observer"),
                    F.col("department_name").alias("Department"),
                    F.col("employee_name").alias("Employee"),
                    F.coalesce("cells", no_items).alias("cells")))


# ---------------------------------------------------------------- dimensions

def list_items(items: DataFrame, active_only: bool = True) -> DataFrame:
    """Checkpoints in id order (active ones only by default)."""
    kept = items.where(F.col("is_active")) if active_only else items
    return ranked(kept.select("id", "label"), [F.asc("id")], name="position")


def search_employees(emp: DataFrame, department_id, q: str = "", limit: int = 10) -> DataFrame:
    """Employees of a department whose name contains q, ignoring case; first ``limit`` by name.

    '%' and '_' in q act as wildcards.  A department id <= 0 gives no rows.
    """
    dep = int(department_id) if department_id not in (None, "") else 0
    cond = F.col("department_id") == dep
    if dep <= 0:
        cond = F.lit(False)
    if q:
        cond = cond & F.col("name").ilike(f"%{like_escape(q)}%")
    order = [F.col("name").asc_nulls_first(), F.asc("id")]
    return ranked_small(emp.where(cond).select("id", "name").orderBy(*order).limit(limit), order,
                        name="position")


def employee_directory(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """All employees with their department's name (NULL when missing), numbered by id descending."""
    joined = emp.join(dept.select(F.col("id").alias("department_id"),
                                  F.col("name").alias("department_name")), "department_id", "left")
    out = joined.select("id", "name", "department_id", "department_name")
    return ranked(out, [F.desc("id")], name="position", dtype="long")


def list_by_name(dim: DataFrame, name_col: str = "name", dtype: str = "int") -> DataFrame:
    """(position, id, name) in binary name order, then id."""
    return ranked(dim.select("id", name_col), [F.col(name_col).asc_nulls_first(), F.asc("id")],
                  name="position", dtype=dtype)


def available_names(candidates: DataFrame, users: DataFrame, chk: DataFrame) -> DataFrame:
    """Candidate names used neither as a username nor as a checklist observer (exact).

    Observers are reduced to distinct names (map-side) before the anti join,
    so the checklist table is not shuffled row by row.
    """
    c = candidates.select("name").where(F.col("name").isNotNull() & (F.col("name") != "")).distinct()
    observers = chk.select(F.col("observer").alias("name")).distinct()
    return (c.join(users.select(F.col("username").alias("name")), "name", "left_anti")
            .join(observers, "name", "left_anti"))


def scoped_dashboard_bounds(period: str, as_of=None, week_start=None):
    """The (first day, day after) of a dashboard period, for document headers."""
    return period_bounds(period, as_of=as_of, week_start=week_start)


# ---------------------------------------------------------------- coaching

def _judged_answers(ans: DataFrame, chk: DataFrame) -> DataFrame:
    """Answers that are exactly safe or unsafe, with their checklist's employee and time."""
    return (ans.where(F.col("value").isin("safe", UNSAFE))
            .join(chk.select(F.col("id").alias("checklist_id"), "employee_id", "date_of_observation"),
                  "checklist_id"))


def employee_risk_ratio(ans: DataFrame, chk: DataFrame, emp: DataFrame) -> DataFrame:
    """Per employee: unsafe answers against those expected from the checkpoints they were observed on.

    A checkpoint's rate is the unsafe share of all its answers.  An employee's
    ``expected`` adds up the rates of their answers, so ``ratio`` is above 1 only
    for who is unsafe more often than others on the same checkpoints.  Answers
    are counted per employee and checkpoint first, which leaves little to shuffle
    for a much-observed employee or a common checkpoint.
    """
    pairs = _judged_answers(ans, chk).groupBy("employee_id", "item_id").agg(
        F.count(F.lit(1)).alias("answers"), F.count_if(F.col("value") == UNSAFE).alias("unsafe"))
    rates = pairs.groupBy("item_id").agg((F.sum("unsafe") / F.sum("answers")).alias("rate"))
    sums = pairs.join(rates, "item_id").groupBy("employee_id").agg(
        F.sum("answers").alias("answers"), F.sum("unsafe").alias("unsafe"),
        F.sum(F.col("answers") * F.col("rate")).alias("expected"))
    return (emp.select(F.col("id").alias("employee_id"), "name").join(sums, "employee_id")
            .select("employee_id", "name", "answers", "unsafe", "expected",
                    F.when(F.col("expected") > 0, F.col("unsafe") / F.col("expected")).alias("ratio")))


def unresolved_behaviours(ans: DataFrame, chk: DataFrame, emp: DataFrame, items: DataFrame) -> DataFrame:
    """Employee and active checkpoint pairs last observed unsafe, since when and how many times in a row.

    Observations are ordered by their checklist's time, then by answer.  The
    run that is still open is what follows a pair's last safe answer, so two
    aggregations find it and no pair's answers are ever sorted in one task.
    """
    pair = ["employee_id", "item_id"]
    active = items.where("is_active").select(F.col("id").alias("item_id"), "label")
    facts = _judged_answers(ans.join(active, "item_id", "left_semi"), chk)
    at = F.struct("date_of_observation", "answer_seq")
    safe = facts.where(F.col("value") == "safe").groupBy(*pair).agg(F.max(at).alias("last_safe"))
    still_open = facts.where(F.col("value") == UNSAFE).join(safe, pair, "left").where(
        F.col("last_safe").isNull() | (at > F.col("last_safe")))
    runs = still_open.groupBy(*pair).agg(F.min("date_of_observation").alias("since"),
                                         F.count(F.lit(1)).alias("times"))
    return (runs.join(emp.select(F.col("id").alias("employee_id"), "name"), "employee_id")
            .join(active, "item_id").select(*pair, "name", "label", "since", "times"))
