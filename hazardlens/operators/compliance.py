"""Weekly reporting compliance for hazard reports and behaviour checklists.

Two different rules, kept apart on purpose:

* Hazard reports: every roster user should file ``target`` (3) reports on each
  working day, Monday to Saturday.  Leadership compliance pools hits over all
  users and days.
* Checklists: an observer who filed anything in the period should file at
  least one checklist a day; overall compliance is the mean of the observers'
  already rounded percents.  The daily target only flags cells.

Day counts are computed once per (person, day) with map-side partial
aggregation and turned into six columns per person, so no grid of people x days
is built by a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.periods import (WORKING_DAYS, date_literal, monday_col, monday_of,
                                          period_bounds, within_days)
from hazardlens.functions.ranking import ranked
from hazardlens.functions.rounding import pct_int, round_mean_int

DAY_NAMES = ("mon", "tue", "wed", "thu", "fri", "sat")


def _day_columns(rows: DataFrame, who: str, ts_col: str, first_day: dt.date) -> DataFrame:
    """One row per person with the number of their rows on each of the six days from ``first_day``.

    A single aggregation with six conditional counts; the per-task partial
    aggregate keeps a very active person to one row per task in the shuffle.
    """
    offset = F.datediff(F.to_date(ts_col), date_literal(first_day))
    return rows.groupBy(who).agg(*[F.count_if(offset == i).alias(name)
                                   for i, name in enumerate(DAY_NAMES)])


def _days_to_rows(wide: DataFrame, keys: list[str], first_day: dt.date) -> DataFrame:
    """Unpivot the six day columns into (date, count) rows."""
    days = F.array(*[F.struct(F.date_add(date_literal(first_day), i).alias("date"),
                              F.col(name).alias("count"))
                     for i, name in enumerate(DAY_NAMES)])
    return wide.select(*keys, F.inline(days))


def _hits(target: int):
    return sum(F.when(F.col(name) >= target, 1).otherwise(0) for name in DAY_NAMES)


# ---------------------------------------------------------------- hazard reports

def report_day_counts(obs: DataFrame, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    """(generated_by, date, count) of reports in [start, end)."""
    return (obs.where(within_days("timestamp", start, end_exclusive))
            .groupBy("generated_by", F.to_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("count")))


def sor_week_table(obs: DataFrame, users: DataFrame, week_start, target: int = 3) -> DataFrame:
    """Per roster user: user_id, username, mon..sat counts, hits and percent.

    Authors are matched to usernames exactly; reports by authors not on the
    roster and reports on Sunday are ignored.  ``week_start`` snaps back to its
    Monday.
    """
    monday = monday_of(week_start)
    end = monday + dt.timedelta(days=WORKING_DAYS)
    wide = _day_columns(obs.where(within_days("timestamp", monday, end)), "generated_by",
                        "timestamp", monday)
    joined = users.join(wide, users["username"] == wide["generated_by"], "left")
    hits = _hits(target)
    return joined.select(
        users["id"].alias("user_id"), users["username"],
        *[F.coalesce(wide[name], F.lit(0)).cast("long").alias(name) for name in DAY_NAMES]
    ).select("*", hits.cast("int").alias("hits")).withColumn(
        "percent", pct_int("hits", F.lit(WORKING_DAYS)))


def sor_compliance_grid(obs: DataFrame, users: DataFrame, week_start, target: int = 3) -> DataFrame:
    """Every roster user x the six working days: count and hit = count >= target."""
    monday = monday_of(week_start)
    rows = _days_to_rows(sor_week_table(obs, users, monday, target), ["user_id", "username"], monday)
    return rows.select("user_id", "username", "date", "count",
                       (F.col("count") >= target).alias("hit"))


def sor_user_compliance(obs: DataFrame, users: DataFrame, week_start, target: int = 3) -> DataFrame:
    """Per roster user: days meeting the target and the percent of six."""
    return sor_week_table(obs, users, week_start, target).select(
        "user_id", "username", "hits", "percent")


def leadership(week_table: DataFrame, threshold: int = 80) -> DataFrame:
    """Pooled compliance: all hits over users x 6 days, and whether it reaches the threshold."""
    agg = week_table.agg(F.count(F.lit(1)).alias("users"),
                         F.coalesce(F.sum("hits"), F.lit(0)).cast("long").alias("hits"))
    return agg.select("users", "hits",
                      pct_int("hits", F.col("users") * WORKING_DAYS).alias("percent")
                      ).withColumn("met", F.col("percent") >= threshold)


def sor_leadership_compliance(obs: DataFrame, users: DataFrame, week_start, target: int = 3,
                              threshold: int = 80) -> DataFrame:
    return leadership(sor_week_table(obs, users, week_start, target), threshold)


def sor_weekly_compliance(obs: DataFrame, users: DataFrame, week_start, target: int = 3,
                          threshold: int = 80) -> tuple[DataFrame, DataFrame]:
    """(wide table numbered by username then id, pooled leadership row)."""
    table = sor_week_table(obs, users, week_start, target)
    numbered = ranked(table, [F.col("username").asc_nulls_first(), F.col("user_id").asc()],
                      name="row_number")
    return numbered, leadership(table, threshold)


def user_week_hits(obs: DataFrame, target: int = 3) -> DataFrame:
    """(generated_by, week_start, hits) over the whole history, Sundays ignored."""
    days = (obs.groupBy("generated_by", F.to_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("count"))
            .where((F.dayofweek("date") != 1) & (F.col("count") >= target)))
    return days.groupBy("generated_by", monday_col("date").alias("week_start")).agg(
        F.count(F.lit(1)).cast("int").alias("hits"))


def history_weeks(obs: DataFrame):
    """The Mondays from the first to the last reported week, as a scalar array column."""
    span = obs.agg(monday_col(F.min("timestamp")).alias("a"),
                   monday_col(F.max("timestamp")).alias("b"))
    return span.select(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS")).alias("w")).scalar()


def sor_compliance_history(obs: DataFrame, users: DataFrame, target: int = 3,
                           first_week=None, last_week=None) -> DataFrame:
    """Every roster user x every week of the history: hits and percent.

    Weeks run from the Monday of the first report to the Monday of the last
    one unless given.  Each user row is expanded by the week list (a generator,
    not a join) and joined to the per-(author, week) hits.
    """
    if first_week is not None and last_week is not None:
        weeks = F.sequence(date_literal(monday_of(first_week)), date_literal(monday_of(last_week)),
                           F.expr("INTERVAL 7 DAYS"))
    else:
        weeks = history_weeks(obs)
    grid = users.select(F.col("id").alias("user_id"), "username",
                        F.explode(weeks).alias("week_start"))
    hits = user_week_hits(obs, target)
    joined = grid.join(hits, (grid["username"] == hits["generated_by"])
                       & (grid["week_start"] == hits["week_start"]), "left")
    return joined.select(grid["week_start"], "user_id", "username",
                         F.coalesce(hits["hits"], F.lit(0)).cast("int").alias("hits")
                         ).withColumn("percent", pct_int("hits", F.lit(WORKING_DAYS)))


def sor_leadership_by_week(obs: DataFrame, users: DataFrame, target: int = 3, threshold: int = 80,
                           first_week=None, last_week=None) -> DataFrame:
    """Pooled compliance per week of the history.

    Only roster users' hits count; the roster size is a scalar subquery, so
    the result is one aggregate over per-(author, week) hits.
    """
    if first_week is not None and last_week is not None:
        weeks = F.sequence(date_literal(monday_of(first_week)), date_literal(monday_of(last_week)),
                           F.expr("INTERVAL 7 DAYS"))
    else:
        weeks = history_weeks(obs)
    n_users = users.agg(F.count(F.lit(1))).scalar()
    roster_hits = (user_week_hits(obs, target)
                   .join(users.select(F.col("username").alias("generated_by")), "generated_by",
                         "left_semi")
                   .groupBy("week_start").agg(F.sum("hits").cast("long").alias("hits")))
    spine = obs.sparkSession.range(1).select(F.explode(weeks).alias("week_start"))
    per_week = spine.join(roster_hits, "week_start", "left").select(
        "week_start", n_users.alias("users"),
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))
    return per_week.withColumn("percent", pct_int("hits", F.col("users") * WORKING_DAYS)
                               ).withColumn("met", F.col("percent") >= threshold)


# ---------------------------------------------------------------- checklists

def checklist_week_table(chk: DataFrame, period: str = "weekly", week_start=None, as_of=None,
                         department_id=None, daily_target: int = 3) -> DataFrame:
    """Per observer with a checklist in the period: six day counts from the period start.

    For periods longer than a week the six days still start at the period's
    first day, so observers active only later get zeros.
    """
    start, end = period_bounds(period, as_of=as_of, week_start=week_start)
    scoped = chk.where(within_days("date_of_observation", start, end))
    if department_id not in (None, "", 0, "0"):
        scoped = scoped.where(F.col("department_id") == int(department_id))
    wide = _day_columns(scoped, "observer", "date_of_observation", start)
    days = sum(F.when(F.col(n) >= 1, 1).otherwise(0) for n in DAY_NAMES)
    return wide.select("observer", *DAY_NAMES, days.cast("int").alias("days")).withColumn(
        "percent", pct_int("days", F.lit(WORKING_DAYS))).withColumn(
        "_start", date_literal(start))


def bbs_compliance_grid(chk: DataFrame, week_start=None, daily_target: int = 3,
                        period: str = "weekly", as_of=None, department_id=None) -> DataFrame:
    """Active observers x six days: count, hit = count >= 1, meets_target = count >= target."""
    start, _ = period_bounds(period, as_of=as_of, week_start=week_start)
    table = checklist_week_table(chk, period, week_start, as_of, department_id, daily_target)
    rows = _days_to_rows(table, ["observer"], start)
    return rows.select("observer", "date", "count", (F.col("count") >= 1).alias("hit"),
                       (F.col("count") >= daily_target).alias("meets_target"))


def bbs_observer_compliance(chk: DataFrame, week_start=None, period: str = "weekly", as_of=None,
                            department_id=None) -> DataFrame:
    """Per active observer: days with a checklist and the percent of six."""
    return checklist_week_table(chk, period, week_start, as_of, department_id).select(
        "observer", "days", "percent")


def bbs_overall_compliance(per_observer: DataFrame, threshold: int = 80) -> DataFrame:
    """Mean of the observers' rounded percents, rounded again; 0 without observers."""
    agg = per_observer.agg(F.count(F.lit(1)).alias("observers"),
                           F.coalesce(F.sum("percent"), F.lit(0)).cast("long").alias("s"))
    return agg.select("observers", round_mean_int("s", "observers").alias("overall")
                      ).withColumn("met", F.col("overall") >= threshold)


def bbs_compliance_table(chk: DataFrame, week_start=None, period: str = "weekly", as_of=None,
                         department_id=None) -> DataFrame:
    """Wide table: row_number by observer, Monday..Saturday counts and percent."""
    table = checklist_week_table(chk, period, week_start, as_of, department_id).select(
        "observer", *DAY_NAMES, "percent")
    return ranked(table, [F.col("observer").asc_nulls_first()], name="row_number")


def observer_weeks(chk: DataFrame) -> DataFrame:
    """Per observer and week with a checklist on Monday to Saturday: checklists, days with one, and percent of six."""
    day = F.dayofweek("date_of_observation")  # 1 is Sunday
    days = F.bit_count(F.bit_or(F.expr("shiftleft(1, dayofweek(date_of_observation))")))
    return (chk.where(day != 1).groupBy("observer", monday_col("date_of_observation").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("checklists"), days.cast("int").alias("days"))
            .withColumn("percent", pct_int("days", F.lit(WORKING_DAYS))))
