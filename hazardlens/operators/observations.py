"""Hazard-report (observation) lists, counts and dashboards.

Text comparisons are exact (binary): 'Closed', 'closed' and 'Closed ' are
different values, and NULL and '' are different groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.periods import as_date
from hazardlens.functions.ranking import positions_within, ranked, ranked_small
from hazardlens.functions.rounding import pct
from hazardlens.functions.text import given

OPEN, CLOSED = "Open", "Closed"
UNSAFE_ACT, UNSAFE_CONDITION = "Unsafe Act", "Unsafe Condition"

# Text filters accepted by filter_observations, in the order of the list page.
TEXT_FILTERS = ("category", "observation_type", "location", "status", "assign_to",
                "generated_by", "description")


def observation_filter(category=None, observation_type=None, location=None, status=None,
                       assign_to=None, start_date=None, end_date=None, generated_by=None,
                       description=None) -> Column:
    """Conjunction of the given equality filters and a whole-day date range."""
    values = dict(category=category, observation_type=observation_type, location=location,
                  status=status, assign_to=assign_to, generated_by=generated_by,
                  description=description)
    cond = F.lit(True)
    for name in TEXT_FILTERS:
        if given(values[name]):
            cond = cond & (F.col(name) == F.lit(str(values[name])))
    if given(start_date):
        cond = cond & (F.col("timestamp") >= F.lit(f"{as_date(start_date)} 00:00:00")
                       .cast("timestamp_ntz"))
    if given(end_date):
        day_after = as_date(end_date) + dt.timedelta(days=1)
        cond = cond & (F.col("timestamp") < F.lit(f"{day_after} 00:00:00").cast("timestamp_ntz"))
    return cond


def filter_observations(obs: DataFrame, **filters) -> DataFrame:
    """Reports matching every given filter; the range includes the whole last day."""
    return obs.where(observation_filter(**filters))


def observations_by_id(obs: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Current rows of the reports whose id is in ``ids`` (each report once)."""
    keys = ids.select(F.col(id_col).alias("id"))
    return obs.join(keys, "id", "left_semi")


def reports_named(obs: DataFrame, *ids: int) -> DataFrame:
    """The reports with the given few ids, as a page or form opens them.

    The ids reach the Parquet scan, which skips row groups without them in
    tables written by ``cluster_tables``.
    """
    return obs.where(F.col("id").isin(*ids))


def observation_report_rows(obs: DataFrame, *kept: str) -> DataFrame:
    """Display rows with placeholder text for empty fields, and the ``kept`` columns as stored."""
    def blank(c):
        return F.col(c).isNull() | (F.col(c) == "")

    return obs.select(
        "id", "timestamp", "category", "observation_type", "location", "description",
        F.when(blank("corrective_actions"), F.lit("No corrective action specified"))
        .otherwise(F.col("corrective_actions")).alias("corrective_actions"),
        F.when(blank("initial_image_data_url"), F.lit("No photo"))
        .otherwise(F.col("initial_image_data_url")).alias("before_photo"),
        F.when(blank("corrective_photo_data_url"), F.lit("No photo"))
        .otherwise(F.col("corrective_photo_data_url")).alias("after_photo"),
        F.coalesce("assign_to", F.lit("")).alias("assign_to"),
        F.coalesce("generated_by", F.lit("")).alias("generated_by"),
        "status", *kept)


def comment_counts(obs: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments per report, 0 when none; comments on unknown reports are ignored.

    Comments are pre-aggregated per report (map-side partial counts), so a
    report with a very long thread costs one row in the shuffle per task.
    """
    counts = comments.groupBy(F.col("observation_id").alias("id")).agg(
        F.count(F.lit(1)).alias("comment_count"))
    return (obs.select("id").join(counts, "id", "left")
            .select("id", F.coalesce("comment_count", F.lit(0)).cast("long").alias("comment_count")))


def _status_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("status") == OPEN).alias("open"),
            F.count_if(F.col("status") == CLOSED).alias("closed")]


def _ontime() -> Column:
    return F.count_if((F.col("status") == CLOSED)
                      & (F.to_date("timestamp") <= F.col("due_date"))).alias("ontime")


def observation_summary(obs: DataFrame) -> DataFrame:
    """One row: total, open, closed, unsafe acts and conditions, closure rate."""
    agg = obs.agg(*_status_counts(),
                  F.count_if(F.col("observation_type") == UNSAFE_ACT).alias("unsafe_acts"),
                  F.count_if(F.col("observation_type") == UNSAFE_CONDITION)
                  .alias("unsafe_conditions"))
    return agg.select("total", "open", "closed", "unsafe_acts", "unsafe_conditions",
                      pct("closed", "total", 2).alias("closure_rate"))


def observation_kpis(obs: DataFrame) -> DataFrame:
    """One row: counts, closure rate and on-time closure rate (report date <= due date)."""
    agg = obs.agg(*_status_counts(), _ontime())
    return agg.select("total", "open", "closed", "ontime",
                      pct("closed", "total", 2).alias("total_closure_rate"),
                      pct("ontime", "closed", 2).alias("ontime_closure_rate"))


def observation_kpis_by_month(obs: DataFrame) -> DataFrame:
    """The KPIs per calendar month of the reported time."""
    month = F.trunc(F.to_date("timestamp"), "month").alias("month")
    agg = obs.groupBy(month).agg(*_status_counts(), _ontime())
    return agg.select("month", "total", "open", "closed", "ontime",
                      pct("closed", "total", 2).alias("closure_rate"),
                      pct("ontime", "closed", 2).alias("ontime_rate"))


def count_by(obs: DataFrame, column: str) -> DataFrame:
    """Reports per distinct value of ``column``, ranked by count then value (NULL first)."""
    counts = obs.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return ranked(counts, [F.desc("count"), F.col(column).asc_nulls_first()])


def count_by_category(obs: DataFrame) -> DataFrame:
    return count_by(obs, "category")


def count_by_location(obs: DataFrame) -> DataFrame:
    return count_by(obs, "location")


def count_by_reporter(obs: DataFrame) -> DataFrame:
    return count_by(obs, "generated_by")


def count_by_type(obs: DataFrame) -> DataFrame:
    return count_by(obs, "observation_type")


def top_reporters(obs: DataFrame, k: int = 5) -> DataFrame:
    """The k authors with most reports; ties by author ascending."""
    counts = obs.groupBy("generated_by").agg(F.count(F.lit(1)).alias("count"))
    order = [F.desc("count"), F.col("generated_by").asc_nulls_first()]
    return ranked_small(counts.orderBy(*order).limit(k), order)


def location_status(obs: DataFrame) -> DataFrame:
    """Open and closed reports per location (all locations, zeros included)."""
    return obs.groupBy("location").agg(
        F.count_if(F.col("status") == OPEN).alias("open"),
        F.count_if(F.col("status") == CLOSED).alias("closed"))


def status_share(obs: DataFrame) -> DataFrame:
    """Open and Closed as a percent of open + closed (other statuses ignored)."""
    agg = obs.agg(F.count_if(F.col("status") == OPEN).alias("o"),
                  F.count_if(F.col("status") == CLOSED).alias("c"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit(OPEN).alias("status"), F.col("o").alias("count"),
                 pct("o", F.col("o") + F.col("c"), 1).alias("share")),
        F.struct(F.lit(CLOSED).alias("status"), F.col("c").alias("count"),
                 pct("c", F.col("o") + F.col("c"), 1).alias("share")))))


FACETS = ("location", "category", "assign_to", "description")


def filter_options(obs: DataFrame) -> DataFrame:
    """Distinct non-empty values of the four filter facets, as (facet, value)."""
    long = obs.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("facet"), F.col(f).alias("value")) for f in FACETS])))
    return long.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()


def _page(df: DataFrame, limit: int, offset: int, columns) -> DataFrame:
    """Rows offset+1 .. offset+limit of ``df`` newest first, with their 1-based rank (long)."""
    page = df.orderBy(*newest_first()).offset(offset).limit(limit).select(*columns)
    numbered = ranked_small(page, newest_first(), dtype="long")
    return numbered.select((F.col("rank") + F.lit(offset)).alias("rank"), *columns)


def _check_paging(limit: int, offset: int) -> None:
    if limit < 1 or offset < 0:
        raise ValueError(f"limit must be >= 1 and offset >= 0, got limit={limit} offset={offset}")


def newest_first() -> list[Column]:
    """Report order of the lists: newest reported time first, then highest id."""
    return [F.desc("timestamp"), F.desc("id")]


def page_observations(obs: DataFrame, limit: int = 16, offset: int = 0,
                      columns=("id", "timestamp", "category", "observation_type", "location",
                               "status", "generated_by")) -> DataFrame:
    """One page of reports, newest first, with total, page and total_pages.

    The page is a top-(offset+limit) kept per task and merged in one place,
    not a full sort; the total is a scalar subquery over the same input.
    """
    _check_paging(limit, offset)
    total = obs.agg(F.count(F.lit(1))).scalar()
    return _page(obs, limit, offset, columns).select(
        F.col("rank").cast("long").alias("rank"), *columns,
        total.alias("total"),
        F.lit(offset // limit + 1).cast("int").alias("page"),
        F.ceil(total / F.lit(limit)).cast("long").alias("total_pages"))


def page_starts(obs: DataFrame, limit: int = 16) -> DataFrame:
    """(page, timestamp, id): the first report of every page of the list, newest first.

    With it ``observations_from`` opens any page without going through those before.
    """
    _check_paging(limit, 0)
    numbered = ranked(obs.select("timestamp", "id"), newest_first(), dtype="long")
    return (numbered.where((F.col("rank") - 1) % limit == 0)
            .select(F.expr(f"(rank - 1) div {limit} + 1").alias("page"), "timestamp", "id"))


def observations_from(obs: DataFrame, timestamp: dt.datetime | None, id: int, limit: int = 16) -> DataFrame:
    """The report with this time and id and those after it in the list, ``limit`` in all.

    Only a top-``limit`` is kept per task, however deep in the list, and tables
    sorted by time skip newer row groups.  Reports without a time come last.
    """
    _check_paging(limit, 0)
    at = F.lit(timestamp).cast("timestamp_ntz")
    time, here = F.col("timestamp"), F.col("id") <= id
    rest = time.isNull() & here if timestamp is None else (time < at) | ((time == at) & here) | time.isNull()
    return obs.where(rest).orderBy(*newest_first()).limit(limit)


PAGE_COLUMNS = ("id", "timestamp", "category", "observation_type", "location", "description",
                "assign_to", "status", "generated_by")


def observation_report_page(obs: DataFrame, comments: DataFrame, limit: int = 16, offset: int = 0,
                            **filters) -> tuple[DataFrame, DataFrame]:
    """The report list page: (rows of one page, summary counts of the filtered set).

    Comments are counted only for the ids on the returned page (a semi join
    against at most ``limit`` ids).
    """
    _check_paging(limit, offset)
    matching = filter_observations(obs, **filters)
    total = matching.agg(F.count(F.lit(1))).scalar()
    page = _page(matching, limit, offset, PAGE_COLUMNS)
    page_ids = page.select("id")
    counts = (comments.join(page_ids.withColumnRenamed("id", "observation_id"),
                            "observation_id", "left_semi")
              .groupBy(F.col("observation_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("comment_count")))
    rows = page.join(counts, "id", "left").select(
        F.col("rank").cast("int").alias("rank"), *PAGE_COLUMNS,
        F.coalesce("comment_count", F.lit(0)).cast("long").alias("comment_count"),
        total.alias("total"),
        F.lit(offset // limit + 1).cast("int").alias("page"),
        F.ceil(total / F.lit(limit)).cast("int").alias("total_pages"))
    return rows, observation_summary(matching)


def comment_threads(obs: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments of existing reports, numbered oldest first within each report."""
    from hazardlens.functions.ranking import positions_within

    kept = comments.join(obs.select(F.col("id").alias("observation_id")), "observation_id",
                         "left_semi")
    return positions_within(
        kept, ["observation_id"],
        [F.col("created_at").asc(), F.col("user").asc_nulls_first(),
         F.col("comment_text").asc_nulls_first()])


def _sorted_pairs(key_col: str, counts) -> Column:
    """array<struct<key,count>> ordered by count descending, then key ascending, NULL first."""
    return F.array_sort(
        counts,
        lambda a, b: F.when(a["count"] > b["count"], -1).when(a["count"] < b["count"], 1)
        .when(a["key"].isNull() & b["key"].isNull(), 0)
        .when(a["key"].isNull(), -1).when(b["key"].isNull(), 1)
        .when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0))


def sor_dashboard(obs: DataFrame) -> DataFrame:
    """The all-time dashboard as one row: KPIs and the five breakdowns.

    One scan and one aggregation: the four breakdowns and the global totals are
    grouping sets of a single aggregate, so the table is read once.  The lists
    hold one entry per distinct value, so the document grows with the number of
    categories, locations, authors and types, not with the number of reports.
    """
    facets = ["category", "location", "generated_by", "observation_type"]
    cube = (obs.select(*facets, "status", "timestamp", "due_date")
            .groupingSets([[f] for f in facets] + [[]], *facets)
            .agg(F.count(F.lit(1)).alias("count"),
                 F.count_if(F.col("status") == OPEN).alias("open"),
                 F.count_if(F.col("status") == CLOSED).alias("closed"),
                 _ontime(),
                 F.grouping_id().alias("gid")))
    # grouping_id bits follow the facet order: a set grouping one facet leaves
    # every other bit set.
    full = (1 << len(facets)) - 1

    def gid_of(f):
        return full ^ (1 << (len(facets) - 1 - facets.index(f)))

    def pairs(f):
        return F.collect_list(F.when(F.col("gid") == gid_of(f),
                                     F.struct(F.col(f).alias("key"), F.col("count"))))

    doc = cube.agg(
        F.max(F.when(F.col("gid") == full, F.col("count"))).alias("total"),
        F.max(F.when(F.col("gid") == full, F.col("open"))).alias("open"),
        F.max(F.when(F.col("gid") == full, F.col("closed"))).alias("closed"),
        F.max(F.when(F.col("gid") == full, F.col("ontime"))).alias("ontime"),
        pairs("category").alias("by_category"),
        pairs("location").alias("by_location"),
        pairs("generated_by").alias("by_reporter"),
        pairs("observation_type").alias("by_type"),
        F.collect_list(F.when(F.col("gid") == gid_of("location"),
                              F.struct("location", "open", "closed"))).alias("location_status"))
    return doc.select(
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce("open", F.lit(0)).cast("long").alias("open"),
        F.coalesce("closed", F.lit(0)).cast("long").alias("closed"),
        pct(F.coalesce("closed", F.lit(0)), F.coalesce("total", F.lit(0)), 2)
        .alias("total_closure_rate"),
        pct(F.coalesce("ontime", F.lit(0)), F.coalesce("closed", F.lit(0)), 2)
        .alias("ontime_closure_rate"),
        _sorted_pairs("key", F.col("by_category")).alias("by_category"),
        _sorted_pairs("key", F.col("by_location")).alias("by_location"),
        _sorted_pairs("key", F.col("by_reporter")).alias("by_reporter"),
        _sorted_pairs("key", F.col("by_type")).alias("by_type"),
        F.array_sort("location_status", lambda a, b: F.when(
            a["location"].isNull() & b["location"].isNull(), 0)
            .when(a["location"].isNull(), -1).when(b["location"].isNull(), 1)
            .when(a["location"] < b["location"], -1).when(a["location"] > b["location"], 1)
            .otherwise(0)).alias("location_status"))


def overdue_worklist(obs: DataFrame, comments: DataFrame, as_of: str) -> DataFrame:
    """Every unfinished report due before ``as_of``, numbered per assignee from the longest overdue.

    Each row has the newest comment on the report; of several at the same
    moment, the last in code point order.  An assignee may hold any share of the
    reports: positions come from one distributed sort.
    """
    day = F.lit(as_of).cast("date")
    overdue = obs.where((F.col("due_date") < day) & ~F.col("status").eqNullSafe("Closed")).select(
        F.coalesce("assign_to", F.lit("")).alias("assign_to"), "id", "location", "due_date")
    newest = (comments.join(overdue.select(F.col("id").alias("observation_id")), "observation_id", "left_semi")
              .groupBy(F.col("observation_id").alias("id"))
              .agg(F.max(F.struct("created_at", "comment_text")).alias("newest")))
    numbered = positions_within(overdue, ["assign_to"], [F.asc("due_date"), F.asc("id")], dtype="long")
    return numbered.join(newest, "id", "left").select(
        "assign_to", "position", "id", "location", "due_date",
        F.datediff(day, "due_date").alias("days_late"), F.col("newest.comment_text").alias("last_comment"))
