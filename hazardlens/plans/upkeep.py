"""Runnable upkeep jobs over the whole history: ``job(spark, root, out=None) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.functions.matching import possible_match
from hazardlens.operators import changes as ch
from hazardlens.operators import names, roster, totals
from hazardlens.session import new_output_dir, shared_dir, stored
from hazardlens.sources import ingest, schemas
from hazardlens.sources.intake import source_name
from hazardlens.sources.monthly import months_in, months_published, publish_months, read_months
from hazardlens.sources.publish import publish, unseen
from hazardlens.sources.tables import load_table


def change_monthly_reports(spark: SparkSession, base: str, posts: DataFrame, changes: DataFrame) -> DataFrame | None:
    """Take accepted ``posts`` and a change feed into the monthly tables under ``base``.

    Only months with a report that is new, changed or gone are written again, and
    in their totals only the dates of these reports are counted again.  Feeds
    taken before change nothing.  Returns the touched dates, or None.
    """
    reports = read_months(spark, base, "observations", schemas.OBSERVATIONS)
    new = unseen(posts, reports.select("id"), ["id"])
    overrides = stored(ch.change_overrides(changes), "report-overrides")
    changed = overrides.select(F.col("observation_id").alias("id"))
    likely, _ = possible_match(reports, {"id": changed})
    before = stored(likely.join(changed, "id", "left_semi").select(reports.columns), "reports-before")
    after = stored(ch.apply_overrides(before.unionByName(new), overrides), "reports-after")
    differing = stored(before.exceptAll(after).unionByName(after.exceptAll(before)).select("id", "timestamp"), "reports-differing")
    if differing.isEmpty():
        return None
    ids, dates = differing.select("id").distinct(), differing.select(F.to_date("timestamp").alias("date")).distinct()
    # All versions of these reports, so that rows of other months with the same id stay too.
    moved = after.join(ids, "id", "left_semi").select(reports.columns)
    months = sorted({*months_in(differing, "timestamp"), *months_in(before.join(ids, "id", "left_semi"), "timestamp"),
                     *months_in(moved, "timestamp")})
    likely, staying = possible_match(read_months(spark, base, "observations", schemas.OBSERVATIONS, months), {"id": ids})
    kept = likely.join(ids, "id", "left_anti").select(reports.columns)
    touched = F.broadcast(dates.select(F.col("date").alias("touched")))  # one short row per day
    old_totals = read_months(spark, base, "daily_totals", totals.DAILY_TOTALS, months)

    def recounted(written: dict[str, DataFrame]) -> DataFrame:
        of_dates = written["observations"].join(touched, F.to_date("timestamp").eqNullSafe(F.col("touched")), "left_semi")
        return old_totals.join(touched, F.col("date").eqNullSafe(F.col("touched")), "left_anti").unionByName(totals.daily_totals(of_dates))

    publish_months(spark, base, {"observations": (kept.unionByName(moved), "timestamp", months, staying),
                                 "daily_totals": (recounted, "date", months)})
    return dates


def refresh_daily_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily totals of hazard reports after all waiting posts and changes.

    The first run splits the stored reports by month and counts them; later
    runs with the same ``out`` (by default one folder per ``root``) only take in
    what is new.
    """
    base = out or f"{shared_dir(spark)}/hazardlens/monthly/{source_name(root)}"
    if not months_published(spark, base):
        reports = load_table(spark, root, "observations")
        publish_months(spark, base, {"observations": (reports, "timestamp", None),
                                     "daily_totals": (lambda written: totals.daily_totals(written["observations"]), "date", None)})
    posts, _refused = ingest.ingest_observations(load_table(spark, root, "observation_submissions"))
    change_monthly_reports(spark, base, posts, load_table(spark, root, "observation_changes"))
    return read_months(spark, base, "daily_totals", totals.DAILY_TOTALS)


def carry_renames_to_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Give past reports, checklists and comments of renamed accounts the new usernames.

    All renames take effect at once, so accounts that swap names keep their own
    history.  Returns the renamed accounts with the rows that moved.
    """
    users = load_table(spark, root, "users")
    next_users, _refused = roster.apply_roster_changes(users, load_table(spark, root, "admin_changes"))
    accounts = stored(names.renamed_accounts(users, next_users), "renamed-accounts")
    history = {"reports": ("observations", "generated_by"), "checklists": ("bbs_checklists", "observer"), "comments": ("comments", "user")}
    tables = {name: load_table(spark, root, name) for name, _ in history.values()}
    pairs = accounts.select(F.col("old_name").alias("old"), F.col("new_name").alias("new"))
    counted = names.with_row_counts(accounts, {k: (tables[name], column) for k, (name, column) in history.items()})
    paths = publish(spark, out or new_output_dir(spark, "carried_renames"),
                    {"renamed_accounts": counted} | {name: names.replaced(tables[name], column, pairs) for name, column in history.values()})
    return spark.read.parquet(paths["renamed_accounts"])


def unify_report_spellings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Give authors, assignees and locations that differ only in case or accents one spelling.

    The next reports are published with the list of all values and what became of them.
    """
    reports = load_table(spark, root, "observations")

    def respelled(written: dict[str, DataFrame]) -> DataFrame:
        changed, table = written["spellings"].where("value <> unified"), reports
        for field in names.SPELLED_FIELDS:
            pairs = changed.where(F.col("field") == field).select(F.col("value").alias("old"), F.col("unified").alias("new"))
            table = names.replaced(table, field, pairs)
        return table

    paths = publish(spark, out or new_output_dir(spark, "spellings"),
                    {"spellings": names.unified_spellings(reports), "observations": respelled})
    return spark.read.parquet(paths["spellings"])
