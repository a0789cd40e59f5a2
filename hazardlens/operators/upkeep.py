"""Upkeep of the stored tables: double submissions, the photo store and monthly figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.operators.changes import photo_references

SAME_SUBMISSION = ("generated_by", "timestamp", "description")
FIGURES = ("reports", "open", "new_reports", "checklists", "new_checklists", "safe", "unsafe")


# ---------------------------------------------------------------- double submissions

def double_submissions(obs: DataFrame) -> DataFrame:
    """(id, merged_id): each report that repeats another one, with the lowest id of its set.

    Reports are the same submission when author, time and description are
    equal exactly.  Only the lowest id per set is aggregated, so a submission
    repeated very often costs one row per task in the shuffle.
    """
    first = obs.groupBy(*SAME_SUBMISSION).agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = first.where(F.col("_n") > 1).drop("_n").select(
        "_first", *[F.col(c).alias(f"_{c}") for c in SAME_SUBMISSION])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SAME_SUBMISSION])
    return (obs.select("id", *SAME_SUBMISSION).join(repeated, same)
            .where(F.col("id") != F.col("_first"))
            .select(F.col("_first").alias("id"), F.col("id").alias("merged_id")))


def without_doubles(obs: DataFrame, doubles: DataFrame) -> DataFrame:
    """The reports that stay, unchanged."""
    return obs.join(doubles.select(F.col("merged_id").alias("id")), "id", "left_anti")


def moved_comments(comments: DataFrame, doubles: DataFrame) -> DataFrame:
    """All comments; those on a merged report point at the report that stays."""
    target = doubles.select(F.col("merged_id").alias("observation_id"), F.col("id").alias("_stays"))
    return comments.join(target, "observation_id", "left").select(
        *[F.coalesce("_stays", c).alias(c) if c == "observation_id" else F.col(c)
          for c in comments.columns])


def merged_reports(obs: DataFrame, comments: DataFrame, doubles: DataFrame) -> DataFrame:
    """Per report that stays: the ids merged into it and its comments after the merge."""
    merged = doubles.groupBy("id").agg(F.array_sort(F.collect_list("merged_id")).alias("_merged"))
    counts = comments.groupBy(F.col("observation_id").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    return (obs.select("id").join(merged, "id", "left").join(counts, "id", "left")
            .select("id", F.coalesce("_merged", F.array().cast("array<bigint>")).alias("merged_ids"),
                    F.coalesce("_n", F.lit(0)).cast("long").alias("comment_count")))


# ---------------------------------------------------------------- photo store

def photo_store_audit(obs: DataFrame, files: DataFrame) -> DataFrame:
    """Per photo path: how often reports name it, how many files it has and their size.

    'lost' paths are named by a report but have no file, 'unused' ones have a
    file that no report names.  Only the lengths of the files are shuffled.
    """
    named = photo_references(obs).select("path", F.lit(1).alias("use"), F.lit(0).alias("file"),
                                         F.lit(0).alias("size"))
    kept = files.select("path", F.lit(0).alias("use"), F.lit(1).alias("file"),
                        F.coalesce(F.octet_length("content"), F.lit(0)).alias("size"))
    sums = named.unionByName(kept).groupBy("path").agg(
        *[F.sum(c).cast("long").alias(name)
          for c, name in (("use", "uses"), ("file", "files"), ("size", "bytes"))])
    state = (F.when(F.col("files") == 0, F.lit("lost")).when(F.col("uses") == 0, F.lit("unused"))
             .otherwise(F.lit("linked")))
    return sums.select("path", state.alias("state"), "uses", "files", "bytes")


# ---------------------------------------------------------------- monthly figures

def _month(c: str):
    return F.trunc(F.to_date(c), "month").alias("month")


def monthly_safety_figures(obs: DataFrame, chk: DataFrame, ans: DataFrame, new_obs: DataFrame,
                           new_chk: DataFrame) -> DataFrame:
    """Per calendar month with a report or a checklist: reports, checklists and answers.

    ``new_obs`` and ``new_chk`` are the rows of the two tables to count as
    new.  Every part is summed per month before the parts are put together.
    """
    one = F.count(F.lit(1))
    per_checklist = ans.groupBy(F.col("checklist_id").alias("id")).agg(
        F.count_if(F.col("value") == "safe").alias("_safe"),
        F.count_if(F.col("value") == "unsafe").alias("_unsafe"))
    parts = [
        obs.groupBy(_month("timestamp")).agg(
            one.alias("reports"), F.count_if(F.col("status") == "Open").alias("open")),
        new_obs.groupBy(_month("timestamp")).agg(one.alias("new_reports")),
        chk.groupBy(_month("date_of_observation")).agg(one.alias("checklists")),
        new_chk.groupBy(_month("date_of_observation")).agg(one.alias("new_checklists")),
        chk.select("id", "date_of_observation").join(per_checklist, "id")
        .groupBy(_month("date_of_observation"))
        .agg(F.sum("_safe").alias("safe"), F.sum("_unsafe").alias("unsafe")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.where(F.col("month").isNotNull()).groupBy("month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in FIGURES])
