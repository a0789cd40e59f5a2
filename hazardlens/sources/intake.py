"""Taking form posts into the stored tables, once each."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.ranking import ranked
from hazardlens.session import stored
from hazardlens.sources import ingest
from hazardlens.sources.publish import append_once, unseen
from hazardlens.sources.tables import load_enlarged, table_path


def source_name(root: str) -> str:
    """A folder name that stands for the tables under ``root``."""
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]


def _in_range_of(new: DataFrame, ids: DataFrame) -> DataFrame:
    """The stored ``ids`` between the lowest and highest id of ``new``.

    Ids grow with time, so for recent posts the scan skips all older row groups.
    """
    low, high = new.agg(F.min("id"), F.max("id")).first()
    return ids.where(F.col("id").between(low, high))


def take_observations(posts: DataFrame, root: str, base: str) -> tuple[DataFrame, DataFrame]:
    """Append hazard-report posts to the tables under ``root``, in ``base``: (all accepted rows, those added now).

    The feed is judged once and written; what is new is written too before it
    is appended, so both stay the same after the append.
    """
    spark = posts.sparkSession
    judged = stored(ingest.judged_observations(ingest.distinct_submissions(posts)), "judged_observations")
    accepted, rejected = ingest.split_observations(judged)
    known = load_enlarged(spark, root, base, "observations").select("id")
    new = stored(unseen(accepted, _in_range_of(accepted, known), ["id"]), "new_observations")
    new.write.mode("append").parquet(table_path(base, "observations"))
    append_once(rejected, f"{base}/observation_rejects", ["submission_id"])
    return accepted, new


def take_checklists(posts: DataFrame, root: str, base: str) -> tuple[DataFrame, DataFrame]:
    """Append checklist posts to the tables under ``root``, in ``base``: (all accepted headers, those added now).

    Answers are written before their headers.  A run that stopped in between
    is completed by the next one, which finds those answers by their checklist.
    """
    spark = posts.sparkSession
    judged = stored(ingest.judged_checklists(ingest.distinct_submissions(posts)), "judged_checklists")
    headers, answers, rejected = ingest.split_checklists(judged)
    known = load_enlarged(spark, root, base, "bbs_checklists").select("id")
    new = stored(unseen(headers.drop("answer_count"), _in_range_of(headers, known), ["id"]), "new_checklists")
    last = load_enlarged(spark, root, base, "bbs_checklist_answers").agg(
        F.coalesce(F.max("answer_seq"), F.lit(0)).alias("n")).first()["n"]
    numbered = ranked(answers.join(new.select(F.col("id").alias("checklist_id")), "checklist_id",
                                   "left_semi"),
                      [F.asc("checklist_id"), F.asc("position")], name="_n", dtype="long")
    append_once(numbered.select("checklist_id", "item_id", "value",
                                (F.col("_n") + F.lit(last)).alias("answer_seq")),
                table_path(base, "bbs_checklist_answers"), ["checklist_id"])
    new.write.mode("append").parquet(table_path(base, "bbs_checklists"))
    append_once(rejected, f"{base}/checklist_rejects", ["submission_id"])
    return headers, new
