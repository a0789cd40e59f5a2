"""Validation of raw form posts into stored rows.

Each ingest function returns the accepted rows and the refused ones with a
reason, so accepted + refused covers every distinct submission exactly once.
Resent posts are byte-identical copies under the same submission_id and are
kept once.  Nothing is trimmed or re-cased unless the form handler does so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.text import is_absent, safe_file_name, strip_form_text
from hazardlens.functions.timeparse import parse_form_date, parse_form_id, parse_form_timestamp

OBSERVATION_TEXT = ("category", "observation_type", "description", "corrective_actions",
                    "preventive_actions", "location", "assign_to")

# Refusal reasons, in the order they are tested.
OBSERVATION_REASONS = ("missing_timestamp", "missing_category", "missing_description",
                       "bad_timestamp")
CHECKLIST_REASONS = ("missing_observer", "bad_department", "bad_employee", "bad_date",
                     "bad_answers")

ANSWER_ARRAY = "array<struct<item_id:variant,value:string>>"
ITEM_ID_PATTERN = r"^[0-9]+\z"


def distinct_submissions(feed: DataFrame) -> DataFrame:
    """One row per submission_id; copies of a resent post are identical, so any one is kept."""
    return feed.dropDuplicates(["submission_id"])


def upload_token(id_col) -> Column:
    """A unique, repeatable token per submission: its id as 16 hex digits."""
    return F.lower(F.lpad(F.hex(F.col(id_col) if isinstance(id_col, str) else id_col), 16, "0"))


def upload_path(id_col, name_col) -> Column:
    """'uploads/<token>_<sanitised name>' for a posted photo."""
    return F.concat(F.lit("uploads/"), upload_token(id_col), F.lit("_"), safe_file_name(name_col))


def photo_manifest(feed: DataFrame) -> DataFrame:
    """Per submission with a photo: original name, sanitised name and unique storage path."""
    subs = distinct_submissions(feed).where(
        F.col("initial_image_name").isNotNull() & (F.col("initial_image_name") != ""))
    return subs.select("submission_id", F.col("initial_image_name").alias("original_name"),
                       safe_file_name("initial_image_name").alias("safe_name"),
                       upload_path("submission_id", "initial_image_name").alias("target_path"))


def _first_reason(tests: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in tests:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def judged_observations(feed: DataFrame) -> DataFrame:
    """Every hazard-report post with its parsed time and refusal ``reason`` (NULL: accepted)."""
    subs = feed.withColumn("_ts", parse_form_timestamp("timestamp"))
    reason = _first_reason([
        ("missing_timestamp", is_absent("timestamp")),
        ("missing_category", is_absent("category")),
        ("missing_description", is_absent("description")),
        ("bad_timestamp", F.col("_ts").isNull()),
    ])
    return subs.withColumn("reason", reason)


def ingest_observations(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted observation rows, refused (submission_id, submitted_at, reason))."""
    return split_observations(judged_observations(distinct_submissions(feed)))


def split_observations(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accepted rows and the refused posts of ``judged_observations``."""
    has_photo = ~is_absent("initial_image_name")
    accepted = staged.where(F.col("reason").isNull()).select(
        F.col("submission_id").alias("id"),
        F.col("_ts").alias("timestamp"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in OBSERVATION_TEXT],
        parse_form_date("due_date").alias("due_date"),
        F.coalesce("status", F.lit("Open")).alias("status"),
        F.coalesce("username", F.lit("Anonymous")).alias("generated_by"),
        F.when(has_photo, upload_path("submission_id", "initial_image_name"))
        .alias("initial_image_data_url"),
        F.when(has_photo, F.col("initial_image_name")).alias("initial_image_filename"),
        F.lit(None).cast("string").alias("corrective_photo_data_url"),
        F.lit(None).cast("string").alias("corrective_photo_filename"))
    # keep the stored column order
    accepted = accepted.select("id", "timestamp", "category", "observation_type", "description",
                               "corrective_actions", "preventive_actions", "location", "assign_to",
                               "due_date", "status", "generated_by", "initial_image_data_url",
                               "initial_image_filename", "corrective_photo_data_url",
                               "corrective_photo_filename")
    rejected = staged.where(F.col("reason").isNotNull()).select("submission_id", "submitted_at",
                                                                "reason")
    return accepted, rejected


def parse_answers(c) -> tuple[Column, Column]:
    """(parsed array of (item_id, value) text, whether the text is a usable answer list).

    Usable means: valid JSON, an array (a lone object is not), not empty, and
    every element an object whose item_id is an integer or a digit string.
    """
    c = F.col(c) if isinstance(c, str) else c
    parsed = F.from_json(c, ANSWER_ARRAY, {"allowSingleQuotes": "false"})
    n = F.json_array_length(c)
    # The JSON readers ignore what follows the array, and some accept single quotes.
    # Inside an object and inside an array, only text that is one whole value is valid.
    whole = (F.try_parse_json(F.concat(F.lit('{"a":'), c, F.lit("}"))).isNotNull()
             & (F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1))
    def usable(e: Column) -> Column:
        kind, text = F.schema_of_variant(e["item_id"]), F.try_variant_get(e["item_id"], "$", "string")
        digits = (kind == "STRING") & text.rlike(ITEM_ID_PATTERN) & text.try_cast("long").isNotNull()
        return F.coalesce((kind == "BIGINT") | digits, F.lit(False))

    ok = (c.isNotNull() & whole & n.isNotNull() & (n > 0) & parsed.isNotNull()
          & (F.size(parsed) == n) & F.forall(parsed, usable))
    answers = F.transform(parsed, lambda e: F.struct(
        F.try_variant_get(e["item_id"], "$", "string").alias("item_id"), e["value"].alias("value")))
    return answers, F.coalesce(ok, F.lit(False))


def answer_value(v) -> Column:
    """'safe' only when exactly 'safe'; anything else, NULL included, is 'unsafe'."""
    v = F.col(v) if isinstance(v, str) else v
    return F.when(v == "safe", F.lit("safe")).otherwise(F.lit("unsafe"))


def judged_checklists(feed: DataFrame) -> DataFrame:
    """Every checklist post with its parsed fields and refusal ``reason`` (NULL: accepted)."""
    parsed, ok = parse_answers("answers")
    subs = (feed
            .withColumn("_dep", parse_form_id("department_id"))
            .withColumn("_emp", parse_form_id("employee_id"))
            .withColumn("_date", parse_form_timestamp("date_of_observation"))
            .withColumn("_answers", parsed)
            .withColumn("_ok", ok))
    reason = _first_reason([
        ("missing_observer", F.col("observer").isNull()),
        ("bad_department", F.col("_dep").isNull() | (F.col("_dep") == 0)),
        ("bad_employee", F.col("_emp").isNull() | (F.col("_emp") == 0)),
        ("bad_date", F.col("_date").isNull()),
        ("bad_answers", ~F.col("_ok")),
    ])
    return subs.withColumn("reason", reason)


def ingest_checklists(feed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(checklist headers, their answers, refused (submission_id, submitted_at, reason))."""
    return split_checklists(judged_checklists(distinct_submissions(feed)))


def split_checklists(staged: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The accepted headers, their answers and the refused posts of ``judged_checklists``."""
    good = staged.where(F.col("reason").isNull())
    headers = good.select(F.col("submission_id").alias("id"), "observer",
                          F.col("_dep").alias("department_id"), F.col("_emp").alias("employee_id"),
                          F.col("_date").alias("date_of_observation"),
                          F.size("_answers").cast("long").alias("answer_count"))
    answers = good.select(F.col("submission_id").alias("checklist_id"),
                          F.posexplode("_answers").alias("pos", "a")).select(
        "checklist_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("a.item_id").cast("long").alias("item_id"), answer_value(F.col("a.value")).alias("value"))
    rejected = staged.where(F.col("reason").isNotNull()).select("submission_id", "submitted_at",
                                                                "reason")
    return headers, answers, rejected


def ingest_comments(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned comments, refused posts): trim the text, refuse empty text, default the author.

    Every post is kept as its own row, repeats included.
    """
    staged = comments.withColumn("_text", strip_form_text("comment_text"))
    accepted = staged.where(F.col("_text") != "").select(
        "observation_id", F.coalesce("user", F.lit("Anonymous")).alias("user"),
        F.col("_text").alias("comment_text"), "created_at")
    rejected = staged.where(F.col("_text").isNull() | (F.col("_text") == "")).select(
        "observation_id", "user", "comment_text", "created_at",
        F.lit("empty_comment").alias("reason"))
    return accepted, rejected
