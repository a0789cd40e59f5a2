"""Declared schemas of the stored tables and of the raw feeds.

Tables are always read with these schemas, never inferred, so a file that
drifts from them fails the job instead of producing quietly different numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


OBSERVATIONS = _schema(
    ("id", _L), ("timestamp", _TS), ("category", _S), ("observation_type", _S),
    ("description", _S), ("corrective_actions", _S), ("preventive_actions", _S),
    ("location", _S), ("assign_to", _S), ("due_date", T.DateType()), ("status", _S),
    ("generated_by", _S), ("initial_image_data_url", _S), ("initial_image_filename", _S),
    ("corrective_photo_data_url", _S), ("corrective_photo_filename", _S))

COMMENTS = _schema(("observation_id", _L), ("user", _S), ("comment_text", _S), ("created_at", _TS))
USERS = _schema(("id", _L), ("username", _S))
DEPARTMENTS = _schema(("id", _L), ("name", _S))
EMPLOYEES = _schema(("id", _L), ("name", _S), ("department_id", _L))
ITEMS = _schema(("id", _L), ("label", _S), ("is_active", T.BooleanType()))
CHECKLISTS = _schema(("id", _L), ("observer", _S), ("department_id", _L), ("employee_id", _L),
                     ("date_of_observation", _TS))
ANSWERS = _schema(("checklist_id", _L), ("item_id", _L), ("value", _S), ("answer_seq", _L))

OBSERVATION_SUBMISSIONS = _schema(
    ("submission_id", _L), ("submitted_at", _TS), ("username", _S), ("timestamp", _S),
    ("category", _S), ("observation_type", _S), ("description", _S), ("corrective_actions", _S),
    ("preventive_actions", _S), ("location", _S), ("assign_to", _S), ("due_date", _S),
    ("status", _S), ("initial_image_name", _S))

CHECKLIST_SUBMISSIONS = _schema(
    ("submission_id", _L), ("submitted_at", _TS), ("observer", _S), ("department_id", _S),
    ("employee_id", _S), ("date_of_observation", _S), ("answers", _S))

OBSERVATION_CHANGES = _schema(
    ("change_seq", _L), ("changed_at", _TS), ("changed_by", _S), ("observation_id", _L),
    ("kind", _S), ("timestamp", _S), ("category", _S), ("observation_type", _S),
    ("description", _S), ("corrective_actions", _S), ("preventive_actions", _S),
    ("location", _S), ("assign_to", _S), ("due_date", _S), ("status", _S),
    ("corrective_photo_path", _S), ("corrective_photo_name", _S), ("initial_image_path", _S))

ADMIN_CHANGES = _schema(
    ("change_seq", _L), ("changed_at", _TS), ("changed_by", _S), ("entity", _S), ("action", _S),
    ("user_id", _L), ("department_id", _L), ("employee_id", _L), ("item_id", _L),
    ("name", _S), ("new_name", _S))

CHECKLIST_ANSWER_EDITS = _schema(
    ("edit_seq", _L), ("edited_at", _TS), ("edited_by", _S), ("checklist_id", _L), ("answers", _S))

CHECKLIST_DELETES = _schema(
    ("change_seq", _L), ("changed_at", _TS), ("changed_by", _S), ("checklist_id", _L))

PHOTO_FILES = _schema(("file_id", _L), ("path", _S), ("stored_at", _TS), ("content", T.BinaryType()))

REVIEWED_REPORTS = _schema(("report_id", _L), ("timestamp", _TS), ("description", _S), ("category", _S))

# The eight stored tables, in load order.
STORED = {
    "departments": DEPARTMENTS,
    "bbs_observation_items": ITEMS,
    "users": USERS,
    "employees": EMPLOYEES,
    "observations": OBSERVATIONS,
    "comments": COMMENTS,
    "bbs_checklists": CHECKLISTS,
    "bbs_checklist_answers": ANSWERS,
}

FEEDS = {
    "observation_submissions": OBSERVATION_SUBMISSIONS,
    "checklist_submissions": CHECKLIST_SUBMISSIONS,
    "observation_changes": OBSERVATION_CHANGES,
    "admin_changes": ADMIN_CHANGES,
    "checklist_answer_edits": CHECKLIST_ANSWER_EDITS,
    "checklist_deletes": CHECKLIST_DELETES,
    "photo_files": PHOTO_FILES,
    "reviewed_reports": REVIEWED_REPORTS,
}

ALL = {**STORED, **FEEDS}
