"""Runnable edit and ingestion jobs: ``job(spark, root, out=None) -> DataFrame``.

Each job reads the stored tables and a feed under ``root``, writes the next
version of every table it changes to a new folder (``out``, by default a
fresh folder under the shared ``spark.checkpoint.dir``), publishes them
together, and returns the table the job is named for as read back from its
new location.  Inputs are never overwritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.operators import changes as ch
from hazardlens.operators import observers, roster, upkeep
from hazardlens.sources import ingest
from hazardlens.sources.intake import source_name, take_checklists, take_observations
from hazardlens.sources.publish import publish
from hazardlens.sources.tables import load_enlarged, load_table
from hazardlens.session import new_output_dir, shared_dir


def _t(spark, root, name):
    return load_table(spark, root, name)


def _out(spark, out, job):
    return out or new_output_dir(spark, job)


def _additions(spark, root, out) -> str:
    """Where rows added to the tables under ``root`` are kept: the same folder on every run."""
    return out or f"{shared_dir(spark)}/hazardlens/additions/{source_name(root)}"


def _publish_and_read(spark, base, tables: dict[str, DataFrame], name: str) -> DataFrame:
    paths = publish(spark, base, tables)
    return spark.read.parquet(paths[name])


# ---------------------------------------------------------------- ingestion

def ingest_observations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate hazard-report posts; append accepted rows and quarantine the rest.

    New rows go to ``out`` in the stored table's own columns, where
    ``load_enlarged`` reads them with the table under ``root``.  A post whose
    id is stored already adds nothing, so a re-run after a stop appends
    nothing twice.  Returns all accepted rows of the feed.
    """
    return take_observations(_t(spark, root, "observation_submissions"), root, _additions(spark, root, out))[0]


def observation_submission_rejects(spark, root):
    """Hazard-report posts that ingestion refuses, with the first failing reason."""
    _accepted, rejected = ingest.ingest_observations(_t(spark, root, "observation_submissions"))
    return rejected


def ingest_checklists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate checklist posts; append headers and answers, quarantine the rest.

    Works as ``ingest_observations`` does; answers are numbered after the
    stored ones.  Returns all accepted headers of the feed.
    """
    return take_checklists(_t(spark, root, "checklist_submissions"), root, _additions(spark, root, out))[0]


def checklist_submission_answers(spark, root):
    """The answer rows checklist ingestion writes for accepted posts, in array order."""
    _h, answers, _r = ingest.ingest_checklists(_t(spark, root, "checklist_submissions"))
    return answers


def checklist_submission_rejects(spark, root):
    """Checklist posts that ingestion refuses, with the first failing reason."""
    _h, _a, rejected = ingest.ingest_checklists(_t(spark, root, "checklist_submissions"))
    return rejected


def ingest_comments(spark: SparkSession, root: str, out: str | None = None,
                    feed: str | None = None) -> DataFrame:
    """Clean the comment feed; append accepted comments and quarantine empty ones.

    Comments have no id and repeated posts are kept, so rows are stored per
    ``feed`` (by default named after ``root``): another feed adds its rows, the
    same feed run again replaces its own.  Reports see them when ``root`` lists
    the stored tables' folder and then this job's ``out``.
    """
    accepted, rejected = ingest.ingest_comments(_t(spark, root, "comments"))
    return _publish_and_read(spark, f"{_additions(spark, root, out)}/{feed or source_name(root)}",
                             {"comments": accepted, "comment_rejects": rejected}, "comments")


def nightly_store_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Take all waiting posts into the store, then publish its figures per calendar month.

    ``out`` holds what earlier runs added; by default that is one folder per
    ``root``, apart from the one that the single ingestion jobs use.
    """
    base = out or f"{shared_dir(spark)}/hazardlens/nightly/{source_name(root)}"
    _accepted, new_reports = take_observations(_t(spark, root, "observation_submissions"), root, base)
    _headers, new_checklists = take_checklists(_t(spark, root, "checklist_submissions"), root, base)
    figures = upkeep.monthly_safety_figures(
        *[load_enlarged(spark, root, base, name)
          for name in ("observations", "bbs_checklists", "bbs_checklist_answers")],
        new_reports, new_checklists)
    return _publish_and_read(spark, f"{base}/figures", {"monthly_figures": figures}, "monthly_figures")


def photo_manifest(spark, root):
    """Per uploaded report photo: original name, sanitised name and unique storage path."""
    return ingest.photo_manifest(_t(spark, root, "observation_submissions"))


# ---------------------------------------------------------------- hazard-report edits

def apply_observation_edits(spark, root, out=None):
    """Apply the latest accepted full-form edit of each report; publish the next table."""
    obs = _t(spark, root, "observations")
    nxt = ch.apply_observation_edits(obs, _t(spark, root, "observation_changes"))
    return _publish_and_read(spark, _out(spark, out, "observation_edits"),
                             {"observations": nxt}, "observations")


def apply_status_updates(spark, root, out=None):
    """Apply the latest accepted status update of each report; publish the next table."""
    obs = _t(spark, root, "observations")
    nxt = ch.apply_status_updates(obs, _t(spark, root, "observation_changes"))
    return _publish_and_read(spark, _out(spark, out, "status_updates"),
                             {"observations": nxt}, "observations")


def delete_observations(spark, root, out=None):
    """Delete requested reports and their comments; both tables are published together."""
    obs, comments = _t(spark, root, "observations"), _t(spark, root, "comments")
    ids = ch.deleted_ids(_t(spark, root, "observation_changes"))
    nxt_obs, nxt_comments = ch.delete_observations(obs, comments, ids)
    return _publish_and_read(spark, _out(spark, out, "delete_observations"),
                             {"observations": nxt_obs, "comments": nxt_comments}, "observations")


def released_photos(spark, root):
    """Stored photo paths left unreferenced by the requested deletions."""
    return ch.released_by_deletes(_t(spark, root, "observations"),
                                  _t(spark, root, "observation_changes"))


def observation_change_batch(spark, root, out=None):
    """Apply the whole observation change feed; publish reports, comments and released photos.

    Released photos are computed from the written next report table, so the
    change feed is applied once.
    """
    obs = _t(spark, root, "observations")
    changes = _t(spark, root, "observation_changes")
    nxt, comments, _released = ch.apply_observation_changes(obs, _t(spark, root, "comments"), changes)
    return _publish_and_read(spark, _out(spark, out, "observation_changes"),
                             {"observations": nxt, "comments": comments,
                              "released_photos": lambda w: ch.released_photos(
                                  obs, w["observations"], ch.touched_ids(changes))},
                             "observations")


def observation_history(spark, root):
    """Every state each hazard report has been in, who made it and when it held."""
    return ch.observation_history(_t(spark, root, "observations"), _t(spark, root, "observation_changes"))


def merge_double_submissions(spark, root, out=None):
    """Merge hazard reports submitted twice; publish the next reports and comments together.

    Returns one row per report that stays, with the ids merged into it.
    """
    obs, comments = _t(spark, root, "observations"), _t(spark, root, "comments")
    return _publish_and_read(spark, _out(spark, out, "merge_doubles"), {
        "double_submissions": upkeep.double_submissions(obs),
        "observations": lambda w: upkeep.without_doubles(obs, w["double_submissions"]),
        "comments": lambda w: upkeep.moved_comments(comments, w["double_submissions"]),
        "merged_reports": lambda w: upkeep.merged_reports(w["observations"], w["comments"],
                                                          w["double_submissions"]),
    }, "merged_reports")


def photo_store_audit(spark, root):
    """Photo paths with their reports and files: lost, unused or linked, and the space they take."""
    return upkeep.photo_store_audit(_t(spark, root, "observations"), _t(spark, root, "photo_files"))


# ---------------------------------------------------------------- checklist edits

def delete_checklists(spark, root, out=None):
    """Delete requested checklists with all their answers; both tables are published together."""
    ids = _t(spark, root, "checklist_deletes").select(F.col("checklist_id").alias("id")).distinct()
    chk, ans = ch.delete_checklists(_t(spark, root, "bbs_checklists"),
                                    _t(spark, root, "bbs_checklist_answers"), ids)
    return _publish_and_read(spark, _out(spark, out, "delete_checklists"),
                             {"bbs_checklists": chk, "bbs_checklist_answers": ans}, "bbs_checklists")


def replace_answers(spark, root, out=None):
    """Replace the answers of edited checklists with the submitted set; publish the next answers."""
    nxt = ch.replace_answers(_t(spark, root, "bbs_checklist_answers"),
                             _t(spark, root, "bbs_observation_items"),
                             _t(spark, root, "checklist_answer_edits"),
                             _t(spark, root, "bbs_checklists"))
    return _publish_and_read(spark, _out(spark, out, "replace_answers"),
                             {"bbs_checklist_answers": nxt}, "bbs_checklist_answers")


def delete_observers(spark, root, out=None):
    """Delete checklists (and answers) of observers named by observer delete requests."""
    admin = _t(spark, root, "admin_changes")
    names = admin.where((F.col("entity") == "observer") & (F.col("action") == "delete"))
    chk, ans = ch.delete_observers(_t(spark, root, "bbs_checklists"),
                                   _t(spark, root, "bbs_checklist_answers"), names)
    return _publish_and_read(spark, _out(spark, out, "delete_observers"),
                             {"bbs_checklists": chk, "bbs_checklist_answers": ans}, "bbs_checklists")


def rename_observers(spark, root, out=None):
    """Checklists as (id, observer) after the accepted renames; published with the refused ones."""
    admin = _t(spark, root, "admin_changes")
    renames = admin.where((F.col("entity") == "observer") & (F.col("action") == "rename"))
    renamed, refused = ch.rename_observers(_t(spark, root, "bbs_checklists"), renames)
    return _publish_and_read(spark, _out(spark, out, "rename_observers"),
                             {"observers": renamed, "observer_refusals": refused}, "observers")


def rename_observers_refused(spark, root):
    """Observer renames that are refused, with the reason."""
    admin = _t(spark, root, "admin_changes")
    renames = admin.where((F.col("entity") == "observer") & (F.col("action") == "rename"))
    _out_df, refused = ch.rename_observers(_t(spark, root, "bbs_checklists"), renames)
    return refused


# ---------------------------------------------------------------- administration

def _apply_dimension_changes(spark, root) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The next departments, employees and checkpoints; no new row gets an id that a fact names."""
    admin, chk = _t(spark, root, "admin_changes"), _t(spark, root, "bbs_checklists")
    emp = _t(spark, root, "employees")
    return (ch.apply_department_changes(_t(spark, root, "departments"), admin, [chk.select("department_id"), emp.select("department_id")]),
            ch.apply_employee_changes(emp, admin, [chk.select("employee_id")]),
            ch.apply_item_changes(_t(spark, root, "bbs_observation_items"), admin,
                                  [_t(spark, root, "bbs_checklist_answers").select("item_id")]))


def apply_department_changes(spark, root):
    """The department table after the feed's department adds, renames and deletes."""
    return _apply_dimension_changes(spark, root)[0]


def apply_employee_changes(spark, root):
    """The employee table after the feed's employee adds, edits and deletes."""
    return _apply_dimension_changes(spark, root)[1]


def apply_item_changes(spark, root):
    """The checkpoint table after the feed's adds, relabels, toggles and deletes."""
    return _apply_dimension_changes(spark, root)[2]


def toggle_items(spark, root):
    """Checkpoints with is_active flipped by an odd number of toggle requests."""
    return ch.toggle_items(_t(spark, root, "bbs_observation_items"), _t(spark, root, "admin_changes"))


def apply_roster_changes(spark, root, out=None):
    """The user roster after the feed's changes, names kept unique; published with the refused changes."""
    users, refused = roster.apply_roster_changes(_t(spark, root, "users"),
                                                 _t(spark, root, "admin_changes"))
    return _publish_and_read(spark, _out(spark, out, "roster_changes"),
                             {"users": users, "roster_refusals": refused}, "users")


def roster_refusals(spark, root):
    """User roster changes that are refused, with the reason."""
    _users, refused = roster.apply_roster_changes(_t(spark, root, "users"),
                                                  _t(spark, root, "admin_changes"))
    return refused


def admin_change_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the whole administration feed and publish every next table together.

    Users, departments, employees and checkpoints get their changes; observer
    deletes and renames apply one after another in feed order (a delete
    removes the checklists and answers of whoever holds the name at that
    moment).  Returns (table_name, row_count) of the published tables.
    """
    admin = _t(spark, root, "admin_changes")
    users, refused = roster.apply_roster_changes(_t(spark, root, "users"), admin)
    dept, emp, items = _apply_dimension_changes(spark, root)
    chk, refused_observer_changes = observers.apply_observer_changes(
        _t(spark, root, "bbs_checklists"), admin)
    ans = _t(spark, root, "bbs_checklist_answers").join(
        chk.select(F.col("id").alias("checklist_id")), "checklist_id", "left_semi")
    tables = {"users": users.select("id", "username"), "departments": dept, "employees": emp,
              "bbs_observation_items": items, "bbs_checklists": chk,
              "bbs_checklist_answers": ans, "roster_refusals": refused,
              "observer_refusals": refused_observer_changes}
    paths = publish(spark, _out(spark, out, "admin_changes"), tables)
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n, p in paths.items()]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- layout

# How each stored table is laid out for its reports: facts sorted by the time
# the reports filter on (Parquet min/max statistics then skip whole row groups
# outside a period), answers and comments grouped by the key they are joined on.
CLUSTER_KEYS = {
    "observations": ["timestamp", "id"],
    "bbs_checklists": ["date_of_observation", "id"],
    "bbs_checklist_answers": ["checklist_id", "answer_seq"],
    "comments": ["observation_id", "created_at"],
}
# Tables sorted by time whose rows are also looked up by a unique id.
UNIQUE_IDS = {"observations": "id", "bbs_checklists": "id"}


def lookup_options(column: str) -> dict[str, str]:
    """Write options for a Parquet table whose rows are looked up by unique ``column``, however they are sorted.

    A Bloom filter per row group tells which ids it can't hold.  Its size
    follows the number of rows; a dictionary of unique values would only take space.
    """
    return {f"parquet.bloom.filter.enabled#{column}": "true", "parquet.bloom.filter.adaptive.enabled": "true",
            f"parquet.enable.dictionary#{column}": "false"}


def cluster_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite the fact tables sorted by their report keys, with unchanged schemas.

    Each table is range-partitioned and sorted on its keys, so a period
    filter reads only the row groups of that period and joins on checklist
    or report id read neighbouring rows.  A lookup of a few reports or
    checklists by id skips the row groups without them.  The dimension tables
    are copied.
    Returns (table_name, row_count) of the written copy; readers load it with
    the same ``load_table`` calls, pointing ``root`` at ``out``.
    """
    from hazardlens.sources.schemas import STORED

    base = _out(spark, out, "cluster_tables")
    counts = []
    for name in STORED:
        df = _t(spark, root, name)
        keys = CLUSTER_KEYS.get(name)
        if keys:
            df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        options = lookup_options(UNIQUE_IDS[name]) if name in UNIQUE_IDS else {}
        df.write.mode("errorifexists").options(**options).parquet(f"{base}/{name}.parquet")
        counts.append(spark.read.parquet(f"{base}/{name}.parquet")
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)
