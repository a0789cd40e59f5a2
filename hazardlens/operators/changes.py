"""Bulk edits: each function takes a table snapshot and a feed of changes and
returns the next snapshot.

The web forms edit one key per request; here a whole feed is applied at once.
Where a key is changed several times, the change with the highest
``change_seq`` decides, found with ``max_by`` aggregates (partial aggregation
keeps a much-edited key cheap).  Unknown ids change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions.ranking import ranked
from hazardlens.functions.text import is_absent, is_nonempty
from hazardlens.functions.timeparse import parse_form_date, parse_form_timestamp
from hazardlens.sources.ingest import answer_value, parse_answers
from hazardlens.sources.publish import unseen
from hazardlens.sources.schemas import OBSERVATIONS

OBS_COLUMNS = [f.name for f in OBSERVATIONS.fields]
EDIT_TEXT = ("category", "observation_type", "description", "corrective_actions",
             "preventive_actions", "location", "assign_to")
PHOTO_COLUMNS = ("initial_image_data_url", "corrective_photo_data_url")


# ---------------------------------------------------------------- hazard reports

def accepted_edits(changes: DataFrame) -> DataFrame:
    """Full-form edits whose time text names a real moment."""
    return (changes.where(F.col("kind") == "edit")
            .withColumn("_ts", parse_form_timestamp("timestamp"))
            .where(F.col("_ts").isNotNull()))


def accepted_status_updates(changes: DataFrame) -> DataFrame:
    """Status updates whose status is given (not NULL, '' or '0')."""
    return changes.where((F.col("kind") == "status") & ~is_absent("status"))


def _edit_values(e: str) -> dict[str, Column]:
    """Column values an edit struct ``e`` sets: text NULL -> '', status NULL -> 'Open'."""
    vals = {"timestamp": F.col(f"{e}._ts")}
    for c in EDIT_TEXT:
        vals[c] = F.coalesce(F.col(f"{e}.{c}"), F.lit(""))
    vals["due_date"] = parse_form_date(F.col(f"{e}.due_date"))
    vals["status"] = F.coalesce(F.col(f"{e}.status"), F.lit("Open"))
    return vals


def _edit_struct() -> Column:
    return F.struct("_ts", *EDIT_TEXT, "due_date", "status", "initial_image_path", "change_seq")


def apply_observation_edits(obs: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest accepted full-form edit of each report.

    The edit sets the time, the seven text fields (NULL -> ''), due date and
    status (NULL -> 'Open'); a non-null photo path replaces the before photo.
    Author, file names and the corrective photo never change.
    """
    latest = (accepted_edits(changes).groupBy("observation_id")
              .agg(F.max_by(_edit_struct(), "change_seq").alias("e")))
    joined = obs.join(latest, obs["id"] == latest["observation_id"], "left")
    hit = F.col("e").isNotNull()
    vals = _edit_values("e")
    vals["initial_image_data_url"] = F.coalesce(F.col("e.initial_image_path"),
                                                F.col("initial_image_data_url"))
    return joined.select(*[F.when(hit, vals[c]).otherwise(obs[c]).alias(c) if c in vals else obs[c]
                           for c in OBS_COLUMNS])


def apply_status_updates(obs: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest accepted status update of each report.

    It sets the status as given and both corrective photo columns, which
    become NULL when the update carried no photo.
    """
    latest = (accepted_status_updates(changes).groupBy("observation_id")
              .agg(F.max_by(F.struct("status", "corrective_photo_path", "corrective_photo_name"),
                            "change_seq").alias("u")))
    joined = obs.join(latest, obs["id"] == latest["observation_id"], "left")
    hit = F.col("u").isNotNull()
    vals = {"status": F.col("u.status"),
            "corrective_photo_data_url": F.col("u.corrective_photo_path"),
            "corrective_photo_filename": F.col("u.corrective_photo_name")}
    return joined.select(*[F.when(hit, vals[c]).otherwise(obs[c]).alias(c) if c in vals else obs[c]
                           for c in OBS_COLUMNS])


def touched_ids(changes: DataFrame) -> DataFrame:
    """Distinct ids of the reports a change feed names, as (id)."""
    return changes.select(F.col("observation_id").alias("id")).distinct()


def deleted_ids(changes: DataFrame) -> DataFrame:
    return (changes.where(F.col("kind") == "delete")
            .select(F.col("observation_id").alias("id")).distinct())


def delete_observations(obs: DataFrame, comments: DataFrame,
                        ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(remaining reports, remaining comments) after deleting reports ``ids`` (column id)."""
    keep_obs = obs.join(ids, "id", "left_anti")
    keep_comments = comments.join(ids.withColumnRenamed("id", "observation_id"), "observation_id",
                                  "left_anti")
    return keep_obs, keep_comments


def photo_references(obs: DataFrame) -> DataFrame:
    """Every non-empty stored photo path of a report table, one row per reference."""
    long = obs.select(F.explode(F.array(*[F.col(c) for c in PHOTO_COLUMNS])).alias("path"))
    return long.where(is_nonempty("path"))


def photo_paths(obs: DataFrame) -> DataFrame:
    """Distinct non-empty stored photo paths of a report table, as (path)."""
    return photo_references(obs).distinct()


def released_photos(before: DataFrame, after: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """Paths referenced by ``before`` but by no report of ``after``.

    With ``touched`` (the ids of reports a change feed names), only those
    reports can have dropped a path, so the candidates come from them alone
    and are checked against ``after`` with a semi join reduction: the whole
    table is scanned, never shuffled.
    """
    source = before if touched is None else before.join(touched, "id", "left_semi")
    return unseen(photo_paths(source), photo_references(after), ["path"])


def released_by_deletes(obs: DataFrame, changes: DataFrame) -> DataFrame:
    """Photo paths that deleting the requested reports leaves unreferenced."""
    ids = deleted_ids(changes)
    return released_photos(obs, obs.join(ids, "id", "left_anti"), ids)


def change_overrides(changes: DataFrame) -> DataFrame:
    """Per report, what its changes decide so far (an aggregate that can be kept as stream state).

    Columns: observation_id, e (latest edit with a valid time), e_photo (latest
    non-null photo path of such edits), u (latest status update with a
    status), deleted_seq (latest delete).  Existence of the report is checked
    when the overrides are applied.
    """
    ts = parse_form_timestamp("timestamp")
    is_edit = (F.col("kind") == "edit") & ts.isNotNull()
    is_status = (F.col("kind") == "status") & ~is_absent("status")
    edit = F.struct(ts.alias("_ts"), *EDIT_TEXT, "due_date", "status", "initial_image_path",
                    "change_seq")
    update = F.struct("status", "corrective_photo_path", "corrective_photo_name", "change_seq")
    return changes.groupBy("observation_id").agg(
        F.max_by(F.when(is_edit, edit), F.when(is_edit, F.col("change_seq"))).alias("e"),
        F.max_by(F.col("initial_image_path"),
                 F.when(is_edit & F.col("initial_image_path").isNotNull(), F.col("change_seq")))
        .alias("e_photo"),
        F.max_by(F.when(is_status, update), F.when(is_status, F.col("change_seq"))).alias("u"),
        F.max(F.when(F.col("kind") == "delete", F.col("change_seq"))).alias("deleted_seq"))


def _overridden(obs: DataFrame) -> list[Column]:
    """The report columns of ``obs`` joined to its overrides, edits and status updates applied."""
    has_e, has_u = F.col("e").isNotNull(), F.col("u").isNotNull()
    edit_vals = _edit_values("e")
    status_from_update = has_u & (~has_e | (F.col("u.change_seq") > F.col("e.change_seq")))
    vals = {c: F.when(has_e, v).otherwise(obs[c]) for c, v in edit_vals.items()}
    vals["status"] = (F.when(status_from_update, F.col("u.status"))
                      .when(has_e, edit_vals["status"]).otherwise(obs["status"]))
    vals["initial_image_data_url"] = F.coalesce(F.col("e_photo"), obs["initial_image_data_url"])
    vals["corrective_photo_data_url"] = F.when(has_u, F.col("u.corrective_photo_path")).otherwise(
        obs["corrective_photo_data_url"])
    vals["corrective_photo_filename"] = F.when(has_u, F.col("u.corrective_photo_name")).otherwise(
        obs["corrective_photo_filename"])
    return [vals[c].alias(c) if c in vals else obs[c] for c in OBS_COLUMNS]


def apply_overrides(obs: DataFrame, overrides: DataFrame) -> DataFrame:
    """The current reports: deleted ones removed, edits and status updates applied."""
    joined = obs.join(overrides, obs["id"] == overrides["observation_id"], "left")
    return joined.where(F.col("deleted_seq").isNull()).select(*_overridden(obs))


def observation_history(obs: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state each report has been in: version 0 as stored, then one per accepted change.

    A state holds from its change (``valid_from``) to the report's next
    accepted change or delete (``valid_to``, NULL when none follows).  A
    delete ends the history; what comes after it leaves no trace.  The changes
    of one report are folded in order, so they are read by one task in a
    single pass that keeps no list of them.
    """
    ts = parse_form_timestamp("timestamp")
    is_edit = (F.col("kind") == "edit") & ts.isNotNull()
    is_status = (F.col("kind") == "status") & ~is_absent("status")
    is_delete = F.col("kind") == "delete"
    order = Window.partitionBy("observation_id").orderBy("change_seq")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)

    def latest(value: Column) -> Column:
        return F.last(value, ignorenulls=True).over(so_far)

    edit = F.struct(ts.alias("_ts"), *EDIT_TEXT, "due_date", "status", "change_seq")
    update = F.struct("status", "corrective_photo_path", "corrective_photo_name", "change_seq")
    applied = (changes.where(is_edit | is_status | is_delete)
               .withColumn("_deletes", F.count_if(is_delete).over(before))
               .where(F.col("_deletes") == 0))
    states = applied.select(
        "observation_id", "change_seq", "changed_by", "kind", F.col("changed_at").alias("valid_from"),
        F.row_number().over(order).alias("version"),
        F.lead("changed_at").over(order).alias("valid_to"),
        latest(F.when(is_edit, edit)).alias("e"),
        latest(F.when(is_edit, F.col("initial_image_path"))).alias("e_photo"),
        latest(F.when(is_status, update)).alias("u"))
    head = ["version", "change_seq", "changed_by", "kind", "valid_from", "valid_to"]
    changed = (obs.join(states.where(~is_delete), obs["id"] == states["observation_id"])
               .select(*head, *_overridden(obs)))
    first = changes.where(is_edit | is_status | is_delete).groupBy("observation_id").agg(
        F.min_by("changed_at", "change_seq").alias("valid_to"))
    stored = obs.join(first, obs["id"] == first["observation_id"], "left").select(
        F.lit(0).alias("version"), F.lit(None).cast("long").alias("change_seq"),
        F.lit(None).cast("string").alias("changed_by"), F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to",
        *[obs[c] for c in OBS_COLUMNS])
    return stored.unionByName(changed).select("id", *head, *OBS_COLUMNS[1:])


def apply_observation_changes(obs: DataFrame, comments: DataFrame,
                              changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply a whole change feed in order: (next reports, next comments, released photos).

    A delete removes the report and its comments whatever came before or
    after it.  Of the surviving changes, the latest accepted edit sets the
    form fields, the latest accepted status update sets the corrective photo,
    and the status comes from whichever of the two is later.  The before
    photo is the latest non-null photo path among accepted edits.
    """
    nxt = apply_overrides(obs, change_overrides(changes))
    kept_comments = comments.join(deleted_ids(changes).withColumnRenamed("id", "observation_id"),
                                  "observation_id", "left_anti")
    return nxt, kept_comments, released_photos(obs, nxt, touched_ids(changes))


# ---------------------------------------------------------------- checklists

def delete_checklists(chk: DataFrame, ans: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(remaining checklists, remaining answers) after deleting checklists ``ids`` (column id)."""
    return (chk.join(ids, "id", "left_anti"),
            ans.join(ids.withColumnRenamed("id", "checklist_id"), "checklist_id", "left_anti"))


def delete_observers(chk: DataFrame, ans: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete every checklist filed by an observer in ``names`` (column name), with its answers."""
    ids = chk.join(names.select(F.col("name").alias("observer")).where(F.col("observer").isNotNull()),
                   "observer", "left_semi").select("id")
    return delete_checklists(chk, ans, ids)


def rename_observers(chk: DataFrame, renames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(checklists as (id, observer) after renaming, refused renames with a reason).

    Per old name only its latest rename counts.  It is refused when the new
    name is empty, when another observer already uses it, or when another
    counted rename from a different old name targets the same name (both are
    refused).  Renaming to itself is allowed.  Checks use the original table.
    """
    counted = (renames.where(F.col("name").isNotNull()).groupBy("name")
               .agg(F.max_by(F.struct("new_name", "change_seq"), "change_seq").alias("r"))
               .select("name", "r.new_name", "r.change_seq"))
    observers = chk.select(F.col("observer").alias("new_name")).distinct()
    targets = (counted.where(is_nonempty("new_name")).groupBy("new_name")
               .agg(F.count(F.lit(1)).alias("_claims")))
    judged = (counted.join(observers.withColumn("_taken", F.lit(True)), "new_name", "left")
              .join(targets, "new_name", "left")
              .withColumn("reason",
                          F.when(~is_nonempty("new_name"), F.lit("empty_name"))
                          .when(F.col("_taken") & (F.col("new_name") != F.col("name")),
                                F.lit("name_taken"))
                          .when(F.col("_claims") > 1, F.lit("duplicate_target"))))
    accepted = judged.where(F.col("reason").isNull()).select(
        F.col("name").alias("observer"), F.col("new_name").alias("_new"))
    out = chk.join(accepted, "observer", "left").select(
        "id", F.coalesce("_new", "observer").alias("observer"))
    refused = judged.where(F.col("reason").isNotNull()).select("change_seq", "name", "new_name",
                                                               "reason")
    return out, refused


def replace_answers(ans: DataFrame, items: DataFrame, edits: DataFrame,
                    chk: DataFrame | None = None) -> DataFrame:
    """Replace all answers of edited checklists with the submitted set.

    ``edits`` holds (checklist_id, answers JSON text, edit_seq); per checklist
    the latest edit with a readable list counts; with ``chk``, edits of unknown
    checklists change nothing.  Only active items are kept (the edit form offers
    no others), so an answer on an item made inactive disappears; an empty
    list clears the checklist.  New rows get answer_seq numbers after the
    current maximum, in (edit_seq, position) order.
    """
    parsed, ok = parse_answers("answers")
    readable = edits.where(ok | (F.trim("answers") == "[]"))
    if chk is not None:
        readable = readable.join(chk.select(F.col("id").alias("checklist_id")), "checklist_id", "left_semi")
    usable = (readable.groupBy("checklist_id")
              .agg(F.max_by(F.struct("answers", "edit_seq"), "edit_seq").alias("e"))
              .select("checklist_id", F.col("e.answers").alias("answers"),
                      F.col("e.edit_seq").alias("edit_seq")))
    rows = (usable.select("checklist_id", "edit_seq",
                          F.posexplode_outer(F.when(ok, parsed)).alias("pos", "a"))
            .where(F.col("a").isNotNull())
            .select("checklist_id", "edit_seq", "pos",
                    F.col("a.item_id").cast("long").alias("item_id"),
                    answer_value(F.col("a.value")).alias("value"))
            .join(items.where(F.col("is_active")).select(F.col("id").alias("item_id")), "item_id",
                  "left_semi"))
    base = ans.agg(F.coalesce(F.max("answer_seq"), F.lit(0))).scalar()
    numbered = ranked(rows, [F.asc("edit_seq"), F.asc("checklist_id"), F.asc("pos")],
                      name="_n", dtype="long")
    new = numbered.select("checklist_id", "item_id", "value",
                          (base + F.col("_n")).alias("answer_seq"))
    kept = ans.join(usable.select("checklist_id"), "checklist_id", "left_anti")
    return kept.unionByName(new)


# ---------------------------------------------------------------- dimension tables

def _entity(changes: DataFrame, entity: str) -> DataFrame:
    return changes.where(F.col("entity") == entity)


def _with_added(base: DataFrame, adds: DataFrame, cols: list[Column], used: list[DataFrame]) -> DataFrame:
    """Base rows (live since the start) plus added rows with fresh ids.

    Fresh ids lie above those of the table and of ``used``, one-column tables
    of ids that facts or the feed name: deleted rows may still be referenced.
    """
    top = F.greatest(*(ids.agg(F.coalesce(F.max(ids.columns[0]), F.lit(0))).scalar() for ids in [base.select("id"), *used]))
    numbered = ranked(adds, [F.asc("change_seq")], name="_n", dtype="long")
    added = numbered.select((top + F.col("_n")).alias("id"), *cols,
                            F.col("change_seq").alias("_since"))
    return base.withColumn("_since", F.lit(-1).cast("long")).unionByName(added)


def _latest_per_target(df: DataFrame, target: str, value: Column, alias: str) -> DataFrame:
    return df.groupBy(F.col(target).alias("id")).agg(
        F.max("change_seq").alias(f"{alias}_seq"), F.max_by(value, "change_seq").alias(alias))


def _deletes(changes: DataFrame, target: str) -> DataFrame:
    return (changes.where((F.col("action") == "delete") & F.col(target).isNotNull())
            .groupBy(F.col(target).alias("id")).agg(F.max("change_seq").alias("_del_seq")))


def apply_department_changes(dept: DataFrame, changes: DataFrame, used: Sequence[DataFrame] = ()) -> DataFrame:
    """Add, rename and delete departments; nothing cascades."""
    ch = _entity(changes, "department")
    adds = ch.where((F.col("action") == "add") & is_nonempty("name"))
    rows = _with_added(dept, adds, [F.col("name")], [ch.select("department_id"), *used])
    edits = _latest_per_target(ch.where((F.col("action") == "edit") & is_nonempty("name")
                                        & F.col("department_id").isNotNull()),
                               "department_id", F.col("name"), "_name")
    dels = _deletes(ch, "department_id")
    out = rows.join(edits, "id", "left").join(dels, "id", "left")
    live = F.col("_del_seq").isNull() | (F.col("_del_seq") < F.col("_since"))
    edited = F.col("_name_seq") > F.col("_since")
    return out.where(live).select("id", F.when(edited, F.col("_name")).otherwise(F.col("name"))
                                  .alias("name"))


def apply_employee_changes(emp: DataFrame, changes: DataFrame, used: Sequence[DataFrame] = ()) -> DataFrame:
    """Add, edit (name and department together) and delete employees; nothing cascades."""
    ch = _entity(changes, "employee")
    valid = is_nonempty("name") & F.col("department_id").isNotNull()
    adds = ch.where((F.col("action") == "add") & valid)
    rows = _with_added(emp, adds, [F.col("name"), F.col("department_id")], [ch.select("employee_id"), *used])
    edits = _latest_per_target(ch.where((F.col("action") == "edit") & valid
                                        & F.col("employee_id").isNotNull()),
                               "employee_id", F.struct("name", "department_id"), "_e")
    dels = _deletes(ch, "employee_id")
    out = rows.join(edits, "id", "left").join(dels, "id", "left")
    live = F.col("_del_seq").isNull() | (F.col("_del_seq") < F.col("_since"))
    edited = F.col("_e_seq") > F.col("_since")
    return out.where(live).select(
        "id", F.when(edited, F.col("_e.name")).otherwise(F.col("name")).alias("name"),
        F.when(edited, F.col("_e.department_id")).otherwise(F.col("department_id"))
        .alias("department_id"))


def apply_item_changes(items: DataFrame, changes: DataFrame, used: Sequence[DataFrame] = ()) -> DataFrame:
    """Add (active), relabel, toggle and delete checkpoints; answers are untouched."""
    ch = _entity(changes, "item")
    adds = ch.where((F.col("action") == "add") & is_nonempty("name"))
    rows = _with_added(items, adds, [F.col("name").alias("label"), F.lit(True).alias("is_active")],
                       [ch.select("item_id"), *used])
    edits = _latest_per_target(ch.where((F.col("action") == "edit") & is_nonempty("name")
                                        & F.col("item_id").isNotNull()),
                               "item_id", F.col("name"), "_label")
    toggles = ch.where((F.col("action") == "toggle") & F.col("item_id").isNotNull()).select(
        F.col("item_id").alias("id"), F.col("change_seq").alias("_t_seq"))
    flips = (rows.select("id", "_since").join(toggles, "id")
             .where(F.col("_t_seq") > F.col("_since"))
             .groupBy("id").agg(F.count(F.lit(1)).alias("_flips")))
    dels = _deletes(ch, "item_id")
    out = rows.join(edits, "id", "left").join(flips, "id", "left").join(dels, "id", "left")
    live = F.col("_del_seq").isNull() | (F.col("_del_seq") < F.col("_since"))
    edited = F.col("_label_seq") > F.col("_since")
    flipped = F.coalesce(F.col("_flips"), F.lit(0)) % 2 == 1
    return out.where(live).select(
        "id", F.when(edited, F.col("_label")).otherwise(F.col("label")).alias("label"),
        F.when(flipped, ~F.col("is_active")).otherwise(F.col("is_active")).alias("is_active"))


def toggle_items(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Flip is_active of items with an odd number of toggle requests."""
    toggles = (changes.where((F.col("entity") == "item") & (F.col("action") == "toggle"))
               .groupBy(F.col("item_id").alias("id")).agg(F.count(F.lit(1)).alias("_n")))
    out = items.join(toggles, "id", "left")
    flipped = F.coalesce(F.col("_n"), F.lit(0)) % 2 == 1
    return out.select("id", "label", F.when(flipped, ~F.col("is_active"))
                      .otherwise(F.col("is_active")).alias("is_active"))
