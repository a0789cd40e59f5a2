"""Observer deletes and renames applied one after another, in feed order.

All checklists filed under one observer name share their fate: a rename moves
them all, a delete removes them all, and a rename onto a name another observer
uses is refused, so two observers never merge.  Each event names the observer
by its name at that moment, so what it hits depends on the earlier events, but
only on those linked to it by common names.  Such events form a group, and
every group is applied in feed order on its own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.components import components
from hazardlens.session import shared_dir, stored


def _fold(rows: pd.DataFrame) -> pd.DataFrame:
    """Apply one group's events to its observers (change_seq -1); return each one's last name, and refusals."""
    first_names, out = {}, []
    for seq, action, name, new_name in rows.sort_values("change_seq")[["change_seq", "action", "name", "new_name"]].itertuples(index=False):
        if action == "observer":
            first_names[name] = name
            continue
        empty = not isinstance(new_name, str) or new_name == ""
        reason = ("unknown_observer" if name not in first_names else
                  "empty_name" if action == "rename" and empty else
                  "name_taken" if action == "rename" and new_name != name and new_name in first_names else None)
        if reason:
            out.append((seq, action, name, None if new_name is None or pd.isna(new_name) else new_name, reason))
        elif action == "delete":
            del first_names[name]
        else:
            first_names[new_name] = first_names.pop(name)
    out += [(-1, "observer", first, last, None) for last, first in first_names.items()]
    return pd.DataFrame(out, columns=["change_seq", "action", "name", "new_name", "reason"]).astype({"change_seq": "int64"})


def apply_observer_changes(chk: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(checklists after the observer deletes and renames in feed order, refused events).

    Returns the remaining checklists with their final observer name, and the
    events that did nothing with the reason (unknown_observer, empty_name,
    name_taken).
    """
    shared_dir(chk.sparkSession)
    events = stored(changes.where((F.col("entity") == "observer") & F.col("action").isin("delete", "rename") & F.col("name").isNotNull())
                    .select("change_seq", "action", "name", "new_name"), "observer-events")
    named = events.select("name").union(events.select("new_name")).where("name IS NOT NULL").distinct()
    touched = stored(chk.select(F.col("observer").alias("name")).join(named, "name", "left_semi").distinct()
                     .select(F.lit(-1).cast("long").alias("change_seq"), F.lit("observer").alias("action"), "name",
                             F.lit(None).cast("string").alias("new_name")), "observers-touched")
    groups = components(events.where("action = 'rename' AND new_name <> ''").select(F.xxhash64("name").alias("a"), F.xxhash64("new_name").alias("b")))
    folded = stored(touched.unionByName(events).withColumn("node", F.xxhash64("name")).join(groups, "node", "left")
                    .groupBy(F.coalesce("component", "node").alias("group"))
                    .applyInPandas(_fold, "change_seq long, action string, name string, new_name string, reason string"), "observers-folded")
    final = folded.where("reason IS NULL").select(F.col("name").alias("observer"), F.col("new_name").alias("_final"))
    hit = touched.select(F.col("name").alias("observer"), F.lit(True).alias("_hit"))
    # Observers are few beside checklists; those the feed doesn't name keep theirs.
    out = (chk.join(hit.join(final, "observer", "left"), "observer", "left")
           .where("_hit IS NULL OR _final IS NOT NULL")
           .select("id", F.coalesce("_final", "observer").alias("observer"), "department_id", "employee_id", "date_of_observation"))
    return out, folded.where("reason IS NOT NULL")
