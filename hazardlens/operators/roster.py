"""User roster changes with unique usernames.

Each add or rename of a user is checked against the roster as it stands at
that moment, so the outcome of one change can depend on earlier ones (a rename
frees a name that a later add may take).  Changes can only affect each other
if they share a user or a name, directly or through other changes.  Such
changes form a group, and every group is applied in feed order on its own, so
groups run in parallel and users that the feed doesn't touch are left alone.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.components import components
from hazardlens.functions.ranking import ranked
from hazardlens.session import shared_dir, stored


def _claims(users: DataFrame, changes: DataFrame) -> DataFrame:
    """The user changes (change_seq, action, user_id, name), with a fresh id for each add."""
    ch = changes.where(F.col("entity") == "user")
    # Above every id in use or named by the feed, so that a new user inherits nothing.
    top = F.greatest(users.agg(F.coalesce(F.max("id"), F.lit(0))).scalar(),
                     changes.agg(F.coalesce(F.max("user_id"), F.lit(0))).scalar())
    adds = ranked(ch.where(F.col("action") == "add"), [F.asc("change_seq")], name="_n", dtype="long")
    others = ch.where(F.col("action").isin("edit", "delete"))
    return adds.select("change_seq", "action", (top + F.col("_n")).alias("user_id"), "name").unionByName(
        others.select("change_seq", "action", "user_id", F.when(F.col("action") == "edit", F.col("name")).alias("name")))


def _fold(rows: pd.DataFrame) -> pd.DataFrame:
    """Apply one group's changes in order to its users (change_seq -1); return users, and refusals with a reason."""
    names, holders, refused = {}, {}, []
    for seq, action, user, name in rows.sort_values("change_seq")[["change_seq", "action", "user_id", "name"]].itertuples(index=False):
        user = None if pd.isna(user) else int(user)
        if action == "delete":
            if user in names:
                holders.pop(names.pop(user), None)
            continue
        if action != "user":
            reason = ("empty_name" if not isinstance(name, str) or name == "" else
                      "unknown_user" if action == "edit" and user not in names else
                      "name_taken" if holders.get(name, user) != user else None)
            if reason:
                refused.append((seq, action, user, name, reason))
                continue
            holders.pop(names.get(user), None)
        names[user] = name
        holders[name] = user
    kept = [(-1, "user", user, name, None) for user, name in names.items()]
    return pd.DataFrame(kept + refused, columns=["change_seq", "action", "user_id", "name", "reason"]).astype(
        {"change_seq": "int64", "user_id": "Int64"})


def apply_roster_changes(users: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next roster as (username, id), refused changes with their reason).

    add: a non-empty name nobody holds creates a user with a fresh id.  edit:
    an existing user takes a non-empty name no other user holds.  delete:
    removes the user if present.  History elsewhere is not rewritten.
    """
    shared_dir(users.sparkSession)
    claims = stored(_claims(users, changes), "roster-claims")
    by_id = claims.select(F.col("user_id").alias("id")).distinct()
    by_name = claims.select(F.col("name").alias("username")).distinct()
    touched = stored(users.join(by_id, "id", "left_semi").unionByName(users.join(by_name, "username", "left_semi")).distinct()
                     .select(F.lit(-1).cast("long").alias("change_seq"), F.lit("user").alias("action"),
                             F.col("id").alias("user_id"), F.col("username").alias("name")), "roster-touched")
    rows = touched.unionByName(claims)
    # Users and names are nodes, and a row that has both links them.
    user = F.xxhash64(F.lit("user"), F.coalesce("user_id", F.lit(-1)))
    name = F.xxhash64(F.lit("name"), "name")
    groups = components(rows.where("name <> ''").select(user.alias("a"), name.alias("b")))
    folded = stored(rows.withColumn("node", user).join(groups, "node", "left")
                    .groupBy(F.coalesce("component", "node").alias("group"))
                    .applyInPandas(_fold, "change_seq long, action string, user_id long, name string, reason string"), "roster-folded")
    after = folded.where("reason IS NULL").select(F.col("name").alias("username"), F.col("user_id").alias("id"))
    untouched = users.join(touched.select(F.col("user_id").alias("id")), "id", "left_anti").select("username", "id")
    return untouched.unionByName(after), folded.where("reason IS NOT NULL")
