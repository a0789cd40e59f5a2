"""Bulk edits against brute-force sequential application, on made-up feeds and the test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hazardlens.functions.ranking import positions_within, ranked
from hazardlens.operators import changes as ch
from hazardlens.operators import roster
from hazardlens.sources import schemas
from hazardlens.sources.tables import load_table
from tests.conftest import data_dir, rows_of

T = dt.datetime(2024, 1, 1)


def _admin(rows):
    full = [(seq, T, "admin", ent, act, uid, dep, emp, item, name, new)
            for seq, ent, act, uid, dep, emp, item, name, new in rows]
    return full


def sequential_roster(users, changes):
    """Apply user changes one at a time, as a request handler would."""
    roster_now = dict(users)
    top = max(roster_now, default=0)
    n = 0
    for seq, _t, _by, ent, act, uid, _d, _e, _i, name, _new in sorted(changes, key=lambda r: r[0]):
        if ent != "user":
            continue
        if act == "add":
            n += 1
            if name and name not in roster_now.values():
                roster_now[top + n] = name
        elif act == "edit":
            if uid in roster_now and name and all(v != name for k, v in roster_now.items() if k != uid):
                roster_now[uid] = name
        elif act == "delete":
            roster_now.pop(uid, None)
    return sorted(roster_now.values())


def test_roster_matches_sequential_application(spark):
    users = [(1, "ana"), (2, "ben"), (3, "cy")]
    # a chain: ben renames away, then a new user takes "ben", then ana tries "cy" (taken),
    # cy is deleted, then ana takes "cy"; an add of an existing name and an empty name fail
    feed = _admin([
        (1, "user", "add", None, None, None, None, "ana", None),
        (2, "user", "edit", 2, None, None, None, "benji", None),
        (3, "user", "add", None, None, None, None, "ben", None),
        (4, "user", "edit", 1, None, None, None, "cy", None),
        (5, "user", "delete", 3, None, None, None, None, None),
        (6, "user", "edit", 1, None, None, None, "cy", None),
        (7, "user", "add", None, None, None, None, "", None),
        (8, "user", "edit", 9, None, None, None, "zed", None),
        (9, "user", "add", None, None, None, None, "ana", None),
        (10, "user", "edit", 2, None, None, None, "benji", None),
    ])
    got, refused = roster.apply_roster_changes(
        spark.createDataFrame(users, schemas.USERS), spark.createDataFrame(feed, schemas.ADMIN_CHANGES))
    assert sorted(r.username for r in got.collect()) == sequential_roster(users, feed)
    reasons = {r.change_seq: r.reason for r in refused.collect()}
    assert reasons == {1: "name_taken", 4: "name_taken", 7: "empty_name", 8: "unknown_user"}


def test_roster_on_test_tables(spark):
    root = data_dir("sf0.01")
    users, admin = load_table(spark, root, "users"), load_table(spark, root, "admin_changes")
    got, _ = roster.apply_roster_changes(users, admin)
    expected = sequential_roster([tuple(r) for r in users.collect()], [tuple(r) for r in admin.collect()])
    assert sorted(r.username for r in got.collect()) == expected


def test_department_fold_matches_sequential(spark):
    dept = [(1, "Paint"), (2, "Weld")]
    feed = _admin([
        (1, "department", "edit", None, 1, None, None, "Paint Shop", None),
        (2, "department", "delete", None, 2, None, None, None, None),
        (3, "department", "edit", None, 2, None, None, "Welding", None),
        (4, "department", "add", None, None, None, None, "Stores", None),
        (5, "department", "add", None, None, None, None, "", None),
        (6, "department", "edit", None, 1, None, None, "", None),
        (7, "department", "edit", None, 3, None, None, "Stores B", None),
    ])
    got = ch.apply_department_changes(spark.createDataFrame(dept, schemas.DEPARTMENTS),
                                      spark.createDataFrame(feed, schemas.ADMIN_CHANGES))
    assert sorted((r.id, r.name) for r in got.collect()) == [(1, "Paint Shop"), (4, "Stores")]  # the feed names 3, so it isn't fresh


def test_item_toggles_count_parity(spark):
    items = spark.createDataFrame([(1, "Gloves", True), (2, "Posture", True)], schemas.ITEMS)
    feed = spark.createDataFrame(_admin([
        (1, "item", "toggle", None, None, None, 1, None, None),
        (2, "item", "toggle", None, None, None, 2, None, None),
        (3, "item", "toggle", None, None, None, 2, None, None),
        (4, "item", "toggle", None, None, None, 7, None, None)]), schemas.ADMIN_CHANGES)
    got = {r.id: r.is_active for r in ch.toggle_items(items, feed).collect()}
    assert got == {1: False, 2: True}


def test_observer_renames(spark):
    chk = spark.createDataFrame([(1, "ana", 1, 1, T), (2, "ben", 1, 1, T), (3, "cy", 1, 1, T),
                                 (4, "dee", 1, 1, T)], schemas.CHECKLISTS)
    renames = spark.createDataFrame(_admin([
        (1, "observer", "rename", None, None, None, None, "ana", "ben"),
        (2, "observer", "rename", None, None, None, None, "ben", "ben"),
        (3, "observer", "rename", None, None, None, None, "cy", "zed"),
        (4, "observer", "rename", None, None, None, None, "dee", "zed"),
        (5, "observer", "rename", None, None, None, None, "ana", "ann")]), schemas.ADMIN_CHANGES)
    out, refused = ch.rename_observers(chk, renames)
    assert {r.id: r.observer for r in out.collect()} == {1: "ann", 2: "ben", 3: "cy", 4: "dee"}
    assert {r.name: r.reason for r in refused.collect()} == {"cy": "duplicate_target",
                                                             "dee": "duplicate_target"}


def test_ranked_matches_a_sort(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 37).alias("k"), (F.col("id") * 7919 % 5000).alias("v"))
    got = [(r.rank, r.k, r.v) for r in ranked(df, [F.desc("k"), F.asc("v")]).collect()]
    expected = sorted(((r.k, r.v) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert sorted(got) == [(i + 1, k, v) for i, (k, v) in enumerate(expected)]


def test_positions_within_groups(spark):
    # one group holds most rows, as a hot key would
    df = spark.range(0, 3000, numPartitions=5).select(
        F.when(F.col("id") < 2000, F.lit(1)).otherwise(F.col("id") % 10).alias("g"),
        F.col("id").alias("v"))
    got = positions_within(df, ["g"], [F.desc("v")])
    by_group = {}
    for r in df.collect():
        by_group.setdefault(r.g, []).append(r.v)
    expected = sorted((g, i + 1, v) for g, vs in by_group.items()
                      for i, v in enumerate(sorted(vs, reverse=True)))
    assert sorted((r.g, r.position, r.v) for r in got.collect()) == expected


def test_change_batch_deletes_and_releases(spark):
    root = data_dir("sf0.01")
    obs, comments = load_table(spark, root, "observations"), load_table(spark, root, "comments")
    changes = load_table(spark, root, "observation_changes")
    nxt, nxt_comments, released = ch.apply_observation_changes(obs, comments, changes)
    deleted = {r.observation_id for r in changes.where("kind = 'delete'").collect()}
    ids = {r.id for r in nxt.select("id").collect()}
    assert not ids & deleted
    assert ids | (deleted & {r.id for r in obs.select("id").collect()}) == {r.id for r in obs.select("id").collect()}
    assert nxt_comments.where(F.col("observation_id").isin(*deleted)).count() == 0
    kept_paths = {r.path for r in ch.photo_paths(nxt).collect()}
    assert not kept_paths & {r.path for r in released.collect()}


def test_published_versions_switch_together(spark, scratch):
    from hazardlens.sources.publish import publish, published_tables, read_published

    a = spark.createDataFrame([(1,)], "id long")
    b = spark.createDataFrame([(2,), (3,)], "id long")
    first = publish(spark, scratch, {"left": a, "right": a})
    second = publish(spark, scratch, {"left": b, "right": lambda w: w["left"].where("id = 3")})
    assert published_tables(spark, scratch) == second != first
    assert [r.id for r in read_published(spark, scratch, "right").collect()] == [3]


def test_clustered_copy_gives_the_same_reports(spark, scratch):
    from hazardlens.plans import edits, reports

    root = data_dir("sf0.01")
    counts = {r.table_name: r.row_count for r in edits.cluster_tables(spark, root, scratch).collect()}
    assert counts["observations"] == load_table(spark, root, "observations").count()
    for job in (reports.bbs_kpis, reports.sor_weekly_compliance, reports.observation_report_page):
        assert rows_of(job(spark, scratch)) == rows_of(job(spark, root))


def sequential_observers(observers, events):
    """Apply observer deletes and renames one at a time, as request handlers would."""
    current = {o: o for o in observers}          # group -> current name (None when deleted)
    for seq, action, name, new in sorted(events):
        holder = next((g for g, n in current.items() if n == name), None)
        if holder is None:
            continue
        if action == "delete":
            current[holder] = None
        elif new and all(n != new for g, n in current.items() if g != holder):
            current[holder] = new
    return current


def test_observer_changes_follow_feed_order(spark):
    from hazardlens.operators.observers import apply_observer_changes

    chk = spark.createDataFrame([(i, o, 1, 1, T) for i, o in enumerate(
        ["ana", "ana", "ben", "cy", "dee", "eve"], start=1)], schemas.CHECKLISTS)
    # rename then delete under the new name; a freed name taken later; a blocked rename;
    # a delete of a name nobody holds any more; a rename chain
    events = [(1, "rename", "ana", "zed"), (2, "delete", "zed", None), (3, "rename", "ben", "cy"),
              (4, "rename", "cy", "cyril"), (5, "rename", "ben", "cy"), (6, "delete", "ana", None),
              (7, "rename", "dee", ""), (8, "rename", "eve", "dee2"), (9, "rename", "dee2", "eve2")]
    feed = spark.createDataFrame(_admin([(seq, "observer", act, None, None, None, None, name, new)
                                         for seq, act, name, new in events]), schemas.ADMIN_CHANGES)
    out, refused = apply_observer_changes(chk, feed)
    expected = sequential_observers(["ana", "ben", "cy", "dee", "eve"],
                                    [(s, a, n, w) for s, a, n, w in events])
    got = {r.id: r.observer for r in out.collect()}
    initial = {1: "ana", 2: "ana", 3: "ben", 4: "cy", 5: "dee", 6: "eve"}
    assert got == {i: expected[o] for i, o in initial.items() if expected[o] is not None}
    assert {r.change_seq: r.reason for r in refused.collect()} == {
        3: "name_taken", 6: "unknown_observer", 7: "empty_name"}


def test_new_rows_get_ids_that_no_fact_names(spark):
    feed = _admin([(1, "employee", "add", None, 7, None, None, "New", None)])
    seen = spark.createDataFrame([(12,), (3,)], "employee_id long")
    got = ch.apply_employee_changes(spark.createDataFrame([(5, "Old", 7)], schemas.EMPLOYEES),
                                    spark.createDataFrame(feed, schemas.ADMIN_CHANGES), [seen])
    assert sorted(r.id for r in got.collect()) == [5, 13]


def test_long_rename_chains_and_many_claims_on_one_name(spark):
    users = [(i, f"n{i}") for i in range(51)]
    # Each user takes the name that the next one freed just before; the last name is free from the start.
    chain = [(100 - i, "user", "edit", i, None, None, None, f"n{i + 1}", None) for i in range(51)]
    adds = [(1000 + i, "user", "add", None, None, None, None, "wanted", None) for i in range(3000)]
    found, refused = roster.apply_roster_changes(spark.createDataFrame(users, schemas.USERS),
                                                 spark.createDataFrame(_admin(chain + adds), schemas.ADMIN_CHANGES))
    names = {r.id: r.username for r in found.collect()}
    assert [names[i] for i in range(51)] == [f"n{i + 1}" for i in range(51)]
    assert sorted(names.values()).count("wanted") == 1 and len(names) == 52
    assert {(r.reason, r.change_seq >= 1001) for r in refused.collect()} == {("name_taken", True)}
