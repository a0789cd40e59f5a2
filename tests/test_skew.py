"""Hot keys: one author, one report thread and one checklist holding a third of all rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hazardlens.operators import checklists as bbs
from hazardlens.operators import compliance as comp
from hazardlens.operators import observations as sor
from hazardlens.sources import schemas

T = dt.datetime(2024, 3, 4, 8)


def _skewed_reports(spark, n=3000):
    df = spark.range(n, numPartitions=6).select(
        (F.col("id") + 1).alias("id"),
        (F.lit(T) + F.expr("make_interval(0, 0, 0, 0, 0, 0, 0)")
         + (F.floor(F.col("id") / 3) % 6) * F.expr("INTERVAL 1 DAY")).cast("timestamp_ntz")
        .alias("timestamp"),
        F.lit("physical").alias("category"), F.lit("Unsafe Act").alias("observation_type"),
        F.lit("d").alias("description"), F.lit(None).cast("string").alias("corrective_actions"),
        F.lit(None).cast("string").alias("preventive_actions"),
        F.lit("Hall").alias("location"), F.lit(None).cast("string").alias("assign_to"),
        F.lit(None).cast("date").alias("due_date"), F.lit("Open").alias("status"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("u"), F.col("id") % 50))
        .alias("generated_by"),
        *[F.lit(None).cast("string").alias(c) for c in ("initial_image_data_url", "initial_image_filename",
                                                        "corrective_photo_data_url",
                                                        "corrective_photo_filename")])
    return spark.createDataFrame(df.collect(), schemas.OBSERVATIONS)


def test_hot_author_counts_and_compliance(spark):
    obs = _skewed_reports(spark)
    counts = {r.generated_by: r["count"] for r in sor.count_by_reporter(obs).collect()}
    assert counts["hot"] == 1000 and sum(counts.values()) == 3000
    users = spark.createDataFrame([(1, "hot"), (2, "u1"), (3, "idle")], schemas.USERS)
    per = {r.username: r.hits for r in comp.sor_user_compliance(obs, users, "2024-03-04").collect()}
    days = {}
    for r in obs.collect():
        key = (r.generated_by, r.timestamp.date())
        days[key] = days.get(key, 0) + 1
    expected = {u: sum(1 for (a, _d), n in days.items() if a == u and n >= 3)
                for u in ("hot", "u1", "idle")}
    assert per == expected and per["hot"] == 6


def test_counts_aggregate_before_the_shuffle(spark, capsys):
    obs = _skewed_reports(spark)
    sor.location_status(obs).explain()
    plan = capsys.readouterr().out
    # a partial aggregate runs in each task before the exchange
    assert plan.rindex("HashAggregate") > plan.index("Exchange")
    assert "partial_count" in plan


def test_hot_thread_positions(spark):
    obs = _skewed_reports(spark, 30)
    rows = [(1, "a", f"c{i}", T + dt.timedelta(seconds=i)) for i in range(900)]
    rows += [(i % 29 + 2, "b", "x", T) for i in range(1800)]
    comments = spark.createDataFrame(rows, schemas.COMMENTS).repartition(7)
    threads = sor.comment_threads(obs, comments)
    hot = sorted((r.position, r.comment_text) for r in threads.where("observation_id = 1").collect())
    assert hot == [(i + 1, f"c{i}") for i in range(900)]
    sizes = {r.observation_id: (r.n, r.top) for r in
             threads.groupBy("observation_id").agg(F.count(F.lit(1)).alias("n"),
                                                   F.max("position").alias("top")).collect()}
    assert all(n == top for n, top in sizes.values())


def test_hot_checklist_answers(spark):
    chk = spark.createDataFrame([(1, "ana", 1, 1, T), (2, "ana", 1, 2, T)], schemas.CHECKLISTS)
    ans = spark.createDataFrame(
        [(1, i % 5 + 1, "unsafe" if i % 2 else "safe", i) for i in range(2000)]
        + [(2, 1, "unsafe", 5000)], schemas.ANSWERS)
    scoped = bbs.scope_checklists(chk, "daily", as_of="2024-03-04")
    k = bbs.bbs_kpis(scoped, ans).first()
    assert (k.total_reports, k.safe, k.unsafe) == (2, 1000, 1001)
    latest = {(r.checklist_id, r.item_id): r.value for r in bbs.latest_answers(ans).collect()}
    assert (latest[(1, 1)], latest[(1, 2)], latest[(2, 1)]) == ("unsafe", "safe", "unsafe")
