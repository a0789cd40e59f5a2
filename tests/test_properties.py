"""Properties that must hold for any input: paging, partitioning, ingestion laws, grids."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazardlens.functions.ranking import ranked
from hazardlens.operators import compliance as comp
from hazardlens.operators import observations as sor
from hazardlens.plans import edits
from hazardlens.sources import schemas
from hazardlens.sources.tables import load_table
from tests.conftest import data_dir, rows_of

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

_times = st.integers(min_value=0, max_value=20).map(
    lambda h: dt.datetime(2024, 3, 4) + dt.timedelta(hours=h * 7))


def _reports(spark, stamps):
    rows = [(i + 1, ts, "physical", "Unsafe Act", "d", None, None, None, None, None, "Open",
             ["ana", "ben", "cy"][i % 3], None, None, None, None) for i, ts in enumerate(stamps)]
    return spark.createDataFrame(rows, schemas.OBSERVATIONS)


@SETTINGS
@given(stamps=st.lists(_times, min_size=0, max_size=25), limit=st.integers(1, 7))
def test_pages_partition_the_reports(spark, stamps, limit):
    obs = _reports(spark, stamps)
    seen = []
    for offset in range(0, max(len(stamps), 1), limit):
        page = sor.page_observations(obs, limit=limit, offset=offset).orderBy("rank").collect()
        assert all(r.total == len(stamps) for r in page)
        seen.extend((r.rank, r.id) for r in page)
    expected = sorted(((ts, i + 1) for i, ts in enumerate(stamps)), key=lambda t: (t[0], t[1]),
                      reverse=True)
    assert seen == [(n + 1, i) for n, (_, i) in enumerate(expected)]


@SETTINGS
@given(stamps=st.lists(st.none() | _times, min_size=1, max_size=25), limit=st.integers(1, 7))
def test_pages_opened_at_their_first_report_equal_those_by_offset(spark, stamps, limit):
    obs = _reports(spark, stamps).repartition(3)
    starts = sor.page_starts(obs, limit).orderBy("page").collect()
    assert [r.page for r in starts] == list(range(1, -(-len(stamps) // limit) + 1))
    for start in {starts[0], starts[len(starts) // 2], starts[-1]}:
        by_offset = sor.page_observations(obs, limit=limit, offset=(start.page - 1) * limit).orderBy("rank").collect()
        assert [r.id for r in sor.observations_from(obs, start.timestamp, start.id, limit).collect()] == [r.id for r in by_offset]


@SETTINGS
@given(parts=st.integers(1, 9), keys=st.lists(st.integers(0, 5), min_size=1, max_size=60))
def test_ranks_ignore_partitioning(spark, parts, keys):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long")
    base = rows_of(ranked(df, [F.asc("k"), F.desc("i")]))
    assert rows_of(ranked(df.repartition(parts), [F.asc("k"), F.desc("i")])) == base


@SETTINGS
@given(stamps=st.lists(_times, min_size=0, max_size=30))
def test_grid_has_six_rows_per_user(spark, stamps):
    users = spark.createDataFrame([(1, "ana"), (2, "ben"), (3, "dee")], schemas.USERS)
    grid = comp.sor_compliance_grid(_reports(spark, stamps), users, "2024-03-06")
    counts = {r.user_id: r["count"] for r in grid.groupBy("user_id").count().collect()}
    assert counts == {1: 6, 2: 6, 3: 6}
    assert {r.date for r in grid.collect()} == {dt.date(2024, 3, 4) + dt.timedelta(days=d)
                                                for d in range(6)}


def test_ingestion_accepts_and_refuses_each_submission_once(spark):
    root = data_dir("sf0.01")
    feed = load_table(spark, root, "observation_submissions")
    accepted = edits.ingest_observations(spark, root).select(F.col("id").alias("k"))
    refused = edits.observation_submission_rejects(spark, root).select(F.col("submission_id").alias("k"))
    both = accepted.unionByName(refused)
    assert both.count() == both.distinct().count() == feed.select("submission_id").distinct().count()
    ck = load_table(spark, root, "checklist_submissions")
    headers = edits.checklist_submission_answers(spark, root).select("checklist_id").distinct()
    rejects = edits.checklist_submission_rejects(spark, root).select("submission_id")
    assert headers.join(rejects, headers.checklist_id == rejects.submission_id).count() == 0
    assert (edits.ingest_checklists(spark, root).count() + rejects.count()
            == ck.select("submission_id").distinct().count())


def test_deleting_leaves_no_orphans(spark):
    root = data_dir("sf0.01")
    nxt = edits.delete_observations(spark, root)
    deleted = (load_table(spark, root, "observation_changes").where("kind = 'delete'")
               .select(F.col("observation_id").alias("id")))
    assert nxt.join(deleted, "id", "left_semi").count() == 0
    assert nxt.count() == load_table(spark, root, "observations").join(deleted, "id", "left_anti").count()


def test_rerun_of_ingestion_appends_nothing_twice(spark, scratch):
    root = data_dir("sf0.01")
    first = edits.ingest_observations(spark, root, out=scratch).count()
    edits.ingest_observations(spark, root, out=scratch)
    stored = spark.read.parquet(f"{scratch}/observations.parquet")
    assert stored.count() == stored.select("id").distinct().count() == first
    edits.ingest_checklists(spark, root, out=scratch)
    edits.ingest_checklists(spark, root, out=scratch)
    answers = load_table(spark, scratch, "bbs_checklist_answers")
    assert (answers.count() == answers.select("answer_seq").distinct().count()
            == edits.checklist_submission_answers(spark, root).count())


@SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(0, 10 ** 9), st.integers(1, 10 ** 9)), min_size=2,
                      max_size=12))
def test_ratio_key_orders_fractions_exactly(spark, pairs):
    from fractions import Fraction

    from hazardlens.functions.rounding import ratio_sort_key

    rows = [(min(n, d), d) for n, d in pairs]
    df = spark.createDataFrame(rows, "n long, d long").select("n", "d", ratio_sort_key("n", "d").alias("k"))
    got = [(r.n, r.d, r.k) for r in df.collect()]
    for n1, d1, k1 in got:
        for n2, d2, k2 in got:
            assert (Fraction(n1, d1) < Fraction(n2, d2)) == (k1 < k2)
            assert (Fraction(n1, d1) == Fraction(n2, d2)) == (k1 == k2)
