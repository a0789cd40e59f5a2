"""Streaming ingestion, counters and report state.

Every job takes a streaming DataFrame (any source: a folder of Parquet files,
Kafka, ...), a store folder and a checkpoint folder, and runs with
``foreachBatch``.  Each attempt at a micro-batch writes its rows to a folder
of its own, ``<store>/<table>/batch-<id>/attempt-<uuid>``, and then a commit
marker ``<store>/_commits/batch-<id>-<uuid>``.  A batch replayed after a stop
finds its marker and only brings the stream's state up to date; an attempt
cut short has no marker and is ignored by readers.  Nothing is overwritten or
removed, and with the query's checkpoint (offsets plus state) every batch
lands exactly once.

* Ingestion adds to the stored tables that all reports read.  It keeps the ids
  of all submissions seen so far as stream state, and compares a batch only
  with stored ids in its own range.  Copies that a task reads together are
  dropped before the shuffle, so a submission resent millions of times does
  not load one task.  There is no watermark, so a late post is never dropped.
* Counters are stateful aggregations in update mode: each batch writes the
  keys it changed with their new totals, and readers take the newest batch's
  value per key.  Late rows update old days and weeks; nothing is dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hazardlens.functions.periods import monday_col
from hazardlens.operators import changes as ch
from hazardlens.operators.compliance import observer_weeks
from hazardlens.sources import ingest
from hazardlens.sources.batches import ATTEMPT, BATCH, STREAMED, read_store
from hazardlens.sources.intake import take_checklists, take_observations
from hazardlens.sources.tables import load_enlarged

def _commit_glob(store: str, batch_id: int) -> str:
    return f"{store}/_commits/batch-{batch_id:09d}-*"


def _committed(spark: SparkSession, store: str, batch_id: int) -> bool:
    try:
        return spark.read.parquet(_commit_glob(store, batch_id)).limit(1).count() > 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def _write_batch(df: DataFrame, store: str, table: str, batch_id: int, attempt: str) -> None:
    (df.withColumn(BATCH, F.lit(batch_id).cast("long")).withColumn(ATTEMPT, F.lit(attempt))
     .write.mode("errorifexists").parquet(f"{store}/{table}/batch-{batch_id:09d}/attempt-{attempt}"))


def _commit(spark: SparkSession, store: str, batch_id: int, attempt: str) -> None:
    (spark.createDataFrame([(batch_id, attempt)], f"{BATCH} long, {ATTEMPT} string").coalesce(1)
     .write.mode("errorifexists").parquet(f"{store}/_commits/batch-{batch_id:09d}-{attempt}"))


def _once(store: str, write_tables):
    """A foreachBatch function that writes each micro-batch exactly once (see module notes)."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _committed(spark, store, batch_id):
            # The rows are written already, but the stream's state needs the whole batch again.
            batch.write.format("noop").mode("overwrite").save()
            return
        attempt = uuid.uuid4().hex
        write_tables(batch, batch_id, lambda df, table: _write_batch(df, store, table, batch_id,
                                                                     attempt))
        _commit(spark, store, batch_id, attempt)
    return run


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode outputs: each key's row from the newest batch that wrote it."""
    cols = [c for c in df.columns if c not in keys and c != BATCH]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), BATCH).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def _run(query, available_now: bool = True):
    q = query.trigger(availableNow=True).start() if available_now else query.start()
    if available_now:
        q.awaitTermination()
    return q


def _start(df: DataFrame, store: str, checkpoint: str, write_tables, available_now: bool,
           mode: str = "append"):
    return _run(df.writeStream.outputMode(mode).foreachBatch(_once(store, write_tables))
                .option("checkpointLocation", checkpoint), available_now)


# ---------------------------------------------------------------- ingestion

def _without_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per submission_id of each Arrow batch."""
    for batch in batches:
        rows = pa.table({"id": batch.column("submission_id"), "at": pa.array(range(batch.num_rows), pa.int64())})
        first = rows.group_by("id").aggregate([("at", "min")])["at_min"]
        yield batch.take(first.combine_chunks())


def _new_submissions(feed: DataFrame) -> DataFrame:
    """The stream's submissions, each once over the whole life of the stream."""
    return ingest.distinct_submissions(feed.mapInArrow(_without_copies, feed.schema))


def ingest_observations_stream(feed: DataFrame, root: str, additions: str, checkpoint: str,
                               available_now: bool = True):
    """Take hazard-report posts into the stored tables under ``root`` as they arrive.

    Accepted reports are appended to ``additions`` in the stored table's own
    columns, where reports find them (see ``load_table``); refused posts go to a
    quarantine table there.  A post whose id is stored already adds nothing.
    ``accepted_observations`` logs what each batch accepted.
    """
    def write(batch: DataFrame, batch_id: int, put) -> None:
        accepted, _new = take_observations(batch, root, additions)
        put(accepted, "accepted_observations")

    return _start(_new_submissions(feed), additions, checkpoint, write, available_now)


def ingest_checklists_stream(feed: DataFrame, root: str, additions: str, checkpoint: str,
                             available_now: bool = True):
    """Take checklist posts into the stored checklists and answers, as ``ingest_observations_stream`` does reports.

    ``accepted_checklists`` logs the headers with their number of answers.
    """
    def write(batch: DataFrame, batch_id: int, put) -> None:
        headers, _new = take_checklists(batch, root, additions)
        put(headers, "accepted_checklists")

    return _start(_new_submissions(feed), additions, checkpoint, write, available_now)


def ingest_comments_stream(feed: DataFrame, additions: str, checkpoint: str,
                           available_now: bool = True):
    """Clean comments as they arrive and add them to the stored ones; empty posts are quarantined.

    Comments have no id and repeated posts are kept, so reports read them by
    committed batch and a batch that runs again after a stop counts once.
    """
    def write(batch: DataFrame, batch_id: int, put) -> None:
        accepted, rejected = ingest.ingest_comments(batch)
        put(accepted, f"{STREAMED}comments")
        put(rejected, "comment_rejects")

    return _start(feed, additions, checkpoint, write, available_now)


def observer_compliance_stream(feed: DataFrame, root: str, additions: str, checkpoint: str,
                               available_now: bool = True):
    """Take checklist posts into the stored tables under ``root`` and keep every observer's weekly compliance.

    Accepted checklists and answers are appended to ``additions`` in the stored
    tables' own columns, where reports find them (see ``load_table``); refused
    posts go to a quarantine table there.  A post already stored adds nothing,
    so a batch that runs again after a stop is harmless.  Each batch counts only
    the observers' weeks that it names, over all stored checklists; the first
    one counts everything.  ``final_counts`` of ``observer_weeks`` reads the result.
    """
    def write(batch: DataFrame, batch_id: int, put) -> None:
        headers, _new = take_checklists(batch, root, additions)
        checklists = load_enlarged(batch.sparkSession, root, additions, "bbs_checklists")
        if batch_id:
            named = headers.select(F.col("observer").alias("_who"), monday_col("date_of_observation").alias("_week")).distinct()
            checklists = checklists.join(named, (F.col("observer") == F.col("_who"))
                                         & (monday_col("date_of_observation") == F.col("_week")), "left_semi")
        put(observer_weeks(checklists), "observer_weeks")

    return _start(feed, additions, checkpoint, write, available_now)


# ---------------------------------------------------------------- counters

def _update_counts(counts: DataFrame, store: str, table: str, checkpoint: str,
                   available_now: bool):
    def write(batch: DataFrame, batch_id: int, put) -> None:
        put(batch, table)

    return _start(counts, store, checkpoint, write, available_now, mode="update")


def daily_report_counts_stream(reports: DataFrame, store: str, checkpoint: str,
                               available_now: bool = True):
    """Reports per (author, day), kept current as reports arrive, late ones included."""
    counts = (reports.groupBy("generated_by", F.to_date("timestamp").alias("date"))
              .agg(F.count(F.lit(1)).alias("count")))
    return _update_counts(counts, store, "daily_report_counts", checkpoint, available_now)


def unsafe_item_counts_stream(answers: DataFrame, checklists: DataFrame, store: str,
                              checkpoint: str, available_now: bool = True):
    """Unsafe answers per (checklist week, item), kept current as answers arrive.

    Answers are joined to the checklist table (static); answers without a
    checklist drop out.  A back-dated checklist updates its old week.
    """
    week = monday_col("date_of_observation")
    unsafe = (answers.where(F.col("value") == "unsafe").select("checklist_id", "item_id")
              .join(checklists.select(F.col("id").alias("checklist_id"), "date_of_observation"),
                    "checklist_id"))
    counts = unsafe.groupBy(week.alias("week_start"), "item_id").agg(F.count(F.lit(1)).alias("count"))
    return _update_counts(counts, store, "unsafe_item_counts", checkpoint, available_now)


def observation_state_stream(changes: DataFrame, store: str, checkpoint: str,
                             available_now: bool = True):
    """Per report, the decisive edit, status update and delete so far, kept as stream state.

    ``current_observations`` applies the newest overrides to the report table.
    """
    overrides = ch.change_overrides(changes)
    return _update_counts(overrides, store, "observation_overrides", checkpoint, available_now)


def current_observations(spark: SparkSession, obs: DataFrame, store: str) -> DataFrame:
    """The report table with the stream's newest overrides applied."""
    overrides = latest_per_key(read_store(spark, store, "observation_overrides"), ["observation_id"])
    return ch.apply_overrides(obs, overrides)


def final_counts(spark: SparkSession, store: str, table: str, keys: list[str]) -> DataFrame:
    return latest_per_key(read_store(spark, store, table), keys)


def appended(spark: SparkSession, store: str, table: str) -> DataFrame:
    return read_store(spark, store, table).drop(BATCH)
