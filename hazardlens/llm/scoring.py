"""Log probabilities of documents under models of the corpus they come from.

Two models learn from nine tenths of the documents: the smoothed frequencies of
whole words, and a context-tree weighting model of bytes.  A low score per byte
marks text unlike the rest: noise, markup, other languages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.llm import byte_model
from hazardlens.llm.tables import sorted_groups
from hazardlens.llm.words import text_groups, word_hashes
from hazardlens.session import stored

# Words with at least this share of all tokens are known to every task, so there are at most 2**20 of them.
FREQUENT_SHARE = 2.0 ** -20
# The same for grams of bytes: at most 2**22.
FREQUENT_GRAM_SHARE = 2.0 ** -22
TREE_ROWS = 1 << 18
TALLY_ROWS = 1 << 20
END_OF_TEXT = np.uint64(0x5BD1E995)
NODE, SHORTER = ["node", "zeros", "ones", "log"], ["node", "mixed", "left", "shorter"]


def held_out(doc_id: Column) -> Column:
    """True for the tenth of documents that no model learns from, and for those without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(True))


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[begins], np.add.reduceat(counts, begins)


def _tallied(found: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Rows (key, n) from keys and their counts; a task merges its counts before they leave it."""
    waiting, size = [], 0

    def out(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    for keys, counts in found:
        waiting.append((keys, counts))
        size += len(keys)
        if size > 4 * TALLY_ROWS:
            waiting = [_merged(*map(np.concatenate, zip(*waiting)))]
            size = len(waiting[0][0])
            if size > TALLY_ROWS:
                yield out(*waiting[0])
                waiting, size = [], 0
    if size:
        yield out(*_merged(*map(np.concatenate, zip(*waiting))))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for _, data, offsets in text_groups(batch.column(0)):
                hashes, _ = word_hashes(data, offsets)
                words, counts = np.unique(np.append(hashes, END_OF_TEXT), return_counts=True)
                counts[np.searchsorted(words, END_OF_TEXT)] += len(offsets) - 2
                yield words, counts
    return _tallied(found())


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grams of all texts with their counts in training texts, which may be 0."""
    def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            held = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_groups(batch.column(1)):
                grams, bounds = byte_model.grams(data, offsets)
                unseen = np.repeat(held[first:first + len(offsets) - 1], np.diff(bounds))
                yield np.unique(grams[~unseen], return_counts=True)
                others = np.unique(grams[unseen])
                yield others, np.zeros(len(others), dtype=np.int64)
    return _tallied(found())


def _subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """A task's rows, several whole subtrees at a time."""
    waiting, size = [], 0
    for group in sorted_groups(batches, ["top"]):
        waiting.append(group)
        size += group.num_rows
        if size >= TREE_ROWS:
            yield pa.concat_tables(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_tables(waiting)


def _columns(rows: pa.Table, names: list[str]) -> list[np.ndarray]:
    return [rows[name].to_numpy() for name in names]


def _batch(columns: Iterable[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names)


def _top_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _subtrees(batches):
        yield _batch(byte_model.top_nodes(*_columns(rows, ["key", "n"])), NODE)


def _last_byte_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _subtrees(batches):
        yield _batch(byte_model.last_byte_nodes(*_columns(rows, NODE)), NODE)


def _shorter_contexts(above):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _subtrees(batches):
            yield _batch(byte_model.shorter_contexts(*_columns(rows, NODE), above.value), SHORTER)
    return run


def _gram_logs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Probabilities of grams, from rows of grams and, without a count, of the top nodes above them."""
    for rows in _subtrees(batches):
        is_gram = rows["n"].is_valid()
        grams, counts = _columns(rows.filter(is_gram), ["key", "n"])
        shorter = _columns(rows.filter(rows["n"].is_null()).sort_by("key"), ["key", *SHORTER[1:]])
        yield _batch([grams, counts, byte_model.log_probabilities(grams, counts, shorter)], ["gram", "n", "log"])


def _byte_model(texts: DataFrame) -> DataFrame:
    """(gram, n, log): the log10 probability of every gram in ``texts``, learned from those that aren't held out."""
    spark = texts.sparkSession
    found = texts.select(held_out(F.col("id")).alias("held"), "text").mapInArrow(_count_grams, "key long, n long")
    top = F.shiftright("key", 8 * (byte_model.DEPTH + 1 - byte_model.TOP))
    grams = stored(found.groupBy("key").agg(F.sum("n").alias("n")).withColumn("top", top), "scoring-grams")

    def grouped(rows: DataFrame, *order: str) -> DataFrame:
        # A fixed number of partitions: the trees take far more time than the size of these rows suggests.
        return rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "top").sortWithinPartitions("top", *order)

    node = "node long, zeros double, ones double, log double"
    tops = stored(grouped(grams).mapInArrow(_top_nodes, node), "scoring-contexts")
    by_last_byte = grouped(tops.withColumn("top", F.shiftright("node", 8 * (byte_model.TOP - 1))), "node")
    # At most 255 decisions after each of 256 bytes, however large the corpus.
    last = by_last_byte.mapInArrow(_last_byte_nodes, node).toArrow()
    above = spark.sparkContext.broadcast(byte_model.without_context(*_columns(last, NODE)))
    shorter = by_last_byte.mapInArrow(_shorter_contexts(above), "node long, mixed double, left double, shorter double")
    shorter = shorter.withColumn("top", F.col("node").bitwiseAND(F.lit((1 << 8 * byte_model.TOP) - 1))).withColumnRenamed("node", "key")
    return stored(grouped(grams.unionByName(shorter, allowMissingColumns=True)).mapInArrow(_gram_logs, "gram long, n long, log double"),
                  "scoring-gram-logs")


def _known(keys: np.ndarray, table: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys the sorted table holds, and the logs of these, 0 for others."""
    if not len(table):
        return np.zeros(len(keys), dtype=bool), np.zeros(len(keys))
    place = np.searchsorted(table, keys)
    place[place == len(table)] = 0
    known = table[place] == keys
    return known, np.where(known, logs[place], 0.0)


def _score(model):
    """Score texts with what every task knows; words and grams that aren't frequent are returned for joins."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, logs, frequent_grams, gram_logs = model.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, data, offsets in text_groups(batch.column(1)):
                count = len(offsets) - 1
                grams, gram_bounds = byte_model.grams(data, offsets)
                known, found = _known(grams, frequent_grams, gram_logs)
                score = np.add.reduceat(found, gram_bounds[:-1])
                rare_grams = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(~known)])[gram_bounds].astype(np.int32), grams[~known])
                words, bounds = word_hashes(data, offsets)
                known, found = _known(words, frequent, logs)
                sums = np.concatenate([[0.0], np.cumsum(found)])
                end = np.searchsorted(frequent, END_OF_TEXT)
                rare = np.concatenate([[0], np.cumsum(~known)])[bounds]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, count), pa.array(row + np.arange(count)), pa.array(np.diff(bounds) + 1),
                     pa.array(np.diff(bounds) - np.diff(rare) + 1), pa.array(np.diff(sums[bounds]) + logs[end]), pa.array(score),
                     pa.ListArray.from_arrays(rare.astype(np.int32), words[~known].view(np.int64)), rare_grams],
                    ["id", "row", "n_tokens", "n_known", "frequent", "score", "rare", "rare_grams"])
                row += count
    return run


def document_scores(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its tokens (words and one end), how many of them training texts hold, and two log10 probabilities.

    ``base_score`` adds up the smoothed frequencies of the tokens, ``score`` is
    the byte model's.  A-Z count as a-z.  A null text counts as empty; an empty
    text scores the probability of ending at once.  Repeated rows are scored
    each, and each counts in training.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    training = texts.where(~held_out(F.col("id"))).select("text")
    counts = stored(training.mapInArrow(_count_words, "key long, n long").groupBy(F.col("key").alias("word")).agg(F.sum("n").alias("n")),
                    "scoring-words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where((F.col("word") == int(END_OF_TEXT)) | (F.col("n") >= max(2.0, total * FREQUENT_SHARE)))
    common = common.select("word", "n").toArrow()
    words, seen = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    if END_OF_TEXT not in words:
        words, seen = np.append(words, END_OF_TEXT), np.append(seen, 0)
    order = np.argsort(words)
    gram_logs = _byte_model(texts)
    size = gram_logs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    grams = gram_logs.where(F.col("n") >= max(2.0, size * FREQUENT_GRAM_SHARE)).select("gram", "log").orderBy("gram").toArrow()
    model = spark.sparkContext.broadcast(
        (words[order], np.log10(seen[order] + 0.1), grams["gram"].to_numpy(), grams["log"].to_numpy()))
    scored = stored(texts.mapInArrow(_score(model), "id long, row long, n_tokens long, n_known long, frequent double, score double,"
                                                    "rare array<long>, rare_grams array<long>"), "scoring-documents")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1))).alias("rare_score"),
                                F.count("n").alias("rare_known")))
    rare_grams = (scored.select("row", F.explode("rare_grams").alias("gram")).join(gram_logs.select("gram", "log"), "gram")
                  .groupBy("row").agg(F.sum("log").alias("rare_bytes")))
    norm = float(np.log10(total + 0.1 * (distinct + 1)))
    return (scored.drop("rare", "rare_grams").join(rare, "row", "left").join(rare_grams, "row", "left")
            .select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), "n_tokens",
                    (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("frequent") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * norm).alias("base_score"),
                    (F.col("score") + F.coalesce("rare_bytes", F.lit(0.0))).alias("score")))
