"""Phrases whose words occur together more often than their frequencies explain.

Phrases are counted one length after another.  A phrase of k words is a pair of
overlapping phrases of k - 1 words, and it can only be frequent if both are.
The most frequent phrases of each length are ranked, and the matrix of pairs of
ranks is cut into tiles: a task counts a tile with many pairs by direct address
in a dense array, and all other pairs as sorted coordinates.  The frequent pairs
are then ranked anew for the next length.  Spark adds up the tasks' counts.

Words and phrases are told apart by 64-bit hashes that include the language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.llm.sieve import passes, sieve
from hazardlens.llm.words import hashes_of_words, mix, spans_between, text_groups
from hazardlens.session import stored

LEAST_COUNT, LONGEST, KEPT = 100, 5, 2000
BREAKS, SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"
# Ranked phrases and the side of a tile; a tile is dense if it has a pair for every so many cells.
RANKED, SIDE, CELLS_PER_PAIR = 4096, 1024, 8
WAITING_PAIRS = 1 << 21

_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[list(BREAKS)] = True
_IS_GAP = _IS_BREAK.copy()
_IS_GAP[list(SPACES)] = True


def _pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """(ids, whether the next word follows in the same piece, bytes, starts, ends, rows) of groups of texts."""
    keys = batch.column("lang_key").to_numpy().view(np.uint64)
    for first, data, offsets in text_groups(batch.column("text")):
        starts, ends = spans_between(data, offsets, _IS_GAP)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        pieces = np.cumsum(_IS_BREAK[data])[starts] if len(starts) else starts
        follows = (pieces[1:] == pieces[:-1]) & (rows[1:] == rows[:-1])
        yield _pair_ids(hashes_of_words(data, starts, ends), keys[first + rows]), follows, data, starts, ends, first + rows


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, _, data, starts, ends, rows in _words(batch):
            if not len(ids):
                continue
            ids, where, counts = np.unique(ids, return_index=True, return_counts=True)
            # Words and the gaps between them, as one string array over the text's bytes.
            bounds = np.stack([starts, ends], axis=1).ravel()
            all_words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(rows[where])), all_words.take(pa.array(2 * where)).cast(pa.binary()).cast(pa.string()),
                 pa.array(ids.view(np.int64)), pa.array(counts)], ["lang", "word", "id", "n"])


def pair_counts(left: np.ndarray, right: np.ndarray, ranked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct (left, right) pairs with their numbers; ``ranked`` are the most frequent ids, most frequent first."""
    sparse = np.ones(len(left), dtype=bool)
    if len(ranked):
        order = np.argsort(ranked)
        ids = ranked[order]

        def rank(values):
            place = np.minimum(np.searchsorted(ids, values), len(ids) - 1)
            return np.where(ids[place] == values, order[place], -1)

        i, j, across = rank(left), rank(right), -(-len(ranked) // SIDE)
        tile = np.where((i < 0) | (j < 0), across * across, i // SIDE * across + j // SIDE)
        for t in np.flatnonzero(np.bincount(tile, minlength=across * across + 1)[:-1] * CELLS_PER_PAIR >= SIDE * SIDE):
            own = tile == t
            cells = np.bincount(i[own] % SIDE * SIDE + j[own] % SIDE)
            found = np.flatnonzero(cells)
            yield ranked[t // across * SIDE + found // SIDE], ranked[t % across * SIDE + found % SIDE], cells[found]
            sparse &= ~own
    left, right = left[sparse], right[sparse]
    _, where, counts = np.unique(_pair_ids(left, right), return_index=True, return_counts=True)
    yield left[where], right[where], counts


def _phrase_counts(length: int, frequent):
    """Count phrases of ``length`` words both of whose shorter parts may be frequent."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, ranked = frequent.value
        waiting, size = [], 0

        def counted():
            for found in pair_counts(*(np.concatenate(side) for side in zip(*waiting)), ranked):
                yield pa.RecordBatch.from_arrays([pa.array(column.view(np.int64)) for column in found], ["left", "right", "n"])

        for batch in batches:
            for ids, valid, *_ in _words(batch):
                for _ in range(length - 2):
                    ids, valid = _pair_ids(ids[:-1], ids[1:]), valid[:-1] & valid[1:]
                likely = passes(table, ids)
                pairs = np.flatnonzero(valid & likely[:-1] & likely[1:])
                waiting.append((ids[pairs], ids[pairs + 1]))
                size += len(pairs)
                if size >= WAITING_PAIRS:
                    yield from counted()
                    waiting, size = [], 0
        if size:
            yield from counted()
    return run


def _with_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch.column(k).to_numpy().view(np.uint64) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_pair_ids(left, right).view(np.int64))], [*batch.schema.names, "id"])


def frequent_phrases(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT,
                     longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """(lang, words, n) of all phrases of up to ``longest`` words with ``least`` occurrences, and (lang, total) words."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text")).withColumn("lang_key", F.xxhash64("lang"))
    words = stored(texts.mapInArrow(_word_counts, "lang string, word string, id long, n long")
                   .groupBy("lang", "word", "id").agg(F.sum("n").alias("n")), "phrases-words")
    levels = [words.where(F.col("n") >= least).select("id", "lang", F.array("word").alias("words"), "n")]
    for length in range(2, longest + 1):
        last = levels[-1]
        ranked = np.array([r.id for r in last.orderBy(F.desc("n"), "id").select("id").limit(RANKED).collect()], dtype=np.int64)
        if not len(ranked):
            break
        frequent = spark.sparkContext.broadcast((sieve(last, "id"), ranked.view(np.uint64)))
        pairs = (texts.select("text", "lang_key").mapInArrow(_phrase_counts(length, frequent), "left long, right long, n long")
                 .groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
                 .mapInArrow(_with_ids, "left long, right long, n long, id long"))
        heads = last.select(F.col("id").alias("left"), "lang", F.col("words").alias("head"))
        tails = last.select(F.col("id").alias("right"), F.slice("words", -1, 1).alias("tail"))
        levels.append(stored(pairs.join(heads, "left").join(tails, "right")
                             .select("id", "lang", F.concat("head", "tail").alias("words"), "n"), "phrases-level"))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    return phrases.drop("id"), words.groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT, longest: int = LONGEST,
                 kept: int = KEPT) -> DataFrame:
    """The ``kept`` best phrases of every language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut that
    explains it best, ``n`` all words; the score is 1000 * a * n / (l * r),
    rounded down.  A phrase that never occurs outside some longer one is left
    out.  Phrases lie within pieces between punctuation marks and line ends.  A
    null language is ``und``; null and empty texts have no words; repeated rows
    count again.
    """
    phrases, totals = frequent_phrases(docs, text_col=text_col, lang_col=lang_col, least=least, longest=longest)
    phrases = phrases.withColumns({"size": F.size("words"), "phrase": F.array_join("words", " ")})
    inner = F.expr("flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))")
    covered = (phrases.where("size > 2").select("lang", "n", F.explode(inner).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    open_phrases = (phrases.where("size > 1").join(covered, ["lang", "phrase"], "left").where("longer IS NULL OR longer < n"))
    cuts = open_phrases.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.expr("array_join(slice(words, 1, cut), ' ')").alias("head"),
        F.expr("array_join(slice(words, cut + 1, size - cut), ' ')").alias("tail"))
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    # Products of three counts pass 64 bits.
    score = F.expr("(1000 * CAST(a AS decimal(18,0)) * CAST(total AS decimal(16,0))) div (CAST(l AS decimal(18,0)) * CAST(r AS decimal(18,0)))")
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
              .groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")))
    best_first = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= kept)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))
