"""Removal of long passages that repeat anywhere in a corpus, by prefix-free parsing.

Whether the bytes from some place on also stand elsewhere shows in the order of
all suffixes of the corpus: equal beginnings are neighbours.  The order is never
built for every byte.  Instead

1. A trigger is a place whose rolling hash is the least within reach.  Equal
   passages have triggers at equal places, so triggers cut the corpus into
   phrases wherever it repeats.
2. What surely follows a trigger in a passage is its core.  Triggers whose core
   occurs once are dropped, which leaves the repetitive part of the corpus.
   Phrases with equal surroundings are one entry of the dictionary; if it occurs
   twice, every passage that begins in it repeats.
3. The other entries that share a core are sorted twice: by the text before the
   trigger (dictionary order) and by the text after the core (parse order).
   Neighbours with enough in common in both orders share a passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.sieve import passes, sieve
from hazardlens.llm.words import hash_sums, mix, span_hashes, text_groups
from hazardlens.session import stored

PASSAGE_BYTES = 400
# Bytes parsed at once, which bounds a task's memory.
PART_BYTES = 1 << 19
# Dictionary entries sorted at once.  Entries that share their core with more others are compared by hashes in Spark.
BLOCK_ENTRIES = 20_000
MOST_ENTRIES = 100_000


def _reach(length: int) -> int:
    return max(length // 3, 1)


def _phrases(texts: pa.Array, length: int) -> Iterator[tuple]:
    """(first row, bytes, row, begin, trigger, end, core hash, hash of all) for groups of texts, begin to end as places in the bytes.

    All passages that begin from ``begin`` up to ``end - length`` have this trigger.
    """
    reach, rolled = _reach(length), min(16, length - _reach(length))
    for first, everything, row_bounds in text_groups(texts, lower=False):
        for at in range(0, len(everything), PART_BYTES):
            data = everything[at:at + PART_BYTES + length]
            bounds = np.clip(row_bounds - at, 0, len(data))
            sums = hash_sums(data)
            begins = np.flatnonzero(np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data)) >= length)
            begins = begins[begins < PART_BYTES]
            if not len(begins):
                continue
            places = np.arange(len(data) - rolled + 1, dtype=np.uint64)
            # The hash, and for equal ones the later place, as one number.
            order = np.full(-(-(len(data) + reach) // reach) * reach, np.iinfo(np.uint64).max)
            order[:len(places)] = (span_hashes(sums, places, places + np.uint64(rolled)) & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - places)
            blocks = order.reshape(-1, reach)
            ahead = np.minimum.accumulate(blocks, axis=1).ravel()
            behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
            least = np.minimum(behind[begins], ahead[begins + reach - 1])
            triggers = (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64)
            new = np.flatnonzero(np.concatenate([[True], triggers[1:] != triggers[:-1]]))
            begin, end = begins[new], begins[np.append(new[1:], len(begins)) - 1] + length
            trigger = triggers[new]
            yield (first, data, np.searchsorted(bounds, begin, side="right") - 1, begin, trigger, end,
                   span_hashes(sums, trigger, trigger + length - reach + 1), span_hashes(sums, begin, end), at - row_bounds)


def _cores(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for phrases in _phrases(batch.column(0), length):
                yield pa.RecordBatch.from_arrays([pa.array(phrases[6].view(np.int64))], ["core"])
    return run


def _entries(length: int, repeated):
    """Phrases whose core may repeat, with the text around it."""
    core_bytes = length - _reach(length) + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, rows, begin, trigger, end, core, whole, shift in _phrases(batch.column("text"), length):
                likely = np.flatnonzero(passes(repeated.value, core))
                rows, begin, trigger, end = (values[likely] for values in (rows, begin, trigger, end))
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(first + rows)), pa.array(begin + shift[rows]), pa.array(core[likely].view(np.int64)),
                     pa.array(whole[likely].view(np.int64)), pa.array(trigger - end + length), pa.array(trigger - begin),
                     pa.array([raw[i:j] for i, j in zip(begin.tolist(), trigger.tolist())], pa.binary()),
                     pa.array([raw[i:j] for i, j in zip((trigger + core_bytes).tolist(), end.tolist())], pa.binary())],
                    ["key", "begin", "core", "whole", "low", "high", "before", "after"])
    return run


def _sorted_rows(core: np.ndarray, texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by core and text, and how many bytes each has in common with the one before (-1: another core)."""
    rows = np.zeros((len(core), 8 + width), dtype=np.uint8)
    rows[:, :8] = core.astype(">i8").view(np.uint8).reshape(-1, 8)
    rows[:, 8:] = np.frombuffer(b"".join(text.ljust(width, b"\0") for text in texts), dtype=np.uint8).reshape(-1, width)
    order = np.argsort(rows.view(f"S{8 + width}").ravel(), kind="stable")
    differs = np.ones((len(core), 9 + width), dtype=bool)
    differs[1:, :-1] = rows[order[1:]] != rows[order[:-1]]
    return order, np.where(differs[:, :8].any(axis=1), -1, differs.argmax(axis=1) - 8)


def shared_starts(core: np.ndarray, low: np.ndarray, high: np.ndarray, before: list[bytes], after: list[bytes], length: int) -> np.ndarray:
    """For every entry and distance before its trigger, whether the passage that begins there is also in another entry."""
    reach, found = _reach(length), np.zeros((len(core), _reach(length)), dtype=bool)
    by_phrase, in_phrase = _sorted_rows(core, [text[::-1] for text in before], reach)
    by_parse, in_parse = _sorted_rows(core, after, reach)
    classes = np.empty((2, len(core)), dtype=np.int64)
    for distance in range(reach):
        own = np.flatnonzero((low <= distance) & (distance <= high))
        classes[0, by_phrase] = np.cumsum(in_phrase < distance)
        classes[1, by_parse] = np.cumsum(in_parse < reach - 1 - distance)
        _, place, counts = np.unique(classes[0, own] * (len(core) + 1) + classes[1, own], return_inverse=True, return_counts=True)
        found[own, distance] = counts[place] > 1
    return found


def _shared(length: int):
    """Runs of distances at which an entry shares its passage, from entries sorted by core."""
    def runs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        core = rows["core"].to_numpy()
        # An entry alone with its core shares nothing, and of entries known to repeat nothing is asked.
        company = np.concatenate([[False], core[1:] == core[:-1], [False]])
        rows = rows.filter(pa.array(company[1:] | company[:-1]))
        if not len(rows):
            return
        found = shared_starts(*(rows[name].to_numpy() for name in ("core", "low", "high")),
                              rows["before"].to_pylist(), rows["after"].to_pylist(), length)
        found[rows["copies"].to_numpy() > 1] = False
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        entry, low = np.nonzero(edges == 1)
        yield pa.RecordBatch.from_arrays([rows["whole"].combine_chunks().take(pa.array(entry)), pa.array(low), pa.array(np.nonzero(edges == -1)[1] - 1)],
                                         ["whole", "low", "high"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= BLOCK_ENTRIES:
                rows = pa.Table.from_batches(waiting)
                core = rows["core"].to_numpy()
                cut = int(np.searchsorted(core, core[-1]))  # the last core may go on
                if cut:
                    yield from runs(rows.slice(0, cut))
                waiting = rows.slice(cut).to_batches()
        if sum(map(len, waiting)):
            yield from runs(pa.Table.from_batches(waiting))
    return run


def _passage_keys(length: int):
    """A hash of every passage that begins in an entry."""
    reach = _reach(length)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for core, whole, low, high, before, after in zip(*(batch.column(k).to_pylist() for k in ("core", "whole", "low", "high", "before", "after"))):
                text = np.frombuffer(before + after, dtype=np.uint8)
                distance = np.arange(low, high + 1)
                begin = len(before) - distance
                keys = mix(span_hashes(hash_sums(text), begin, begin + reach - 1) + np.uint64(core % (1 << 64)) + distance.astype(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), whole)), pa.array(distance), pa.array(keys.view(np.int64))],
                                                 ["whole", "low", "passage"])
    return run


def repeated_spans(docs: DataFrame, *, length: int = PASSAGE_BYTES) -> DataFrame:
    """(key, spans) of the texts in ``docs`` (key, text): the places of all passages of ``length`` bytes that repeat, first byte and end."""
    counts = docs.select("text").mapInArrow(_cores(length), "core long").groupBy("core").count().where("count > 1")
    repeated = docs.sparkSession.sparkContext.broadcast(sieve(counts, "core"))
    phrases = stored(docs.mapInArrow(_entries(length, repeated), "key binary, begin long, core long, whole long, low long, high long, before binary, after binary"),
                     "repeats-phrases")
    entries = stored(phrases.groupBy("core", "whole").agg(
        F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("low", "high", "before", "after"))), "repeats-entries")
    crowded = entries.groupBy("core").count().where(F.col("count") > MOST_ENTRIES).select("core")
    some = (entries.join(crowded, "core", "left_anti").repartition("core").sortWithinPartitions("core")
            .mapInArrow(_shared(length), "whole long, low long, high long"))
    keys = entries.join(crowded, "core", "left_semi").mapInArrow(_passage_keys(length), "whole long, low long, passage long")
    twice = keys.groupBy("passage").count().where("count > 1").select("passage")
    many = keys.join(twice, "passage").select("whole", "low", F.col("low").alias("high"))
    all_of = entries.where("copies > 1").select("whole", "low", "high")
    shared = all_of.union(some).union(many).withColumnsRenamed({"low": "near", "high": "far"})
    trigger = F.col("begin") + F.col("high")
    return (phrases.select("key", "begin", "high", "whole").join(shared, "whole")
            .select("key", (trigger - F.col("far")).alias("begin"), (trigger - F.col("near") + length).alias("end")).distinct()
            .groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))


def _held(table, wanted: bool):
    """Rows whose key may be (or surely isn't) in a sieve."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(table.value, batch.column("code").to_numpy().view(np.uint64)) == wanted))
    return run


def _without_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans")):
            text, parts, at, gone, n = text or b"", [], 0, 0, 0
            if spans.is_valid:
                begin, end = (spans.values.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(begin)
                begin, end = begin[order], np.maximum.accumulate(end[order])
                first = np.concatenate([[True], begin[1:] > end[:-1]])
                for i, j in zip(begin[first].tolist(), end[np.append(np.flatnonzero(first)[1:], len(end)) - 1].tolist()):
                    parts.append(text[at:i])
                    at, gone, n = j, gone + j - i, n + 1
            kept.append(b"".join([*parts, text[at:]]))
            removed.append(gone)
            runs.append(n)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], ["id", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = PASSAGE_BYTES) -> DataFrame:
    """One row per row of ``docs``: id_col, n_removed, n_spans and kept, the text's bytes outside all passages that repeat.

    A passage is a string of ``length`` bytes inside one document that also
    begins anywhere else.  Every occurrence goes, the first included, and
    occurrences may overlap.  Null texts count as empty; texts shorter than a
    passage stay whole; of equal longer texts, repeated rows included, nothing
    is left.  A cut may fall inside a character, so ``kept`` is binary.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    long_enough = F.octet_length("text") >= length
    # Shorter texts get keys that no span has, and different ones.
    key = F.unhex(F.md5(F.when(long_enough, F.col("text")).otherwise(F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary")))
    spans = stored(repeated_spans(texts.where(long_enough).select(key.alias("key"), "text"), length=length), "repeats-spans")
    # Only texts that may hold a span are brought together with the spans.
    code = F.xxhash64("key")
    holding = texts.sparkSession.sparkContext.broadcast(sieve(spans.select(code.alias("code")), "code"))
    keyed = texts.withColumn("key", key).withColumn("code", code)
    schema = "id long, text string, key binary, code long"
    whole = keyed.mapInArrow(_held(holding, False), schema)
    cut = (keyed.mapInArrow(_held(holding, True), schema).join(spans, "key", "left").select("id", "text", "spans")
           .mapInArrow(_without_spans, "id long, n_removed long, n_spans long, kept binary"))
    nothing = F.lit(0).cast("long")
    return whole.select("id", nothing.alias("n_removed"), nothing.alias("n_spans"), F.coalesce("text", F.lit("")).cast("binary").alias("kept")
                        ).union(cut).withColumnRenamed("id", id_col)
