"""Near-duplicate documents: a similarity join on sets of word shingles.

Documents are linked when the Jaccard similarity of their shingle sets reaches
a threshold.  The join runs in tiles of bounded size:

1. Every document gets its set's size, a key of the whole set and min-hash
   keys.  Documents with equal sets fold into one representative.
2. Representatives that share a min-hash key form a tile.  At similarity 0.8 a
   pair misses all keys with a chance of about 1 in 10**10.  Keys whose tiles
   hold the same documents are one tile.
3. Inside a tile documents are ordered by set size and compared only within
   the band of sizes that can reach the threshold.  Hashed bitmaps bound each
   overlap from above by counting bits; pairs that pass are decided by exact
   intersection of the sorted shingle arrays.
4. A tile returns only links that join different groups, at most one for each
   document, and the links of all tiles are merged into components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions.components import components
from hazardlens.llm.tables import sorted_groups
from hazardlens.session import stored
from hazardlens.llm.words import mix, shingle_sets, text_groups, word_hashes

SHINGLE_WORDS = 5
KEYS, KEY_VALUES = 32, 3
# A larger tile is cut into blocks, and every two blocks meet in a tile of their own.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 2048, 1 << 21
MOST_BITS = 8192

_MULTIPLIERS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 62, KEYS * KEY_VALUES).astype(np.uint64) * 2 + 1


def _shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, offsets in text_groups(texts):
        yield first, *shingle_sets(*word_hashes(data, offsets), SHINGLE_WORDS)


def _set_keys(sets: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each whole set (which is not empty)."""
    return np.add.reduceat(mix(sets), begins), np.add.reduceat(mix(sets ^ np.uint64(0xA5A5A5A5)), begins)


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets, bounds in _shingles(batch.column(1)):
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            begins = bounds[:-1][full]
            keys = np.zeros((len(sizes), KEYS), dtype=np.uint64)
            whole = np.zeros((2, len(sizes)), dtype=np.uint64)
            if len(full):
                whole[:, full] = _set_keys(sets, begins)
                product = np.empty_like(sets)
                for k in range(KEYS):
                    value = np.full(len(full), k, dtype=np.uint64)
                    for m in _MULTIPLIERS[k * KEY_VALUES:(k + 1) * KEY_VALUES]:
                        np.multiply(sets, m, out=product)
                        value = mix(value + np.minimum.reduceat(product, begins))
                    keys[full, k] = value
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, KEYS, dtype=np.int32), keys.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sizes)), pa.array(sizes), *map(pa.array, whole.view(np.int64)), lists],
                ["id", "size", "set_a", "set_b", "keys"])


def _with_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text by its shingle array; drop rows whose text isn't the representative's."""
    for batch in batches:
        for first, sets, bounds in _shingles(batch.column("text")):
            part = batch.slice(first, len(bounds) - 1)
            sizes = np.diff(bounds)
            same = sizes > 0
            if same.any():
                a, b = _set_keys(sets, bounds[:-1][same])
                same[same] = ((a.view(np.int64) == part.column("set_a").to_numpy()[same])
                              & (b.view(np.int64) == part.column("set_b").to_numpy()[same]))
            arrays = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds * 8), pa.py_buffer(sets)])
            out = pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes), part.column("tiles"), arrays.cast(pa.binary())],
                ["id", "size", "tiles", "shingles"])
            yield out.filter(pa.array(same))


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    bits = 64
    while bits < min(4 * len(sets[-1]), MOST_BITS):
        bits *= 2
    marks = np.zeros((len(sets), bits), dtype=bool)
    for row, values in zip(marks, sets):
        row[values & np.uint64(bits - 1)] = True
    return np.packbits(marks, axis=1).view(np.uint64)


def links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents whose similarity reaches ``percent``.

    ``sets`` are sorted arrays, in ascending order of their length.  Pairs
    already connected by earlier links are skipped.
    """
    found = []
    sizes = np.array([len(s) for s in sets])
    maps = _bitmaps(sets)
    group = np.arange(len(sets))
    for i in range(1, len(sets)):
        low = int(np.searchsorted(sizes[:i], -(-percent * sizes[i] // 100)))
        others = low + np.flatnonzero(group[low:i] != group[i])
        if not len(others):
            continue
        # 100 * shared >= percent * (both sizes - shared)
        needed = -(-percent * (sizes[i] + sizes[others]) // (100 + percent))
        only_i = np.bitwise_count(maps[i] & ~maps[others]).sum(axis=1, dtype=np.int64)
        only_other = np.bitwise_count(maps[others] & ~maps[i]).sum(axis=1, dtype=np.int64)
        bound = np.minimum(sizes[i] - only_i, sizes[others] - only_other)
        likely = bound >= needed
        order = np.argsort((needed - bound)[likely], kind="stable")
        for other, need in zip(others[likely][order], needed[likely][order]):
            if group[other] == group[i]:
                continue
            place = np.searchsorted(sets[i], sets[other])
            place[place == len(sets[i])] = 0
            if np.count_nonzero(sets[i][place] == sets[other]) >= need:
                found.append((int(ids[other]), int(ids[i])))
                group[group == group[other]] = group[i]
    return found


def _tile_links(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(batches, ["tile", "block", "other"]):
            sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in tile["shingles"]]
            order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
            found = links(tile["id"].to_numpy()[order], [sets[i] for i in order], percent)
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: id_col, n_shingles and component_id.

    ``component_id`` is the smallest id that a document reaches through links
    of at least ``percent`` similarity, itself included.  Null and empty texts
    have no shingles and are linked with nothing.  A row whose id is null gets
    a null component and links nothing.  Repeated rows each keep their row.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(texts.mapInArrow(_sketches, "id long, size long, set_a long, set_b long, keys array<long>"),
                      "shingle-sketches")
    leaders = (sketches.where("size > 0 AND id IS NOT NULL").groupBy("set_a", "set_b")
               .agg(F.min("id").alias("id"), F.any_value("size").alias("size"), F.any_value("keys").alias("keys")))
    leaders = stored(leaders, "shingle-leaders")
    keyed = leaders.select("id", "size", F.explode("keys").alias("tile"))
    tiles = (keyed.groupBy("tile")
             .agg(F.count("*").alias("n"), F.sum("size").alias("shingles"), F.bit_xor(F.xxhash64("id")).alias("members"))
             .where("n > 1")
             .groupBy("n", "shingles", "members").agg(F.min("tile").alias("tile"))
             .select("tile", F.greatest(F.ceil(F.col("n") / BLOCK_DOCUMENTS),
                                        F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")).cast("int")
    places = (keyed.join(tiles, "tile")
              .withColumn("own", own)
              .select("id", F.explode(F.transform(
                  F.sequence(F.lit(0), F.col("blocks") - 1),
                  lambda other: F.struct("tile", F.least("own", other).alias("block"),
                                         F.greatest("own", other).alias("other")))).alias("place"))
              .groupBy("id").agg(F.collect_list("place").alias("tiles")))
    placed = leaders.select("id", "set_a", "set_b").join(places, "id")
    rows = (texts.join(placed, "id")
            .mapInArrow(_with_sets, "id long, size long, tiles array<struct<tile:long,block:int,other:int>>, shingles binary")
            .select("id", F.explode("tiles").alias("place"), "shingles")
            .select("place.*", "id", "shingles"))
    edges = (rows.repartition("tile", "block", "other").sortWithinPartitions("tile", "block", "other")
             .mapInArrow(_tile_links(percent), "a long, b long"))
    groups = components(edges)
    classes = (leaders.select("set_a", "set_b", "id").join(groups, F.col("id") == F.col("node"), "left")
               .select("set_a", "set_b", F.coalesce("component", "id").alias("component")))
    return (sketches.join(classes, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id")))
                    .alias("component_id")))


def without_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with the document of smallest id from each group of near-duplicates.

    Documents are told apart by id and text together, so different texts under
    one id are different documents.  Of repeated rows one stays.  A document
    without an id goes only if a near-duplicate has one or stays instead.
    """
    number = F.xxhash64(id_col, text_col)
    numbered = docs.select(number.alias("number"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    groups = near_duplicates(numbered, id_col="number", text_col="text", percent=percent).select("number", "component_id").distinct()
    first = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "number"))
    chosen = (groups.join(numbered.select("number", "id").distinct(), "number")
              .groupBy("component_id").agg(first["number"].alias("chosen")).select("chosen"))
    rows = docs.select(F.struct("*").alias("row"), number.alias("number"))
    # The join has already brought repeated rows together.
    turn = F.row_number().over(Window.partitionBy("number").orderBy("number"))
    return (rows.join(chosen, F.col("number") == F.col("chosen")).withColumn("turn", turn).where("turn = 1").select("row.*"))
