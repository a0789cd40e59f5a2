"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

The trees are built on a bounded sample and then every vector is filed in one
leaf of each tree.  A query walks all trees together: a shared priority queue
always opens the branch, in whichever tree, whose dividing planes lie nearest,
until the leaves opened hold enough rows.  How many are enough is measured on
each table, with a bounded number of rows whose true neighbours are found by
comparing them with all others.  The rows of these leaves are scored
exactly.  Trees are spread over the cluster; leaves with many rows are cut
into parts, and each part is scored on its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.tables import sorted_groups
from hazardlens.session import stored

TREES, MOST_DEPTH, LEAF_ROWS = 16, 10, 256
SAMPLE_ROWS = 16384
# How far to search is measured: so many rows are compared with all others, and
# enough leaves are opened to find this share of their true neighbours.
PILOTS, AIMED_RECALL = 64, 0.96
PART_ROWS = 512


def usable(vector: Column) -> Column:
    """True for vectors that aren't null or zero and whose components are all finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of 32-bit floats, held as bytes."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    joined = b"".join(values.to_pylist())
    return np.frombuffer(joined, dtype="<f8").reshape(len(values), -1)


def build_forest(sample: np.ndarray, rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Planes and thresholds, each by tree and node; node i has the children 2i+1 and 2i+2."""
    depth = 0
    while depth < MOST_DEPTH and rows >> depth > LEAF_ROWS and len(sample) >> depth > 16:
        depth += 1
    planes = np.zeros((TREES, (1 << depth) - 1, sample.shape[1]))
    thresholds = np.zeros(planes.shape[:2])
    draw = np.random.default_rng(seed)
    for tree in range(TREES):
        members = {0: np.arange(len(sample))}
        for node in range(planes.shape[1]):
            own = members.pop(node)
            pair = sample[draw.choice(own, 2)] if len(own) > 1 else draw.normal(size=(2, sample.shape[1]))
            plane = pair[0] - pair[1]
            if not plane.any():
                plane = draw.normal(size=sample.shape[1])
            plane /= np.linalg.norm(plane)
            place = sample[own] @ plane
            planes[tree, node], thresholds[tree, node] = plane, np.median(place) if len(own) else 0.0
            right = place >= thresholds[tree, node]
            members[2 * node + 1], members[2 * node + 2] = own[~right], own[right]
    return planes, thresholds


def leaves_of(vectors: np.ndarray, planes: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The leaf of each vector in each tree, numbered over all trees."""
    nodes = planes.shape[1]
    found = np.empty((len(vectors), len(planes)), dtype=np.int64)
    for tree in range(len(planes)):
        right = vectors @ planes[tree].T >= thresholds[tree]
        at = np.zeros(len(vectors), dtype=np.int64)
        for _ in range((nodes + 1).bit_length() - 1):
            at = 2 * at + 1 + right[np.arange(len(vectors)), at]
        found[:, tree] = tree * (nodes + 1) + at - nodes
    return found


def search(margins: np.ndarray, leaf_rows: np.ndarray, wanted: float) -> list[int]:
    """Leaves to open for one query, from its distance to every node's plane (by tree and node)."""
    trees, nodes = margins.shape
    rows = margins.tolist()
    queue = [(0.0, tree, 0) for tree in range(trees)]
    opened, held = [], 0
    while queue and held < wanted:
        far, tree, node = heapq.heappop(queue)
        while node < nodes:
            margin = rows[tree][node]
            right = margin >= 0
            heapq.heappush(queue, (max(far, abs(margin)), tree, 2 * node + (1 if right else 2)))
            node = 2 * node + (2 if right else 1)
        leaf = tree * (nodes + 1) + node - nodes
        if leaf_rows[leaf]:
            opened.append(leaf)
            held += leaf_rows[leaf]
    return opened


def _best(found: list[tuple[np.ndarray, ...]], most: int) -> tuple[np.ndarray, ...]:
    """The ``most`` best distinct partners of each query: highest score, then smallest id."""
    query, other, score = map(np.concatenate, zip(*found))
    order = np.lexsort((other, -score, query))
    query, other, score = query[order], other[order], score[order]
    new = np.ones(len(query), dtype=bool)
    new[1:] = (query[1:] != query[:-1]) | (other[1:] != other[:-1])  # the same pair has the same score in each leaf
    query, other, score = query[new], other[new], score[new]
    begins = np.searchsorted(query, query)
    keep = np.arange(len(query)) - begins < most
    return query[keep], other[keep], score[keep]


def _margins(vectors: np.ndarray, planes: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Distance of each vector to every node's plane, by tree and node."""
    return np.einsum("qd,tnd->qtn", vectors, planes, optimize=True) - thresholds


def _compared(pilots, most: int):
    """The true neighbours of a few rows among those that a task reads."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, vectors = pilots.value
        found = []
        for batch in batches:
            if batch.num_rows:
                ids, scores = batch.column(0).to_numpy(), vectors @ _matrix(batch.column(1)).T
                scores[own[:, None] == ids] = -np.inf
                best = np.argpartition(-scores, min(most, len(ids)) - 1, axis=1)[:, :most]
                found.append((np.repeat(own, best.shape[1]), ids[best].ravel(), np.take_along_axis(scores, best, axis=1).ravel()))
                found = [_best(found, most)]
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, found[0])), ["query_id", "vec_id", "score"])
    return run


def rows_to_open(filed: DataFrame, forest: tuple[np.ndarray, np.ndarray], leaf_rows: np.ndarray, most: int) -> int:
    """How many rows the opened leaves must hold, repeats included, to find enough of the pilots' true neighbours."""
    spark = filed.sparkSession
    pilots = filed.select("id", "vector").dropDuplicates(["id"]).orderBy(F.xxhash64("id", F.lit(3)), "id").limit(PILOTS).toArrow()
    if not len(pilots):
        return 0
    own = pilots["id"].to_numpy(), _matrix(pilots["vector"])
    # A task returns at most ``most`` rows per pilot.
    pairs = (filed.select("id", "vector").mapInArrow(_compared(spark.sparkContext.broadcast(own), most), "query_id long, vec_id long, score double")
             .where("score > double('-inf')").groupBy("query_id")
             .agg(F.slice(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, most)["vec_id"].alias("near")).collect())
    near = {r["query_id"]: r["near"] for r in pairs}
    wanted = sorted({i for ids in near.values() for i in ids})
    leaves = dict(filed.where(F.col("id").isin(wanted)).select("id", "leaves").dropDuplicates(["id"]).collect()) if wanted else {}
    needed = []
    for pilot, margins in zip(own[0].tolist(), _margins(own[1], *forest)):
        opened = search(margins, leaf_rows, float("inf"))
        held = np.cumsum(leaf_rows[opened])
        place = {leaf: i for i, leaf in enumerate(opened)}
        needed += [int(held[min(place[leaf] for leaf in leaves[i])]) for i in near.get(pilot, [])]
    return int(np.quantile(needed, AIMED_RECALL, method="higher")) if needed else 0


def _score_leaves(most: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for group in sorted_groups(batches, ["leaf", "part"]):
            asks = group["asks"].to_numpy()
            ids, vectors = group["id"].to_numpy(), _matrix(group["vector"])
            queries, members = np.flatnonzero(asks), np.flatnonzero(~asks)
            for begin in range(0, len(queries), 1024):
                own = queries[begin:begin + 1024]
                if not len(members):
                    break
                # One order of additions for a pair wherever it meets, so that its score is the same in each leaf.
                scores = np.einsum("id,jd->ij", vectors[own], vectors[members])
                scores[ids[own][:, None] == ids[members]] = -np.inf
                count = min(most, len(members))
                edge = -np.partition(-scores, count - 1, axis=1)[:, count - 1:count]
                q, m = np.nonzero((scores >= edge) & (scores > -np.inf))  # all that tie with the last place
                found.append((ids[own][q], ids[members][m], scores[q, m]))
                size += len(q)
                if size > 1 << 20:
                    found = [_best(found, most)]
                    size = len(found[0][0])
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _best(found, most))), ["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, is_query: Column, *, most: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``most`` near rows of each row for which ``is_query`` holds.

    Nearest means the largest inner product; ties go to the smaller id.  Rows
    without an id and vectors that are null, zero, not all finite, or of
    another length than most take no part.  Repeated rows count as one.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           is_query.alias("asks")).where(F.col("id").isNotNull() & usable(F.col("vector"))))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, total = (length[0], length[1]) if length else (1, 0)
    rows = rows.where(F.size("vector") == length)
    # The sample is fixed by the ids, and its size by the parameter.
    sampled = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < min(1.0, SAMPLE_ROWS / max(total, 1)) * (1 << 20))
    sample = sampled.select("vector").toArrow()["vector"].combine_chunks()
    sample = sample.flatten().to_numpy(zero_copy_only=False).reshape(-1, length) if len(sample) else np.zeros((0, length))
    forest = spark.sparkContext.broadcast(build_forest(sample, total))

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                leaves = leaves_of(values, *forest.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([v.tobytes() for v in values], pa.binary()), batch.column(2),
                     pa.ListArray.from_arrays(np.arange(0, leaves.size + 1, TREES, dtype=np.int32), leaves.ravel())],
                    ["id", "vector", "asks", "leaves"])

    filed = stored(rows.mapInArrow(file, "id long, vector binary, asks boolean, leaves array<long>"), "neighbour-leaves")
    counts = np.zeros(TREES * (forest.value[0].shape[1] + 1), dtype=np.int64)
    for leaf, count in filed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect():
        counts[leaf] = count
    parts = -(-counts // PART_ROWS)
    # Every row lies in one leaf of each tree, so this many rows hold enough different ones.
    wanted = max(rows_to_open(filed, forest.value, counts, most), TREES * (most + 1))
    shared = spark.sparkContext.broadcast((counts, parts))

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes, thresholds = forest.value
        leaf_rows, leaf_parts = shared.value
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                some = batch.slice(begin, 256)
                opened = [search(m, leaf_rows, wanted) for m in _margins(_matrix(some.column(1)), planes, thresholds)]
                places = [[{"leaf": leaf, "part": part} for leaf in own for part in range(leaf_parts[leaf])] for own in opened]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array(places, pa.list_(pa.struct([("leaf", pa.int64()), ("part", pa.int64())])))],
                    ["id", "vector", "places"])

    questions = (filed.where("asks").select("id", "vector").dropDuplicates(["id"])
                 .mapInArrow(ask, "id long, vector binary, places array<struct<leaf:long,part:long>>")
                 .select(F.explode("places").alias("place"), "id", "vector").select("place.*", F.lit(True).alias("asks"), "id", "vector"))
    part_of = F.pmod(F.xxhash64("id"), F.get(F.lit(parts.tolist()), F.col("leaf").cast("int")))
    members = (filed.select(F.explode("leaves").alias("leaf"), "id", "vector")
               .select("leaf", part_of.alias("part"), F.lit(False).alias("asks"), "id", "vector"))
    # A task gets one part of every leaf of a tree, so a query's partial results grow with the trees and parts, not with the leaves.
    tree = F.floor(F.col("leaf") / (len(counts) // TREES))
    found = (members.unionByName(questions).repartition(tree, "part").sortWithinPartitions("leaf", "part")
             .mapInArrow(_score_leaves(most), "query_id long, vec_id long, score double"))
    # Each task returns at most ``most`` rows per query.
    best = F.slice(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, most)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "pair"))
            .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "pair.vec_id", (-F.col("pair.minus")).alias("score")))
