"""Sharding, mixing, packing, archives and neighbours: exact round trips and plain versions."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np

from hazardlens.llm import fixity, mixing, neighbours, packing, sharding
from hazardlens.functions.components import components
from tests.llm.odd_rows import as_tuples, documents, empty


def test_shards_fit_and_split_only_when_needed(spark):
    docs = documents(spark, [(70, "x" * 100, "aa", "s", 1)] * 40)
    found = sharding.shards(docs, limit=1000).toPandas()
    assert len(found) == docs.count()
    held = found.groupby("shard").agg(size=("n_bytes", "sum"), n=("n_bytes", "size"), said=("shard_bytes", "first"))
    assert (held["size"] == held.said).all() and ((held["size"] <= 1000) | (held.n == 1)).all()
    prefixes = sorted(held.index)
    assert not any(b.startswith(a) for a, b in zip(prefixes, prefixes[1:]))
    for prefix in prefixes:  # the bucket one bit up was too large
        assert found[found.shard.str.startswith(prefix[:-1])].n_bytes.sum() > 1000
    assert sharding.shards(empty(spark)).count() == 0


def _plain_targets(sizes):
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate([*sorted(s for s in sizes if s is not None), *[None] * (None in sizes)])}
    free, left, targets = set(sizes), 1.5 * sum(sizes.values()), {}
    while True:
        share = left / sum(weights[s] for s in free)
        over = [s for s in free if share * weights[s] > 2 * sizes[s]]
        if not over:
            return targets | {s: share * weights[s] for s in free}
        for s in over:
            targets[s] = 2.0 * sizes[s]
            free.discard(s)
            left -= targets[s]


def test_mixture_meets_its_targets(spark):
    docs = documents(spark)
    report = mixing.mixture_report(docs)
    rows = report.collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r.size for r in rows)
    words = {}
    for source, text in docs.select("source", "text").collect():
        words[source] = words.get(source, 0) + len((text or "").encode().split())
    targets = _plain_targets(words)
    found = {round(t, 6) for t in targets.values()}
    assert {round(r.target, 6) for r in rows} == found
    assert abs(sum(r.taken for r in rows) - 1.5 * sum(words.values())) <= mixing.BLOCK_WORDS * len(words)
    assert as_tuples(report, "doc_id", "taken") == as_tuples(mixing.mixture_report(docs.repartition(7)), "doc_id", "taken")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(t.encode().split()) for t, in mixed.select("text").collect()) == sum(r.taken for r in rows)
    assert mixing.mixture_report(empty(spark)).count() == 0


def test_mixture_is_in_the_drawn_order(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 256)
    rows = [(i, f"w{i} " * mixing.BLOCK_WORDS, f"source {i // 400}") for i in range(1200)]  # stored source by source
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = docs.selectExpr("source", f"{mixing.BLOCK_WORDS}L AS size")
    drawn = mixing.slots(mixing.source_targets(sizes)).orderBy("shard", "place").collect()
    assert len({r.shard for r in drawn}) == 8
    mixed = [r.source for r in mixing.mixed_documents(docs).collect()]
    # Every document is one block here, so the rows' sources are those of the slots.
    assert mixed == [f"source {r['rank']}" for r in drawn]
    assert max(len(list(run)) for _, run in itertools.groupby(mixed)) < 40


def test_packing_returns_every_token_once(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["a  b   c", "x   y z \n\n q", "<|endoftext|> hi", "a <|endoftext|> b", "x  <|endoftext|><|endoftext|>\n", "<|endoftext|", "it's  the\tend \r\n", "   lead", "trail   ", "w" * 3000, "a  b"]
    docs = documents(spark, [(80 + i, text, "aa", "s", 1) for i, text in enumerate(odd)]).dropDuplicates(["doc_id"])
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in docs.select("doc_id", "text").collect()}
    pieces = packing.packed_pieces(docs.repartition(4)).toPandas().sort_values(["sequence_id", "offset"])
    covered = {i: [] for i in ids}
    for sequence, own in pieces.groupby("sequence_id"):
        assert list(own.offset) == [0, *np.cumsum(own.length)[:-1]]
        assert own.length.sum() == packing.WINDOW or sequence == pieces.sequence_id.max()
    for p in pieces.itertuples():
        doc = None if np.isnan(p.doc_id) else int(p.doc_id)
        part = np.array(ids[doc][p.start:p.start + p.length], dtype="<u4")
        assert zlib.crc32(part) == p.ids_crc32 and p.doc_tokens == len(ids[doc])
        covered[doc].append((p.start, p.length))
    for doc, spans in covered.items():
        assert sum(n for _, n in spans) == len(ids[doc]) and len(set(spans)) == len(spans)
    sequences = packing.packed_sequences(docs.repartition(4)).orderBy("sequence_id").collect()
    stream = np.frombuffer(b"".join(r.ids for r in sequences), dtype="<u2")
    assert sorted(stream.tolist()) == sorted(t for own in ids.values() for t in own)
    assert [r.n_tokens for r in sequences[:-1]] == [packing.WINDOW] * (len(sequences) - 1)
    assert packing.packed_pieces(empty(spark)).count() == 0


def test_fixity_audit_finds_damage(spark):
    rows = [(i, f"http://site/{i}", "<p>" + "text " * (i % 90) + "</p>") for i in range(900)]
    same = [(950, "http://same", f"copy {i}") for i in range(4)]
    pages = spark.createDataFrame(rows + same + [(900, None, None), (None, "u", "h"), (5, *rows[5][1:])], "page_id long, url string, html string")
    original = fixity.archive_index(pages)
    assert fixity.damaged_records(original, fixity.archive_index(pages.repartition(5))).count() == 0
    # Made-up damage: a byte overwritten, a page cut short, one made longer, one of two equal copies and a whole record lost.
    bad = pages.selectExpr("page_id", "url", """CASE page_id WHEN 7 THEN overlay(html PLACING 'X' FROM 2) WHEN 400 THEN left(html, 9)
        WHEN 500 THEN html || 'more' WHEN 950 THEN replace(html, 'copy 2', 'lost') ELSE html END AS html""").where("page_id IS NULL OR page_id <> 42")
    bad = bad.where("page_id IS NULL OR page_id <> 5").union(pages.where("page_id = 5").limit(1))
    replica = fixity.archive_index(bad)
    found = fixity.damaged_records(original, replica)
    assert as_tuples(found, "id") == [(400,), (42,), (5,), (500,), (7,), (950,)]
    assert as_tuples(found.where("replica_digest IS NULL"), "id") == [(42,), (5,)]
    here = found.join(original.withColumnRenamed("id", "own"), ["file", "offset"]).where("own = id AND digest = original_digest")
    there = found.join(replica.selectExpr("id AS own", "file AS replica_file", "offset AS replica_offset", "digest"), ["replica_file", "replica_offset"])
    assert here.count() == 6 and there.where("own = id AND digest = replica_digest").count() == 4
    extra = fixity.damaged_records(original.where("id IS NOT NULL"), original)
    assert as_tuples(extra, "id", "url", "original_digest", "file") == [(None, "u", None, None)]
    nothing = original.limit(0)
    assert fixity.damaged_records(nothing, nothing).count() == 0


def test_neighbours_reach_their_recall(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(3000, 16)) + 2 * draw.normal(size=(10, 16))[draw.integers(0, 10, 3000)]
    vectors[1500:2200] = vectors[1500]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(4000, None), (4020, [0.0] * 16), (4040, [None] * 16), (4060, [float("nan")] * 16), (None, rows[0][1]), (4080, [1.0]), rows[20]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table["vec_id"] % 100 == 0).toPandas()
    assert set(found.query_id) == set(range(0, 3000, 100))
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:20]
        hits += len(set(best) & set(own.vec_id))
        assert sorted(own["rank"]) == list(range(1, 21))
        assert np.allclose(own.score, scores[own.vec_id])
    assert hits / (20 * 30) >= 0.9
    few = neighbours.nearest(table.where("vec_id < 5"), table["vec_id"] == 0)
    assert as_tuples(few, "vec_id") == [(1,), (2,), (3,), (4,)]
    assert neighbours.nearest(table.limit(0), table["vec_id"] == 0).count() == 0


def test_clustered_vectors_need_a_small_search(spark, monkeypatch):
    draw = np.random.default_rng(4)
    centres = 4 * draw.normal(size=(150, 24))
    vectors = centres[draw.integers(0, 150, 12_000)] + draw.normal(size=(12_000, 24))
    measure, opened = neighbours.rows_to_open, []
    monkeypatch.setattr(neighbours, "rows_to_open", lambda *a: opened.append(measure(*a)) or opened[-1])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table["vec_id"] % 100 == 0).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(own.vec_id))
    assert hits / (20 * 120) >= 0.9 and opened[0] < len(vectors) / 5


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(10, 400)] + [(1000, 1001), (1001, 1000), (7, 7)]
    found = components(spark.createDataFrame(edges, "a long, b long"))
    assert as_tuples(found.where("component = 10").selectExpr("count(*)"), "count(1)") == [(391,)]
    assert as_tuples(found.where("node >= 1000"), "node", "component") == [(1000, 1000), (1001, 1000)]
