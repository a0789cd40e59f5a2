"""Which tokens of two tokenizers cover the same text.

Both tokenizers run over the whole text.  Byte offsets where tokens of both
sides end cut the tokens into groups, and all tokens of a group are linked with
each other.  This is done with array operations over many texts at once, and
once for words that these share, so no Python code runs per token.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.packing import RANKS_FILE, byte_encoding
from hazardlens.llm.words import text_groups
from hazardlens.session import stored

PIECES_FILE = "piece_bpe_32k.model"
_SPACE_RUN = re.compile(r"\s ")
# Pair counts sent to the tasks at once.  Token ids bound the number of pairs, not the corpus.
PAIRS_AT_ONCE = 1 << 22
_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_LINKS = "pairs array<int>, times array<int>"


class Tokenizers:
    """Ids and token bytes of the two tokenizers: byte-level ranks (A) and a piece model (B)."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece
        self.ranks = byte_encoding(ranks)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = token_bytes(ranks)
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))]
        self.lengths_a = np.array(list(map(len, self.bytes_a)))
        # Unless a piece spans a space between words, each word's pieces are its own wherever it stands.
        self.by_word = not any("▁" in self.pieces.id_to_piece(i).lstrip("▁") for i in range(self.pieces.get_piece_size()))
        if len(self.bytes_a) * len(self.bytes_b) > 1 << 31:
            raise ValueError("the vocabularies have too many pairs of ids for 32 bits")

    def has_own_words(self, text: str) -> bool:
        """Whether both sides encode the text's words, parted by single spaces, one by one."""
        return self.by_word and text != "" and "▁" not in text and text[0] != " " != text[-1] and not _SPACE_RUN.search(text)

    def encode(self, words: list[str], texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A, which gets a space before each, and B: the ids of all words and then texts, and how many each has."""
        # The words are encoded as one text.  An "a" after each keeps white space at their edges apart.
        ids = np.array(self.ranks.encode_ordinary("".join([f" {word} a" for word in words])), dtype=np.int64)
        stops = np.cumsum([len(word.encode()) + 3 for word in words], dtype=np.int64)
        ends = np.cumsum(self.lengths_a[ids])
        last, after = (np.searchsorted(ends, at) + 1 for at in (stops - 2, stops))
        counts = last - np.concatenate([[0], after[:-1]]) if words else last
        own = np.repeat(np.tile([True, False], len(words)), np.stack([counts, after - last], axis=1).ravel())
        return [_flat(ids[own], counts, [self.ranks.encode_ordinary(" " + text) if text else [] for text in texts]),
                _flat(ids[:0], counts[:0], self.pieces.encode(words + texts, num_threads=1))]


def _flat(ids: np.ndarray, counts: np.ndarray, more: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and their counts with those of further texts behind them."""
    further = np.array([len(own) for own in more], dtype=np.int64)
    return np.concatenate([ids, np.fromiter(chain.from_iterable(more), np.int64, further.sum())]), np.concatenate([counts, further])


def token_bytes(ranks: bytes) -> list[bytes]:
    """The bytes of every id in a rank file."""
    import base64
    found = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    return [found.get(i, b"") for i in range(max(found) + 1)]


def _written(table: pa.Array, numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The table's entries with these numbers one after another, and where each begins (and the last ends)."""
    entries = table.take(pa.array(numbers))
    return (entries.buffers()[2] or pa.py_buffer(b"")).to_pybytes(), np.frombuffer(entries.buffers()[1], dtype=np.int64)[:len(numbers) + 1]


def _sums(values: np.ndarray) -> np.ndarray:
    """Sums of the values before each place, and of all."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


class Aligner:
    """Groups and links of many texts at once.

    A pair's number is its A id times the size of vocabulary B plus its B id.
    """

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers, tables = tokenizers, (tokenizers.bytes_a, tokenizers.bytes_b)
        self.bytes_of = [pa.array(table, pa.large_binary()) for table in tables]
        self.size_a, self.size_b = map(len, tables)
        # Every id as text, before another one of its side and as the last one of its group.
        self.names = pa.array([f"{i}{mark}" for size, marks in ((self.size_a, ",|"), (self.size_b, ",;")) for i in range(size) for mark in marks],
                              pa.large_binary())

    def parts(self, words: list[str], texts: list[str]) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """For each word and then text: whether its tokens give it back, numbers of A tokens, B tokens and groups, groups as text, and pairs.

        One whose tokens don't give it back has none.
        """
        whole, sides = [(" " + part).encode() if part else b"" for part in words + texts], []
        same = np.ones(len(whole), dtype=bool)
        encoded = self.tokenizers.encode(words, texts)
        for table, (ids, counts) in zip(self.bytes_of, encoded):
            joined, begins = _written(table, ids)
            bounds = begins[_sums(counts)].tolist()
            same &= np.fromiter((joined[i:j] == part for i, j, part in zip(bounds, bounds[1:], whole)), bool, len(whole))
            sides.append((ids, np.diff(begins), counts))
        used = [np.repeat(same, counts) for _, _, counts in sides]
        (a, ends_a, rows_a), (b, ends_b, rows_b) = ((ids[own], np.cumsum(lengths[own]), _sums(counts * same)) for own, (ids, lengths, counts) in zip(used, sides))

        ending = np.zeros((2, sum(map(len, whole)) + 1), dtype=bool)
        ending[0, ends_a] = ending[1, ends_b] = True
        last_a, last_b = ending[1, ends_a], ending[0, ends_b]  # both sides end with a part, so no group crosses its bounds
        groups_a, groups_b = (np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (last_a, last_b))
        in_a, in_b = np.diff(groups_a), np.diff(groups_b)

        names = np.empty(len(a) + len(b), dtype=np.int64)
        names[np.arange(len(a)) + np.repeat(groups_b[:-1], in_a)] = 2 * a + last_a
        names[np.arange(len(b)) + np.repeat(groups_a[1:], in_b)] = 2 * (self.size_a + b) + last_b
        text, begins = _written(self.names, names)
        texts_of = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(whole), [None, pa.py_buffer(begins[rows_a + rows_b]), pa.py_buffer(text)])

        linked = np.repeat(in_b, in_a)  # every token of A with all of B in its group
        before = _sums(linked)
        partner = np.arange(before[-1]) + np.repeat(np.repeat(groups_b[:-1], in_a) - before[:-1], linked)
        pairs = np.repeat(a * self.size_b, linked) + b[partner]
        return (same, np.stack([np.diff(rows_a), np.diff(rows_b), np.diff(_sums(last_a)[rows_a])]), texts_of,
                pa.LargeListArray.from_arrays(pa.array(before[rows_a]), pa.array(pairs)))

    def of(self, texts: pa.Array) -> list[pa.Array]:
        """Columns n_a, n_b, n_groups, n_links, groups_sha256, pairs and times with a row per text.

        Different words are aligned once, and put together for each text.
        """
        own_words = np.array([self.tokenizers.has_own_words(text) for text in texts.to_pylist()])
        split = pc.split_pattern(pc.if_else(pa.array(own_words), texts, "a"), " ")
        words = split.flatten().dictionary_encode()
        numbers, counts = words.indices.to_numpy().astype(np.int64), split.value_lengths().to_numpy()
        others = texts.filter(pa.array(~own_words)).to_pylist()
        numbers[_sums(counts)[:-1][~own_words]] = len(words.dictionary) + np.arange(len(others))
        same, sizes, groups, pairs = self.parts(words.dictionary.to_pylist(), others)

        whole = np.diff(_sums(~same[numbers])[_sums(counts)]) == 0  # a text with a changed word has no tokens
        numbers, bounds = numbers[np.repeat(whole, counts)], _sums(counts * whole)
        text, begins = _written(groups, numbers)
        begins = begins[bounds].tolist()
        hashes = [hashlib.sha256(text[i:j - 1]).hexdigest() if i < j else "" for i, j in zip(begins, begins[1:])]
        links = pairs.take(pa.array(numbers))
        n_links = np.diff(links.offsets.to_numpy()[bounds])
        found, times = np.unique(np.repeat(np.arange(len(texts)) << 31, n_links) + links.flatten().to_numpy(), return_counts=True)
        lists = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) << 31), pa.int32())
        return [*(pa.array(np.diff(_sums(size[numbers])[bounds])) for size in sizes), pa.array(n_links), pa.array(hashes, pa.string()),
                *(pa.ListArray.from_arrays(lists, pa.array(values.astype(np.int32))) for values in (found & ((1 << 31) - 1), times))]


def _aligned(files) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(Tokenizers(*files.value))
        for batch in batches:
            for first, _, bounds in text_groups(batch.column(1), lower=False):
                part = batch.slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([part.column(0), *aligner.of(part.column(1).fill_null(""))],
                                                 ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
    return run


def _holding(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the read documents hold each pair."""
    for batch in batches:
        pairs, documents = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], ["pair", "documents"])


def _counted(table, number: int, tables: int, size_b: int):
    """Add what the pairs of one table contribute to every document's sums."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, highest = table.value
        for batch in batches:
            lists = batch.column("pairs")
            own, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            counts = np.ones(len(own), dtype=np.int64)  # a pair that the table lacks is in this document only
            if len(pairs):
                place = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
                counts = np.where(pairs[place] == own, documents[place], counts)
            times = np.where(own % tables == number, times, 0)
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            sums = [np.concatenate([[0], np.cumsum(values)]) for values in (times * (counts == highest[own // size_b]), times * counts)]
            added = [pa.array(batch.column(name).to_numpy() + np.diff(total[bounds])) for name, total in zip(("n_best", "count_sum"), sums)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *added], batch.schema.names)
    return run


def aligned_documents(docs: DataFrame, tokenizer_dir: str | None = None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: tokens, groups and links between the two tokenizations.

    ``count`` of a link is the number of documents that hold its two ids linked
    anywhere; ``n_best`` counts the links whose count is the highest of their A
    id, ``count_sum`` adds the counts up.  ``groups_sha256`` is the hash of
    ``a1,a2|b1;a3|b2``, the ids of all groups in order.  Null and empty texts,
    and those that a tokenizer changes, have no tokens: all numbers are 0 and the
    hash is ''.  Repeated rows count as documents of their own.
    """
    spark, folder = docs.sparkSession, tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (RANKS_FILE, PIECES_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = stored(texts.mapInArrow(_aligned(spark.sparkContext.broadcast(tuple(files))), f"{_DOCUMENT}, {_LINKS}"), "alignment-links")
    tokenizers = Tokenizers(*files)
    size_a, size_b = len(tokenizers.bytes_a), len(tokenizers.bytes_b)
    counts = stored(rows.select("pairs").mapInArrow(_holding, "pair int, documents long")
                    .groupBy("pair").agg(F.sum("documents").alias("documents")), "alignment-counts")
    highest = np.ones(size_a, dtype=np.int64)
    for a, most in counts.groupBy(F.expr(f"pair div {size_b}").alias("a")).agg(F.max("documents")).collect():  # a row per id of A
        highest[a] = most
    shared = counts.where("documents > 1")
    tables = max(1, -(-shared.count() // PAIRS_AT_ONCE))
    zero = F.lit(0).cast("long")
    rows = rows.withColumns({"n_best": zero, "count_sum": zero})
    for number in range(tables):
        table = shared.where(F.col("pair") % tables == number).orderBy("pair").toArrow()
        sent = spark.sparkContext.broadcast((table["pair"].to_numpy(), table["documents"].to_numpy(), highest))
        rows = rows.mapInArrow(_counted(sent, number, tables, size_b), f"{_DOCUMENT}, {_LINKS}, n_best long, count_sum long")
        if number + 1 < tables:
            rows = stored(rows, "alignment-sums")  # a task then holds one table at a time
    return rows.select(F.col("doc_id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
