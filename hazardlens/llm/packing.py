"""Packing tokenized documents into sequences of fixed length: concatenate and cut.

Every document is its token ids followed by an end id.  The first pass
tokenizes the documents and stores each partition's ids with running positions.
A prefix sum over the partitions' totals, one number each, turns these into
positions in one corpus-long stream.  The second pass cuts the stream into
windows.  Windows that lie inside a partition are finished there; only the
parts of windows that cross a partition's edge are brought together.
"""

from __future__ import annotations

import base64
import itertools
import json
import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.session import stored

WINDOW, END_ID = 1024, 0
RANKS_FILE, TOKENIZER_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
# How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES, CACHED_CHARS = 1 << 19, 40


def byte_encoding(ranks_file: bytes):
    """The encoding of a rank file, without added tokens."""
    import tiktoken
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class TokenIds(dict):
    """Token ids of texts as bytes of unsigned 16-bit numbers.

    A space after a non-space always starts a new token, so the stretches
    between such spaces are encoded one by one, and frequent ones only once.
    The dict maps a stretch without its leading space to its ids.  Added tokens,
    such as an end-of-text marker, stand for themselves wherever a text holds
    them; the text between them is encoded on its own.
    """

    def __init__(self, ranks_file: bytes, added: dict[str, int]):
        super().__init__()
        self._encoding = byte_encoding(ranks_file)
        self._space_run = re.compile(r"\s ")
        self._added = {token: np.array([number], dtype="<u2").tobytes() for token, number in added.items()}
        # Of two added tokens that begin at the same place the longer one counts; without any, nothing matches.
        self._markers = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")

    def _encode(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), dtype="<u2").tobytes()

    def __missing__(self, stretch: str) -> bytes:
        ids = self._encode(" " + stretch)
        if len(stretch) <= CACHED_CHARS:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[stretch] = ids
        return ids

    def of(self, text: str) -> bytes:
        ids, begin = [], 0
        for marker in self._markers.finditer(text):
            ids += [self._plain(text[begin:marker.start()]), self._added[marker.group()]]
            begin = marker.end()
        return b"".join([*ids, self._plain(text[begin:])]) if ids else self._plain(text)

    def _plain(self, text: str) -> bytes:
        if self._space_run.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self.__getitem__, rest))


def _added_tokens(tokenizer_file: str) -> dict[str, int]:
    with open(tokenizer_file, encoding="utf-8") as file:
        added = json.load(file)["added_tokens"]
    for token in added:
        if token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"added token {token['content']!r} depends on the text around it, which isn't supported")
    return {token["content"]: token["id"] for token in added}


def _tokenize(vocabulary) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, at = TokenIds(*vocabulary.value).of, TaskContext.get().partitionId(), 0
        end = np.array([END_ID], dtype="<u2").tobytes()
        for batch in batches:
            for begin in range(0, batch.num_rows, 512):
                rows = batch.slice(begin, 512)
                ids = [(ids_of(text) if text else b"") + end for text in rows.column(1).to_pylist()]
                lengths = np.array([len(i) // 2 for i in ids], dtype=np.int64)
                ends = at + np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(ids), part)), pa.array(ends - lengths), pa.array(lengths), pa.array(ids, pa.binary())],
                    ["id", "part", "start", "length", "ids"])
                at = int(ends[-1])
    return run


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stored rows (id, part, start, length, ids) with each document's position among its partition's tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast((file.read(), _added_tokens(os.path.join(folder, TOKENIZER_FILE))))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return stored(rows.mapInArrow(_tokenize(vocabulary), "id long, part long, start long, length long, ids binary"), "packing-tokens")


def _bases(tokens: DataFrame) -> dict[int, int]:
    """Tokens before each partition; the driver gets one number per partition."""
    totals = sorted(tokens.groupBy("part").agg(F.sum("length")).collect())
    sums = itertools.accumulate((total for _, total in totals), initial=0)
    return {part: before for (part, _), before in zip(totals, sums)}


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document inside one sequence.

    ``start`` counts the document's ids before the piece, ``offset`` those
    before it in its sequence.  Only the corpus's last sequence is shorter than
    the others.  A null or empty text is its end id alone.  Repeated rows are
    packed each.
    """
    tokens = tokenized(docs, tokenizer_dir, id_col=id_col, text_col=text_col)
    bases = tokens.sparkSession.sparkContext.broadcast(_bases(tokens))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for row, part, start, length, ids in zip(*(column.to_pylist() for column in batch.columns)):
                at, wide = bases.value[part] + start, np.frombuffer(ids, dtype="<u2").astype("<u4")
                begin = 0
                while begin < length:
                    size = min(WINDOW - (at + begin) % WINDOW, length - begin)
                    pieces.append((row, begin, size, zlib.crc32(wide[begin:begin + size]), length, *divmod(at + begin, WINDOW)))
                    begin += size
            if pieces:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*pieces)],
                                                 ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return (tokens.select("id", "part", "start", "length", "ids")
            .mapInArrow(cut, "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))


def packed_sequences(docs: DataFrame, tokenizer_dir: str | None = None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(sequence_id, n_tokens, ids): the model inputs, ids as bytes of little-endian unsigned 16-bit numbers."""
    tokens = tokenized(docs, tokenizer_dir, id_col=id_col, text_col=text_col)
    bases = tokens.sparkSession.sparkContext.broadcast(_bases(tokens))

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole windows, and what the read rows hold of the others."""
        open_at, waiting = 0, b""  # where in the corpus the bytes in waiting begin

        def cut(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal open_at, waiting
            found, begin = [], 0
            while begin < len(waiting):
                size = min(2 * (WINDOW - (open_at + begin // 2) % WINDOW), len(waiting) - begin)
                if not last and (open_at + (begin + size) // 2) % WINDOW:
                    break  # more of this window may follow
                found.append((*divmod(open_at + begin // 2, WINDOW), waiting[begin:begin + size]))
                begin += size
            open_at, waiting = open_at + begin // 2, waiting[begin:]
            if found:
                sequence, offset, ids = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()), pa.array(ids, pa.binary())],
                                                 ["sequence_id", "offset", "ids"])

        for batch in batches:
            gathered = [waiting]
            for part, start, ids in zip(*(column.to_pylist() for column in batch.columns)):
                at = bases.value[part] + start
                if at != open_at + sum(map(len, gathered)) // 2 or len(gathered) > 256:
                    waiting = b"".join(gathered)
                    yield from cut(last=at != open_at + len(waiting) // 2)
                    if not waiting:
                        open_at = at
                    gathered = [waiting]
                gathered.append(ids)
            waiting = b"".join(gathered)
            yield from cut(last=False)
        yield from cut(last=True)

    parts = tokens.select("part", "start", "ids").mapInArrow(windows, "sequence_id long, offset long, ids binary")
    whole = F.length("ids") == 2 * WINDOW
    joined = (parts.where(~whole).groupBy("sequence_id")
              .agg(F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))).alias("parts"))
              .select("sequence_id", F.unhex(F.array_join("parts.ids", "")).alias("ids")))
    return (parts.where(whole).select("sequence_id", "ids").unionByName(joined)
            .select("sequence_id", (F.length("ids") / 2).cast("int").alias("n_tokens"), "ids"))
