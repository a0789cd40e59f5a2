"""The corpus pipeline from documents to sequences, with a look at what every stage keeps."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_packs_all_their_tokens(spark, scratch, monkeypatch):
    draw = random.Random(3)

    def prose():
        return " ".join("".join(draw.choices("abcdefghiklmnoprstu", k=6)) for _ in range(90))

    clean = {i: prose() for i in range(1, 13)}
    secret = "hunter2hunter2"  # made up for the test
    texts = {**clean, 20: f"{prose()} password={secret}", 101: clean[1], 102: clean[1] + " end", 200: "too short", 201: None, 202: ""}
    rows = [(i, text, "aa", f"s{i % 3}", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")

    results, stored = [], corpus_pipeline.stored
    monkeypatch.setattr(corpus_pipeline, "stored", lambda df, name: results.append(stored(df, name)) or results[-1])
    corpus_pipeline.run(spark, scratch)
    good, single, masked, mixed, packed = results

    def texts_of(docs):
        return {r.doc_id: r.text for r in docs.collect()}

    assert texts_of(good) == {i: text for i, text in texts.items() if i < 200}
    kept = texts_of(single)
    assert len({1, 101, 102} & set(kept)) == 1 and {*range(2, 13), 20} <= set(kept)
    after = texts_of(masked)
    assert set(after) == set(kept) and secret not in after[20]
    assert all(after[i] == kept[i] for i in kept if i != 20)
    assert mixed.columns == good.columns and {r.source for r in mixed.collect()} == {"s0", "s1", "s2"}

    sequences = packed.orderBy("sequence_id").collect()
    assert all(r.n_tokens == 1024 for r in sequences[:-1])
    ids = np.frombuffer(b"".join(r.ids for r in sequences), dtype="<u2")
    ends = np.flatnonzero(ids == 0)
    documents = [part[:-1] for part in np.split(ids, ends + 1) if len(part)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert sorted(tokenizer.decode(part.tolist()) for part in documents) == sorted(r.text for r in mixed.collect())
