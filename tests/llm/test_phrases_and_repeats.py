"""Collocations, repeated passages and token alignment against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hazardlens.llm import alignment, collocations, repeats
from tests.llm.odd_rows import as_tuples, documents, empty


def _plain_collocations(rows, least, kept):
    found, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                found[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in frequent.items():
            if any(b >= a and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
                   for longer, b in frequent.items() if len(longer) > len(phrase)):
                continue
            n = totals[lang]
            score, _, l, r = min((1000 * a * n // (counts[phrase[:k]] * counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]])
                                 for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r, n))
        out += [(lang, rank, phrase.decode(), -a, l, r, n, -score) for rank, (score, a, phrase, l, r, n) in enumerate(sorted(scored)[:kept], 1)]
    return out


def test_collocations_match_a_plain_count(spark):
    draw = random.Random(2)
    words = ["ab", "Ab", "cé", "d", "e", "new", "york", "f-1", "g"]
    texts = [" ".join(draw.choice(words) + draw.choice(["", "", "", ".", ", x", "\n", "\t", "\r;"]) for _ in range(draw.randint(0, 60))) for _ in range(80)]
    texts += ["new york city hall " * 5, "new york city hall", "a a a a a a", None, ""]
    rows = [(text, draw.choice(["aa", "bb", None, "und"])) for text in texts] * 2
    docs = spark.createDataFrame([(i, text, lang, "clash") for i, (text, lang) in enumerate(rows)], "doc_id long, text string, lang string, words string")
    for kept in (7, 2000):
        found = collocations.collocations(docs.repartition(5), least=6, kept=kept)
        assert as_tuples(found, *found.columns) == sorted(_plain_collocations(rows, 6, kept), key=repr)
    assert collocations.collocations(documents(spark)).count() >= 0
    assert collocations.collocations(empty(spark)).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    draw = np.random.default_rng(1)
    ids = draw.integers(0, 1 << 63, 3000).astype(np.uint64)
    left, right = (ids[np.minimum(draw.geometric(0.004, 400_000), 2999)] for _ in range(2))
    frequency = Counter(left.tolist())
    ranked = np.array([i for i, _ in frequency.most_common(2000)], dtype=np.uint64)
    expected = Counter(zip(left.tolist(), right.tolist()))
    for ranks in (ranked, ranked[:0]):
        parts = list(collocations.pair_counts(left, right, ranks))
        assert len(parts) == (2 if len(ranks) else 1)
        found = [(a, b, n) for part in parts for a, b, n in zip(*(column.tolist() for column in part))]
        assert len(found) == len(expected) and all(expected[a, b] == n for a, b, n in found)


def _plain_repeats(texts, length):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    for text in texts:
        gone = np.zeros(len(text) + 2, dtype=bool)
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i + 1:i + 1 + length] = True
        yield int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), bytes(b for b, g in zip(text, gone[1:]) if not g)


@pytest.mark.parametrize("length, most", [(40, 100_000), (40, 1), (9, 100_000), (400, 100_000)])
def test_repeats_match_a_plain_search(spark, monkeypatch, length, most):
    monkeypatch.setattr(repeats, "MOST_ENTRIES", most)  # 1: all shared cores are compared in Spark
    draw = random.Random(length)

    def prose(n):
        return "".join(draw.choice("abcdé \n") for _ in range(n))

    passages = [prose(draw.randint(length - 3, 3 * length)) for _ in range(6)]
    texts = ["".join(draw.choice([prose(draw.randint(0, length)), passage, passage[draw.randint(0, 9):], passage[:-draw.randint(1, 9)]])
                     for passage in draw.choices(passages, k=draw.randint(1, 4))) for _ in range(60)]
    long = prose(3 * length)
    texts += [None, "", "x", "a" * (3 * length), "ab" * length, long, long, long[:length] + "!" + long[length:], "\0" * length + "a", "\0" * (length + 1)]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, key string")
    found = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs.repartition(5), length=length).collect()}
    assert found == dict(enumerate(_plain_repeats(texts, length)))


def test_repeats_in_odd_tables(spark):
    docs = documents(spark)
    expected = [n for n, *_ in _plain_repeats([r.text for r in docs.select("text").collect()], 400)]
    assert sorted(r.n_removed for r in repeats.without_repeats(docs).collect()) == sorted(expected)
    assert repeats.without_repeats(empty(spark)).count() == 0


def test_very_long_text_is_searched_in_parts(monkeypatch):
    import pyarrow as pa
    draw = random.Random(3)
    text = "".join(draw.choice("abcdef") for _ in range(5000))
    starts = {}
    for size in (1 << 21, 700):
        monkeypatch.setattr(repeats, "PART_BYTES", size)
        starts[size] = sorted((int(i + shift[r]), int(j + shift[r])) for _, _, rows, begin, _, end, _, _, shift in repeats._phrases(pa.array([text]), 400)
                              for r, i, j in zip(rows, begin, end))
    covered = [{x for i, j in spans for x in range(i, j - 399)} for spans in starts.values()]
    assert covered[0] == covered[1] == set(range(4601)) and len(starts[700]) > len(starts[1 << 21])


def _plain_alignment(texts, folder):
    import sentencepiece
    from tokenizers import Tokenizer
    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        known = alignment.token_bytes(file.read())
    per_document = []
    for text in texts:
        groups = []
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        sides = [[(i, known[i]) for i in a],
                 [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b]]
        if text and all(b"".join(part for _, part in side) == (" " + text).encode() for side in sides):
            ends = []
            for side in sides:
                at, own = 0, {}
                for place, (_, part) in enumerate(side):
                    at += len(part)
                    own[at] = place + 1
                ends.append(own)
            i = k = 0
            for end in sorted(ends[0].keys() & ends[1].keys()):
                groups.append((a[i:ends[0][end]], b[k:ends[1][end]]))
                i, k = ends[0][end], ends[1][end]
        per_document.append((groups, [(x, y) for own_a, own_b in groups for x in own_a for y in own_b]))
    counts = Counter(pair for _, links in per_document for pair in set(links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for groups, links in per_document:
        digest = hashlib.sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups).encode()).hexdigest() if groups else ""
        yield (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
               sum(counts[pair] == best[pair[0]] for pair in links), sum(counts[pair] for pair in links), digest)


@pytest.mark.parametrize("at_once", [1 << 22, 300])
def test_alignment_matches_a_plain_version(spark, monkeypatch, at_once):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", at_once)
    odd = ["a  b   c", " lead", "trail  ", "\tx\n\n y", "<|endoftext|> <s> </s><unk>", "▁under▁ x", "naïve ﬁ​ Ⅷ", "日本語 テキスト 🙂🙂", "it's 12,345.67", "\0 x"]
    docs = documents(spark, [(100 + i, text, "aa", "s", 1) for i, text in enumerate(odd)])
    texts = [r.text for r in docs.orderBy("doc_id", "text").collect()]
    found = alignment.aligned_documents(docs.repartition(4))
    assert as_tuples(found, *found.columns[1:]) == sorted(_plain_alignment(texts, os.environ["TOKENIZER_DIR"]), key=repr)
    assert alignment.aligned_documents(empty(spark)).count() == 0


def test_words_that_texts_share_are_aligned_once(monkeypatch):
    import pyarrow as pa
    asked, parts = [], alignment.Aligner.parts
    monkeypatch.setattr(alignment.Aligner, "parts", lambda self, words, texts: asked.append((sorted(words), texts)) or parts(self, words, texts))
    folder, files = os.environ["TOKENIZER_DIR"], []
    for name in (alignment.RANKS_FILE, alignment.PIECES_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    aligner = alignment.Aligner(alignment.Tokenizers(*files))
    for texts in (["of unalignable words", "words of x\n", "\ty of x\n", "\n\tq\n\n", "two  spaces of", "", "ab ▁ of"], [""], ["▁"], ["▁", "x"]):
        found = zip(*(column.to_pylist() for column in aligner.of(pa.array(texts))))
        assert [row[:5] for row in found] == [row[:4] + row[6:] for row in _plain_alignment(texts, folder)]
    assert asked[0] == (sorted(["of", "unalignable", "words", "x\n", "\ty", "\n\tq\n\n", "a"]), ["two  spaces of", "", "ab ▁ of"])
