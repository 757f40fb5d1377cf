"""Word encoding and token alignment against the libraries and a brute-force alignment, on small made-up texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from musterboard.llm import alignment, word_automaton

FILES = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, ids string, batch string, total int"
TEXTS = ["", None, " ", "it's  5 o'clock\n\nNaïve ΣΑΣ ß İstanbul 漢字 😀", "<|endoftext|> a<|startoftext|>b </s> <s>", "▁marked", "aaaa" * 90, "é" * 70, "\x00\x1c\x85 x​",
         " ".join(f"word{i % 97} then-{i}" for i in range(12_000))]


def made_up(seed: int) -> str:
    r = random.Random(seed)
    return "".join(r.choice("aabcdeeeghilnorsttu  .,'\n") for _ in range(r.randint(1, 300)))


@pytest.fixture(scope="module")
def texts():
    return [*TEXTS, *map(made_up, range(200)), made_up(1)]


@pytest.fixture
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)] + [(0, "again", "x", "y", 1), (None, "no id", "x", "y", 1)], SCHEMA).repartition(3)


def test_words_encode_and_decode_as_in_the_library(docs, texts):
    library = Tokenizer.from_file(os.path.join(FILES, "word_bpe_49k.json"))
    got = {(r.doc_id, r.text): r for r in word_automaton.encode_words(docs, decoded="back").collect()}
    assert len(got) == len(texts) + 2
    for i, text in enumerate(texts):
        ids, row = library.encode(text or "", add_special_tokens=False).ids, got[i, text]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.back.decode() == library.decode(ids, skip_special_tokens=False)
        assert (row.batch, row.total) == ("y", 1)
    again = word_automaton.decode_words(word_automaton.encode_words(docs)).collect()
    assert {(r.doc_id, r.text): bytes(r.decoded) for r in again} == {k: bytes(r.back) for k, r in got.items()}
    assert word_automaton.encode_words(docs.limit(0)).count() == 0


def test_an_automaton_accepts_what_merging_gives():
    """Every sequence of tokens is accepted exactly if merging by priority gives it for the text it spells."""
    signs, merges = [(b"a", False), (b"b", False)], [(0, 0), (0, 1), (2, 1), (3, 0), (1, 2), (2, 2), (4, 5)]
    automaton = word_automaton.TokenAutomaton(signs, merges)

    def merged(text):
        tokens = [b"ab".index(bytes([c])) for c in text]
        for new, pair in enumerate(merges, 2):
            out = []
            for t in tokens:
                if out and (out[-1], t) == pair:
                    out[-1] = new
                else:
                    out.append(t)
            tokens = out
        return tokens

    def accepted(left, state):
        if not left:
            return [[]]
        return [[t, *rest] for t, s in enumerate(automaton.spelled) if left.startswith(s) and automaton.follows(state, t)
                for rest in accepted(left[len(s):], int(automaton.state[t]))]

    for n in range(1, 11):
        for code in range(1 << n):
            text = bytes(b"ab"[code >> i & 1] for i in range(n))
            assert accepted(text, 0) == [merged(text)]


def aligned_slowly(texts):
    """Token ids, overlapping pairs and groups of each text, by comparing all pairs of tokens."""
    a_side, b_side = Tokenizer.from_file(os.path.join(FILES, "byte_bpe_50k.json")), SentencePieceProcessor(model_file=os.path.join(FILES, "piece_bpe_32k.model"))
    a_side.encode_special_tokens = True
    for text in texts:
        spelled = (" " + (text or "")).encode()
        a = a_side.encode(spelled.decode(), add_special_tokens=False)
        pieces = b_side.encode(text or "", out_type=str)
        b_bytes = [bytes([int(p[3:-1], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for p in pieces]
        if not text or b"".join(b_bytes) != spelled:
            yield [], [], [], ""
            continue
        letters = word_automaton.byte_signs()
        a_ends, b_ends = np.cumsum([len(bytes(letters[c] for c in t)) for t in a.tokens]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        b = [b_side.piece_to_id(p) for p in pieces]
        a_starts, b_starts = [0, *a_ends[:-1]], [0, *b_ends[:-1]]
        links = [(i, j) for i in range(len(a.ids)) for j in range(len(b)) if a_starts[i] < b_ends[j] and b_starts[j] < a_ends[i]]
        groups, low = [], 0
        for cut in sorted(set(a_ends) & set(b_ends)):
            groups.append("|".join(",".join(str(x) for x, e in zip(ids, ends) if low < e <= cut) for ids, ends in ((a.ids, a_ends), (b, b_ends))))
            low = cut
        yield a.ids, b, links, ";".join(groups)


def test_alignment_equals_comparing_all_tokens(spark, texts, monkeypatch):
    monkeypatch.setattr(alignment, "BATCH_CHARS", 3000)  # so that there are several batches
    short = [t for t in texts if len(t or "") < 1000]
    want = list(aligned_slowly(short))
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(short)], SCHEMA).repartition(2)
    got = {r.doc_id: r for r in alignment.align_tokens(docs).collect()}
    assert [(got[i].a_ids, got[i].b_ids, [tuple(x) for x in got[i].links], got[i].groups) for i in range(len(short))] == want

    count = Counter((a[i], b[j]) for a, b, links, _ in want for i, j in links)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    rows = {r.doc_id: tuple(r)[1:] for r in alignment.alignment_support(docs).collect()}
    for i, (a, b, links, groups) in enumerate(want):
        n = [count[a[x], b[y]] for x, y in links]
        best = sum(count[a[x], b[y]] == highest[b[y]] for x, y in links)
        assert rows[i] == (len(a), len(b), groups.count(";") + bool(groups), len(links), best, sum(n), hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_alignment_of_long_repeated_and_missing_texts(spark, docs, texts):
    rows = alignment.alignment_support(docs).collect()
    assert len(rows) == len(texts) + 2
    long = next(r for r in rows if r.doc_id == TEXTS.index(TEXTS[-1]))
    assert long.n_a > 40_000 and long.n_links >= max(long.n_a, long.n_b) >= long.n_groups
    assert alignment.alignment_support(docs.limit(0)).count() == 0 == alignment.align_tokens(docs.limit(0)).count()


def test_steps_from_several_places_equal_steps_from_the_start():
    r = np.random.default_rng(4)
    sizes_a, sizes_b = r.integers(1, 6, 4000), r.integers(1, 9, 4000)
    total = min(sizes_a.sum(), sizes_b.sum())
    ends = [np.append(e[e < total], total) for e in (np.cumsum(sizes_a), np.cumsum(sizes_b))]
    start = np.zeros(1, np.int64)
    one, many = (alignment.lockstep(*ends, start, start, lane=n) for n in (10_000, 16))
    assert all((x == y).all() for x, y in zip(one, many)) and len(one[0]) > 4000
