"""Text operators against brute-force versions and exact round trips, on small made-up texts."""

import base64
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from musterboard.llm import byte_pairs, jaccard, language, lines, mixing, passages, secrets, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def made_up(seed: int, words: int, stock: int = 4000) -> str:
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(stock)}" + r.choice(["", "", "", ".\n"]) for _ in range(words))


BASE, OTHER = made_up(1, 120), made_up(2, 90)
ODD = [(1, BASE), (2, BASE), (3, BASE.replace(" ", "  ").upper()), (4, " ".join(BASE.split(" ")[:112])), (5, OTHER + "\n" + BASE[:400]), (6, OTHER),
       (7, None), (8, ""), (9, " \n\t "), (10, "one two"), (11, "One  two"), (12, "é ñ 漢字 🙂  x"), (13, made_up(3, 30_000)), (14, "<|endoftext|> it's  5 o'clock\n\n")]


@pytest.fixture
def docs(spark):
    # Column names that the operators use inside themselves must not disturb them.
    rows = [(i, t, "start", 1.5, "x") for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, size double, component string").repartition(3)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")


def sets(texts):
    out = {}
    for i, text in texts:
        w = WORD.findall((text or "").translate(FOLD))
        out[i] = {tuple(w[j:j + 5]) for j in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()
    return out


def groups(found, linked):
    parent = {i: i for i in found}

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for a in found:
        for b in found:
            if a < b and linked(found[a], found[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {i: top(i) for i in found}


def test_similar_texts_equal_all_pairs(docs, empty):
    want = sets(ODD)
    group = groups(want, lambda a, b: 100 * len(a & b) >= 75 * len(a | b) > 0)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_texts(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in want.items()}
    assert jaccard.similar_texts(empty).count() == 0


def test_similar_texts_in_a_chain_of_edits(spark):
    """Each text is near the next one only, so a group has no text near all others."""
    words = [f"v{i}" for i in range(400)]
    texts = [(i, " ".join(words[12 * i: 12 * i + 100])) for i in range(20)] + [(100 + i, " ".join(words[300:390] + [f"u{i}"])) for i in range(40)]
    want = sets(texts)
    group = groups(want, lambda a, b: 100 * len(a & b) >= 75 * len(a | b))
    got = jaccard.similar_texts(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == group


def test_repeated_runs_leave_the_first_copy(spark, empty):
    texts = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "b\nc"), (4, "\n".join("zzzzzzz")), (5, None), (6, ""), (7, "b\nc\nd\nb\nc\nd"), (None, "q\nr\ns"), (8, "q\nr\ns")]
    got = lines.drop_repeated_runs(spark.createDataFrame([(*t, "kept") for t in texts], "doc_id long, text string, name string"))
    out = {r.doc_id: r for r in got.collect()}
    assert [out[i].text for i in (1, 2, 3, 4, 5, 6, 7, None, 8)] == ["a\nb\nc\nd", "x\ny", "b\nc", "z\nz\nz", None, "", "", "q\nr\ns", ""]
    assert [tuple(x) for x in out[2].removed] == [(1, 4)] and out[1].removed == [] and out[2].name == "kept"
    assert lines.drop_repeated_runs(empty).count() == 0


def test_long_lines_repeat_alone_or_in_pairs(spark):
    long, script, pair = "one line of many words stands alone", "漢字" * 15, "two words\nand two"
    texts = [(1, f"{long}\na\n{script}\nb\n{pair}\nYes."), (2, f"c\n{long}\nd\n{long}\nYes."), (3, f"{script}\ne\n{pair}\nf"), (4, f"{long}\n{long}")]
    got = {r.doc_id: r for r in lines.drop_repeated_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [got[i].text for i in (1, 2, 3, 4)] == [texts[0][1], "c\nd\nYes.", "e\nf", ""]
    assert [tuple(x) for x in got[3].removed] == [(0, 1), (2, 4)]


def test_paragraphs_stay_apart(spark):
    texts = [(1, "one two three four\n\n\n\nfive six seven"), (2, "here is a start\n\n\n\nand here an end"),
             (3, "new words come first\n\none two three four\n\n\n\nfive six seven\n\nand then some more")]
    got = {r.doc_id: r for r in lines.drop_repeated_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [got[i].text for i in (1, 2, 3)] == [texts[0][1], texts[1][1], "new words come first\n\n\nand then some more"]
    assert [tuple(x) for x in got[3].removed] == [(2, 7)]


def test_least_runs_join_to_every_repeated_run():
    """The runs inside a stretch cover all of it but blank edges if it holds enough words, and nothing if not."""
    r = random.Random(6)
    text = [" ".join("x" * r.randrange(0, 5)) for _ in range(40)]
    start, end, names = lines.least_runs(text, 7)
    size = [len(x.split()) for x in text]
    for a in range(40):
        for b in range(a + 1, 41):
            inside = {i for s, e in zip(start, end) if a <= s and e <= b for i in range(s, e)}
            full = [i for i in range(a, b) if size[i]]
            assert inside == (set(range(full[0], full[-1] + 1)) if sum(size[a:b]) >= 7 else set())
    assert len(set(names)) == len({tuple(text[s:e]) for s, e in zip(start, end)})


def test_shared_passages_cover_all_repeats(docs, empty):
    found = {r.doc_id for r in passages.repeated_passages(docs).collect()}
    runs = {}
    for i, text in ODD:
        w = WORD.findall((text or "").translate(FOLD))
        for j in range(len(w) - 49):
            runs.setdefault(tuple(w[j:j + 50]), set()).add(i)
    assert found == {i for ids in runs.values() if len(ids) > 1 for i in ids}
    assert passages.repeated_passages(empty).count() == 0


def spans_of_runs(texts, repeats, least=50):
    """(doc_id, start, end) of the words in runs of ``least`` words whose places satisfy ``repeats``."""
    places, out = {}, []
    for i, text in texts:
        w = WORD.findall((text or "").translate(FOLD))
        for j in range(len(w) - least + 1):
            places.setdefault(tuple(w[j:j + least]), []).append((i, j))
    for i, j in sorted(p for found in places.values() for p in found if repeats(p, found)):
        if out and out[-1][0] == i and j <= out[-1][2]:
            out[-1] = (i, out[-1][1], j + least)
        else:
            out.append((i, j, j + least))
    return out


def in_others(place, found):
    return any(i != place[0] for i, _ in found)


def test_shared_passages_reach_from_the_first_word_to_the_last(spark):
    words = [f"v{i}" for i in range(3000)]
    other = iter(range(10 ** 6))
    alone = lambda n: [f"u{next(other)}" for _ in range(n)]
    # The first of each three shares 41 to 49 words with the two after it, which share more with each other.
    texts = []
    for n in range(41, 61):
        part = words[n * 40: n * 40 + n]
        texts += [alone(n) + part[:min(n, 49)] + alone(9), alone(5) + part + alone(70), part + alone(3)]
    texts = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = passages.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    want = spans_of_runs(texts, in_others)
    assert len(want) == 2 * 11 and sorted((r.doc_id, r.start, r.end) for r in got) == want


def test_passages_repeated_within_a_document(spark):
    words = [f"v{i}" for i in range(400)]
    texts = [(1, words[:70] + ["x"] + words[:60]), (2, words[100:160] + words[100:149]), (3, ["again"] * 55), (4, words[200:260] + ["y"] + words[200:270]), (5, words[210:270])]
    texts = [(i, " ".join(t)) for i, t in texts]
    got = passages.repeated_passages(spark.createDataFrame([*texts, texts[1]], "doc_id long, text string")).collect()
    inside = spans_of_runs(texts, lambda place, found: sum(i == place[0] for i, _ in found) > 1)
    assert {i for i, _, _ in inside} == {1, 3, 4}
    assert sorted((r.doc_id, r.start, r.end) for r in got if r.within) == inside
    assert sorted((r.doc_id, r.start, r.end) for r in got if not r.within) == spans_of_runs(texts, in_others)


def test_token_files_hold_the_library_ids(spark, docs, empty, scratch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    token_files.write_token_files(docs, f"{scratch}/files")
    got = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/files").collect()}
    start = 0
    for i, text in sorted(ODD):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got[i].start, got[i].n_tokens, got[i].ids) == (start, len(ids), ids)
        assert got[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(empty, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 24, 31])
def test_packed_ids_unpack_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    raw = token_files.pack(ids, bits)
    assert len(raw) == -(-1000 * bits // 8)
    for a, b in ((0, 1000), (3, 4), (501, 777), (9, 9)):
        assert (token_files.unpack(raw, bits, a, b) == ids[a:b]).all()


def test_byte_pairs_equal_the_library_and_decode_exactly(docs, empty):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_pairs.ranks_content().splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in byte_pairs.decode_ids(byte_pairs.encode_text(docs)).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode() and r.start == "start"
    assert byte_pairs.encode_text(empty).count() == 0


def test_languages_of_unseen_texts(spark, empty):
    stock = {"aa": "the and of with that from".split(), "bb": "el los una pero como más".split(), "cc": "der und nicht über eine wird".split()}
    r = random.Random(4)
    rows = [(i, " ".join(r.choices(stock[lang], k=r.randrange(3, 40))), lang) for i in range(300) for lang in stock]
    learned = language.fit_languages(spark.createDataFrame(rows[:600], "doc_id long, text string, lang string"))
    asked = [*rows[600:], (-1, None, None), (-2, "12 % !", None), (-3, "", None)]
    got = language.identify(spark.createDataFrame(asked, "doc_id long, text string, lang string"), learned).collect()
    assert np.mean([x.lang == x.lang_pred for x in got if x.doc_id >= 0]) > 0.98
    assert all(0 <= x.score <= 1 for x in got)
    assert {(x.lang_pred, x.score) for x in got if x.doc_id < 0} == {("und", 0.0)}
    none = language.fit_languages(empty)
    assert language.identify(spark.createDataFrame(rows[:3], "doc_id long, text string, lang string"), none).first().lang_pred == "und"


def test_copies_of_a_text_are_learned_once(spark):
    rows = [(f"text number {i}", f"l{i}") for i in range(20) for _ in range(100)]
    sample = language._sampled(spark.createDataFrame(rows, "text string, lang string"), 10).collect()
    assert sorted(map(tuple, sample)) == sorted(set(rows))


def test_mix_reaches_its_targets(spark, empty):
    r = random.Random(9)
    rows = [(i, r.choice(["a", "a", "a", "b", "c", None]), r.randrange(0, 50)) for i in range(6000)] + [(9000, "tiny", 5), (9001, "none", 0), (9002, "a", None)]
    plan = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).cache()
    total = sum(x[2] or 0 for x in rows)
    by = {x.source: x for x in plan.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    assert sum(x.target for x in by.values()) == pytest.approx(total)
    assert by["tiny"].target == 15 and by["none"].target == 0 and all(x.target <= 3 * x.size + 1e-9 for x in by.values())
    assert all(abs(x.taken - x.target) <= 50 for x in by.values())
    open_ended = [(w, by[s].target) for s, w in (("a", 5), ("b", 2), ("c", 1), (None, 1)) if by[s].target < 3 * by[s].size - 1]
    assert len({round(t / w, 6) for w, t in open_ended}) == 1
    assert plan.where("taken > 3 * size or exists(positions, p -> p < 0 or p > 1) or size(positions) > 3").count() == 0
    assert mixing.mix_sources(empty.withColumn("size", F.lit(1))).count() == 0


def test_secrets_by_form_and_by_randomness(spark, empty):
    # Every credential here is made up for the test.
    word = "internationalisation-2-of-the-thethethethe"
    random_one = "q7Zp3XvK9mT2cR8wLf5YhB1nD6sJ4gQe"
    texts = [(1, f'é🙂 password = "abcdefghijkl" and AKIA{"Q7" * 8} then {"0f" * 10}.'), (2, "token: short, secret=token=abcdefgh"), (3, None), (4, ""),
             (5, f"see {random_one} or {word}"), (6, "AKIA1234 deadbeef")]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
           for r in secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    text = texts[0][1]
    at = lambda piece, whole: (whole.index(piece), whole.index(piece) + len(piece))
    assert got[1] == [("assign", *at('password = "abcdefghijkl', text)), ("access", *at("AKIA" + "Q7" * 8, text)), ("hex", *at("0f" * 10, text))]
    assert got[2] == [("assign", 14, 35)] and got[3] == got[4] == got[6] == []
    assert ("random", *at(random_one, texts[4][1])) in got[5]
    assert secrets.find_secrets(empty).count() == 0


@pytest.mark.parametrize("signs, size", [("0123456789ABCDEF", 32), ("0123456789abcdefghijklmnopqrstuvwxyz", 64), ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 64)])
def test_bare_random_keys_of_one_case(spark, signs, size):
    # The keys are made up for the test.
    r = random.Random(12)
    texts = [(i, "see " + "".join(r.choices(signs, k=size)) + " there") for i in range(40)]
    got = secrets.find_secrets(spark.createDataFrame([*texts, (99, "see " + "a1" * 32)], "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if [tuple(s) for s in r.spans] == [("random", 4, 4 + size)]} == set(range(40))


def spans_by_form(text):
    """What Python's own regular expressions find, by start and then kind."""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_secrets_by_form_equal_plain_expressions_in_texts_of_any_length(spark):
    # All of these are strings made up for the test.
    r = random.Random(21)
    word = lambda: r.choice([f"{r.getrandbits(64):016x}", "AKIA" + "".join(r.choices("ABCDEF234567", k=r.randint(12, 18))), "é🙂", "plain", "deadbeef",
                             r.choice(["Password", "api_key", "TOKEN"]) + r.choice(["=", ": ", "' = '"]) + "".join(r.choices("abcXYZ019_-", k=r.randint(8, 30)))])
    texts = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([0, 1, 5, 127, 128, 129, 300, 60_000])]
    docs = spark.createDataFrame([(*t, 5, "x") for t in [*texts, texts[3]]], "doc_id long, text string, row int, known string")
    got = secrets.find_secrets(docs).collect()
    assert len(got) == 9
    for row in got:
        assert [tuple(s) for s in row.spans if s.kind != "random"] == spans_by_form(texts[row.doc_id][1])
        ends = 0
        for s in row.spans:  # those found by randomness lie between the others
            assert s.kind != "random" or s.start >= ends
            ends = max(ends, s.end)
