"""The stages from raw documents to token ids, each on small made-up documents."""

import random

import pytest

import corpus_pipeline as stages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = {"en": "the cat sat on a mat and then it went over there with some other friends".split(),
         "de": "der hund lief durch den garten und dann ging er nach hause mit vielen anderen".split()}


def sentence(lang: str, seed: int, n: int = 30) -> str:
    r = random.Random(f"{lang}{seed}")
    return " ".join(r.choice(WORDS[lang]) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source in rows], SCHEMA)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_known_languages_stay(spark, empty):
    docs = [(i, sentence(lang, i), lang if i % 5 else None, "web") for i in range(120) for lang in [("en", "de")[i % 2]]]
    odd = [(900, None, "en", None), (901, "", "en", "web"), (902, "123 456 !!", None, "web"), (1, *docs[1][1:])]
    got = stages.keep_known_languages(spark, frame(spark, docs + odd), "").collect()
    assert {r.doc_id: r.lang for r in got} == {i: ("en", "de")[i % 2] for i in range(120)} and len(got) == 121
    assert stages.keep_known_languages(spark, empty, "").columns == empty.columns


def test_repeated_lines_go(spark, empty):
    shared = "please read the terms below"
    docs = [(1, f"{shared}\nsomething of its own", "en", "web"), (2, f"another text here\n{shared}", "en", None), (3, shared, "en", "web"), (4, "", "en", "web"), (5, None, "en", "web")]
    got = {r.doc_id: (r.text, r.n_chars) for r in stages.drop_repeated_lines(spark, frame(spark, docs), "").collect()}
    assert got == {1: (docs[0][1], 48), 2: ("another text here", 17), 4: ("", 0), 5: (None, None)}
    assert stages.drop_repeated_lines(spark, empty, "").count() == 0


def test_one_row_of_each_document_and_group_stays(spark, empty):
    text = sentence("en", 1, 60)
    docs = [(3, text, "en", "web"), (3, text, "en", "web"), (5, text + " end", "en", "web"), (7, sentence("de", 2, 60), "de", None), (7, sentence("de", 2, 60), "de", None),
            (8, None, None, None), (9, "", None, None), (8, None, None, None)]
    got = stages.keep_one_of_similar(spark, frame(spark, docs), "").collect()
    assert sorted(r.doc_id for r in got) == [3, 7, 8, 9]
    assert stages.keep_one_of_similar(spark, empty, "").count() == 0


def test_sources_are_mixed_and_in_order(spark, empty):
    docs = [(i, sentence("en", i, 20), "en", ("a", "b", None)[i % 3]) for i in range(300)]
    got = stages.mix_in_training_order(spark, frame(spark, docs), "").collect()
    assert {r.source for r in got} == {"a", "b", None} and abs(len(got) - 300) < 4
    share = [sum(r.source == s for r in got) for s in ("a", "b", None)]
    assert share[0] > share[1] > share[2]
    assert stages.mix_in_training_order(spark, empty, "").count() == 0


def test_ids_decode_to_the_text(spark, empty):
    docs = [(1, "Hello, 漢字 \n 🙂", "en", "web"), (2, None, "en", "web"), (3, "", None, None)]
    got = {r.doc_id: (r.n_tokens > 0, r.exact) for r in stages.encode_documents(spark, frame(spark, docs), "").collect()}
    assert got == {1: (True, True), 2: (False, True), 3: (False, True)}
    assert stages.encode_documents(spark, empty, "").count() == 0
