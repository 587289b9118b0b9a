import random

import pytest

from shaftwatch.llm.language import learn_languages, with_language

#: Made-up languages: each joins its own syllables into words.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "eng", "ost", "wie"],
             "cc": ["éa", "ço", "ilê", "mi"]}


def text_in(lang, rng, words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, text_in(lang, rng), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60 + ["aa"])]
    rows += [(900, None, "aa"), (901, "no label", None)]
    return learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_new_texts_get_their_language(spark, model):
    rng = random.Random(2)
    rows = [(i, text_in(lang, rng).upper() + " 12 &&&", lang, 7.0)
            for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    got = with_language(spark.createDataFrame(rows, "doc_id long, text string, truth string, score double"), model)
    assert got.columns == ["doc_id", "text", "truth", "score", "lang_pred", "known_share"]
    for r in got.collect():
        assert r.lang_pred == r.truth and 0.5 < r.score <= 1 and r.known_share > 0.5


def test_odd_texts(spark, model):
    rows = [(1, None), (2, ""), (3, "123 !!\n"), (4, "ж"), (None, "x"), (6, text_in("bb", random.Random(3), 300_000))]
    got = {r.doc_id: (r.lang_pred, r.score) for r in
           with_language(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert got[4] == got[None] == ("aa", 0.0)  # a letter, but no known n-gram: the most frequent language
    assert got[6][0] == "bb"


def test_more_languages_than_bits_in_a_word(spark):
    rng = random.Random(5)
    names = [f"l{i:02}" for i in range(70)]
    syllables = {n: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(5)] for n in names}
    rows = [(i, " ".join(rng.choices(syllables[n], k=30)), n) for i, n in enumerate(names * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = with_language(docs, learn_languages(docs)).where("lang = lang_pred").count()
    assert got == len(rows)


def test_without_labels_or_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    blank = learn_languages(empty)
    assert with_language(empty, blank).count() == 0
    row = with_language(spark.createDataFrame([(1, "abc def")], "doc_id long, text string"), blank).first()
    assert (row.lang_pred, row.score) == ("und", 0.0)
