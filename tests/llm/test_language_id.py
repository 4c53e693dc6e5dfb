"""Languages of texts that the model has not seen, and odd texts."""

import random

import pytest
from support import data_dir

from almanac.llm import language_id
from almanac.llm.jobs import languages_job

DOCS = "doc_id long, text string, lang string, score string"
#: Made-up languages: each has endings of its own.
ENDINGS = {"aa": ["ing", "tion", "ed"], "bb": ["ung", "keit", "ö"], "cc": ["ción", "mente", "os"]}


def _text(rng, lang, words):
    return " ".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") + rng.choice(ENDINGS[lang]) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, lang, 60), lang, "x") for i in range(300) for lang in ENDINGS]
    rows += [(1, None, "aa", "x"), (2, "text", None, "x"), (None, "text", "dd", "x")]
    return language_id.fit_languages(spark.createDataFrame(rows, DOCS))


def test_unseen_texts_of_all_lengths(spark, model):
    rng = random.Random(6)
    rows = [(i, _text(rng, lang, rng.choice([12, 80, 5000])), lang, "x") for i in range(30) for lang in ENDINGS]
    found = language_id.identify_language(spark.createDataFrame(rows, DOCS), model).collect()
    assert len(found) == len(rows) and all(r["language"] == r["lang"] and 0 < r["score"] < 1 for r in found)


def test_odd_texts(spark, model):
    texts = [None, "", " \n", "12 + 3_4 = ²", "ö", "Aing " * 300_000]
    rows = spark.createDataFrame([(0, t, None, "x") for t in texts], DOCS)
    found = [r["language"] for r in language_id.identify_language(rows, model).collect()]
    assert found[:4] == ["und"] * 4 and found[4] in ENDINGS and found[5] == "aa"
    assert list(model.dictionaries) == ["aa", "bb", "cc"]


def test_without_languages(spark):
    rows = spark.createDataFrame([(0, "some text", None, "x")], DOCS)
    found = language_id.identify_language(rows, language_id.fit_languages(rows)).collect()
    assert [(r["language"], r["score"], r["certain"]) for r in found] == [("und", 0.0, False)]


def test_a_narrow_margin_is_not_certain(spark, model):
    rng = random.Random(7)
    both = " ".join(_text(rng, lang, 1) for _ in range(200) for lang in ("aa", "bb"))
    rows = spark.createDataFrame([(0, both, None, "x"), (1, _text(rng, "aa", 200), None, "x")], DOCS)
    found = language_id.identify_language(rows, model).orderBy("doc_id").collect()
    assert [r["certain"] for r in found] == [False, True]


def test_held_out_documents(spark):
    folder = data_dir("sf0.01")
    langs = spark.read.parquet(f"{folder}/documents.parquet").where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang")
    judged = languages_job(spark, folder).where("held_out").join(langs, "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in judged) >= 0.98 * len(judged) > 100
