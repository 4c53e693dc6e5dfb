"""Classifiers on made-up labelled texts: held-out accuracy and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from almanac.llm import quality_classifier, toxicity

WORDS = "river stone window garden quiet morning letter bread winter table music road light paper".split()
SCHEMA = "doc_id long, text string, label int, score string"


def _text(rng, extra=()):
    words = rng.choices(WORDS, k=60)
    for word in extra:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def _rows(kind):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        marked = i % 3 == 0
        if kind == "quality":  # spam repeats one word and ends words in symbols
            text = " ".join(w + "$$$" for w in rng.choices(WORDS, k=40)) if marked else _text(rng)
            rows.append((i, text, int(not marked), "kept name"))
        else:
            text = _text(rng, rng.choices(["grumblefoot", "snarkwit"], k=2)) if marked else _text(rng)
            rows.append((i, text, int(marked), "kept name"))
    return rows


@pytest.mark.parametrize(
    "kind,fit,score",
    [
        ("quality", quality_classifier.fit_quality, quality_classifier.score_quality),
        ("toxic", toxicity.fit_toxicity, toxicity.score_toxicity),
    ],
)
def test_classifier_separates_unseen_texts(spark, kind, fit, score):
    docs = spark.createDataFrame([*_rows(kind), (1000, None, None, None), (1001, "", None, None), (None, "x", 1, None)], SCHEMA)
    seen = F.col("doc_id") % 4 != 0
    model = fit(docs, docs.where(seen).select("doc_id", "label"), label="label")
    found = score(docs, model).where(F.col("label").isNotNull() & ~seen).collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["label"]) for r in found]) > 0.95
    # Null and empty texts share the score of the intercept; the clashing column is replaced.
    odd = [r["score"] for r in score(docs, model).where("doc_id >= 1000").collect()]
    assert len(odd) == 2 and odd[0] == odd[1] and 0 <= odd[0] <= 1


def test_no_labels_give_even_scores_and_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([(1, "a b c", None, None)], SCHEMA)
    model = quality_classifier.fit_quality(docs, docs.select("doc_id", "label"), label="label")
    assert quality_classifier.score_quality(docs, model).first()["score"] == 0.5
    assert quality_classifier.score_quality(docs.limit(0), model).count() == 0
    assert quality_classifier.drop_low_quality(docs, model).columns == docs.columns
