"""Toxicity: a linear classifier on character n-grams with naive Bayes scaling.

Each run of five characters (A-Z lower-cased) is hashed to a bucket. A
bucket's value is multiplied by the log ratio of its share in toxic to its
share in other labelled texts before the logistic regression is fitted, so
that a few telling words weigh more than all of the ordinary text around them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from almanac.llm import linear_text
from almanac.llm.text_arrays import range_hashes, texts_of

LEARNER = linear_text.Learner(rate=2.0, damping=0.5, gain=1.0)
#: Most labelled rows that a model is fitted on.
TRAINING_ROWS = 20_000
CHARACTERS = 5

_SHIFT = np.uint64(64 - 18)


def character_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of five characters of each text, in text order."""
    data, bounds = texts_of(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    starts, ends = places[:-CHARACTERS], places[CHARACTERS:]
    text = np.searchsorted(bounds, starts, side="right") - 1
    whole = ends <= bounds[text + 1]
    hashes = range_hashes(data, starts[whole], ends[whole])
    return (hashes >> _SHIFT).astype(np.int64), text[whole]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic",
    max_rows: int = TRAINING_ROWS,
) -> np.ndarray:
    """Learn which texts are toxic from labelled rows (1 toxic, 0 not).

    At most ``max_rows`` labelled documents are used, chosen by the hash of
    their key. Null labels, null keys and labels without a document are left
    out; a null text counts as empty.
    """
    sample = linear_text.labelled_sample(docs, labels, key, text, label, max_rows)
    ratios = linear_text.log_count_ratios(sample, character_features)
    return linear_text.fit(sample, character_features, LEARNER, scale=ratios)


def score_toxicity(docs: DataFrame, model: np.ndarray, *, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic.

    Every row stays, repeated ones too, and equal texts get equal scores. A
    text of fewer than five characters, or a null, gets the model's
    intercept. A column that already has the name ``score`` is replaced.
    """
    return docs.withColumn(score, linear_text.score(docs, text, model, character_features, LEARNER))
