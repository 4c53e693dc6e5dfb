"""Quality classifier: logistic regression on hashed word n-grams.

Features are single words and pairs of neighbouring words, hashed to a fixed
number of buckets. Runs of ASCII symbols count as words of their own, and a
word equal to one of the two before it counts as a common "repeat" word, so
that repetition is learned whatever the word is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm import linear_text
from almanac.llm.text_arrays import mixed, range_hashes, texts_of, word_ranges

LEARNER = linear_text.Learner(rate=0.5, damping=1.0, gain=10.0)
#: Most labelled rows that a model is fitted on.
TRAINING_ROWS = 20_000

_REPEAT = np.uint64(1)
_SHIFT = np.uint64(64 - 18)


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of each text, in text order."""
    data, bounds = texts_of(texts)
    starts, ends, text = word_ranges(data, bounds, symbols_apart=True)
    words = range_hashes(data, starts, ends)
    repeats = np.zeros(len(words), dtype=bool)
    for back in (1, 2):
        repeats[back:] |= (words[back:] == words[:-back]) & (text[back:] == text[:-back])
    words = np.where(repeats, _REPEAT, words)
    after = np.zeros_like(words)  # zero behind the last word of a text
    after[:-1] = np.where(text[1:] == text[:-1], words[1:], np.uint64(0))
    pairs = mixed(words * np.uint64(3) + after)
    return (np.stack([mixed(words), pairs], axis=1).ravel() >> _SHIFT).astype(np.int64), np.repeat(text, 2)


def fit_quality(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality",
    max_rows: int = TRAINING_ROWS,
) -> np.ndarray:
    """Learn which texts are good from labelled rows (1 good, 0 bad).

    At most ``max_rows`` labelled documents are used, chosen by the hash of
    their key. Null labels, null keys and labels without a document are left
    out; a null text counts as empty.
    """
    sample = linear_text.labelled_sample(docs, labels, key, text, label, max_rows)
    return linear_text.fit(sample, word_features, LEARNER)


def score_quality(docs: DataFrame, model: np.ndarray, *, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, the probability that the whole text is good.

    Every row stays, repeated ones too, and equal texts get equal scores. An
    empty or null text gets the model's intercept. A column that already has
    the name ``score`` is replaced.
    """
    return docs.withColumn(score, linear_text.score(docs, text, model, word_features, LEARNER))


def drop_low_quality(docs: DataFrame, model: np.ndarray, *, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Keep the documents whose score is at least ``threshold``; their
    columns stay as they are."""
    return docs.where(linear_text.score(docs, text, model, word_features, LEARNER) >= F.lit(threshold))
