"""Quality rules: isolation forests over simple statistics of a text.

Each text is described by counts of words, symbols, repeated lines and words
in repeated passages. A forest of random splits over these statistics gives
every text an anomaly score: the fewer splits set it apart, the odder it is.
One forest looks at the symbols and word lengths, another one at repetition and
length, as either would hide what is odd to the other. The scores above which a
text is rejected come from labelled rows.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.samples import lowest_hashes
from almanac.llm.text_arrays import in_chunks, mixed, range_hashes, texts_of, word_ranges

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
WINDOW = 5

TREES = 100
TREE_ROWS = 128
DEPTH = 8
#: Anomaly scores are compared in steps of one in so many.
STEPS = 1_000
#: A good text that is rejected counts as much as so many bad ones kept.
GOOD_LOST = 5

_KIND = pa.struct([(name, pa.int64()) for name in STATISTICS])


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of flagged bytes of each text."""
    before = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return before[bounds[1:]] - before[bounds[:-1]]


def _repeated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once, and which of them are not the first."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    later = np.zeros(len(hashes), dtype=bool)
    later[order[1:][same]] = True
    anywhere = later.copy()
    anywhere[order[:-1][same]] = True
    return anywhere, later


def text_statistics(texts: pa.Array) -> pa.Array:
    """The statistics of each text as a struct; see ``with_statistics``."""
    data, bounds = texts_of(texts)
    n = len(texts)
    starts, ends, text = word_ranges(data, bounds)
    solid = (data != 32) & ((data < 9) | (data > 13))
    own = mixed(np.arange(n, dtype=np.uint64) + np.uint64(1))  # keeps equal passages of two texts apart

    breaks = np.flatnonzero(data == 10)
    line_text = np.concatenate([np.arange(n), np.searchsorted(bounds, breaks, side="right") - 1])
    line_starts = np.concatenate([bounds[:-1], breaks + 1])
    order = np.lexsort((line_starts, line_text))
    line_starts, line_text = line_starts[order], line_text[order]
    is_last = np.append(line_text[1:] != line_text[:-1], True) if n else np.zeros(0, dtype=bool)
    line_ends = np.where(is_last, bounds[line_text + 1], np.append(line_starts[1:], 0) - 1)
    before = np.concatenate([[0], np.cumsum(solid, dtype=np.int64)])
    worded = before[line_ends] > before[line_starts]
    line_starts, line_ends, line_text = line_starts[worded], line_ends[worded], line_text[worded]
    _, again = _repeated(mixed(range_hashes(data, line_starts, line_ends) ^ own[line_text]))

    covered = np.zeros(len(starts), dtype=bool)
    if len(starts) >= WINDOW:
        words = range_hashes(data, starts, ends)
        last = len(words) - WINDOW + 1
        windows = own[text[:last]]
        for k in range(WINDOW):
            windows = mixed(windows * np.uint64(3) + words[k : k + last])
        whole = np.flatnonzero(text[:last] == text[WINDOW - 1 :])
        found = whole[_repeated(windows[whole])[0]]
        for k in range(WINDOW):
            covered[found + k] = True

    counts = {
        "n_words": np.bincount(text, minlength=n),
        "word_chars": _per_text(solid & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": _per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), bounds),
        "n_lines": np.bincount(line_text, minlength=n),
        "n_dup_lines": np.bincount(line_text[again], minlength=n),
        "n_repeat_words": np.bincount(text[covered], minlength=n),
    }
    return pa.StructArray.from_arrays([pa.array(counts[s], pa.int64()) for s in STATISTICS], fields=list(_KIND))


def with_statistics(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add the statistics of each whole text as columns.

    Words are runs without ASCII white space. ``n_words`` counts them,
    ``word_chars`` their characters, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_lines`` the lines with a word, ``n_dup_lines`` those equal to an
    earlier line of the text, and ``n_repeat_words`` the words inside runs of
    five words that the text has twice or more. A null or empty text has zeros.
    Columns that already have these names are replaced.
    """

    @F.arrow_udf("struct<" + ", ".join(f"{s}: bigint" for s in STATISTICS) + ">")
    def statistics(texts: pa.Array) -> pa.Array:
        return in_chunks(texts, text_statistics, _KIND)

    found = docs.withColumn("_statistics", statistics(F.col(text)))
    return found.withColumns({s: F.col(f"_statistics.{s}") for s in STATISTICS}).drop("_statistics")


def base_failed() -> Column:
    """Texts of fewer than ten words, or with over a fifth of their words in
    repeated passages, fail whatever the forest says."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _form() -> list[Column]:
    """Symbols per character and characters per word."""
    return [F.col("n_symbols") / F.greatest("word_chars", F.lit(1)), F.col("word_chars") / F.greatest("n_words", F.lit(1))]


def _repetition() -> list[Column]:
    """Shares of repeated lines and of words in repeated passages, and the
    logarithm of the length, as some repetition is normal in long texts."""
    words = F.greatest("n_words", F.lit(1))
    return [F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), F.col("n_repeat_words") / words, F.log(words)]


def _usual_path(rows: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search among so many rows."""
    rows = np.asarray(rows, dtype=float)
    harmonic = np.log(np.maximum(rows - 1, 1)) + np.euler_gamma
    return np.where(rows > 2, 2 * harmonic - 2 * (rows - 1) / np.maximum(rows, 1), np.where(rows == 2, 1.0, 0.0))


@dataclass(frozen=True)
class Forest:
    """Random trees as arrays, the children of node i at 2i+1 and 2i+2. A node
    without a feature (-1) is a leaf; ``path`` is the path length that it gives."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray

    @classmethod
    def grow(cls, rows: np.ndarray, seed: int = 0) -> Forest:
        """``TREES`` trees, each on ``TREE_ROWS`` of the rows chosen at random."""
        random = np.random.default_rng(seed)
        samples = [random.permutation(rows)[:TREE_ROWS] for _ in range(TREES)]
        size = 2 ** (DEPTH + 1) - 1
        feature = np.full((len(samples), size), -1)
        split, path = np.zeros((len(samples), size)), np.zeros((len(samples), size))
        for tree, sample in enumerate(samples):
            open_nodes = [(0, 0, sample)]
            while open_nodes:
                node, depth, here = open_nodes.pop()
                spread = np.flatnonzero(np.ptp(here, axis=0)) if len(here) else []
                if depth == DEPTH or len(spread) == 0:
                    path[tree, node] = depth + _usual_path(len(here))
                    continue
                at = random.choice(spread)
                low, high = here[:, at].min(), here[:, at].max()
                feature[tree, node], split[tree, node] = at, random.uniform(low, high)
                left = here[:, at] <= split[tree, node]
                open_nodes += [(2 * node + 1, depth + 1, here[left]), (2 * node + 2, depth + 1, here[~left])]
        return cls(feature, split, path)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; rows that few splits set apart score high."""
        total = np.zeros(len(rows))
        everyone = np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEPTH):
                at = feature[node]
                child = 2 * node + 1 + (rows[everyone, at] > split[node])
                node = np.where(at < 0, node, child)
            total += path[node]
        return 2.0 ** (-total / len(self.feature) / _usual_path(TREE_ROWS))


@dataclass(frozen=True)
class RuleModel:
    forest: Forest
    threshold: float
    repetition: Forest
    repetition_threshold: float


def anomaly(stats: DataFrame, forest: Forest, features: list[Column]) -> Column:
    """Anomaly score of rows that have the columns of ``with_statistics``."""
    shared = stats.sparkSession.sparkContext.broadcast(forest)

    @F.arrow_udf("double")
    def scores(*columns: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(np.stack([c.to_numpy(zero_copy_only=False) for c in columns], axis=1)))

    return scores(*features)


def _best_step(counts: Counter[tuple[int, int]]) -> int:
    """The highest step above which rejecting everything does the least harm,
    given how many rows there are by step and label."""
    # What rejecting all scores above a step would get wrong.
    good_lost = [sum(n for (step, good), n in counts.items() if good and step > k) for k in range(STEPS + 1)]
    bad_kept = [sum(n for (step, good), n in counts.items() if not good and step <= k) for k in range(STEPS + 1)]
    wrong = [GOOD_LOST * lost + kept for lost, kept in zip(good_lost, bad_kept, strict=True)]
    return max(k for k, w in enumerate(wrong) if w == min(wrong))


def fit_rules(stats: DataFrame, labels: DataFrame, *, key: str = "doc_id", label: str = "quality") -> RuleModel:
    """Grow the forests and set their thresholds.

    ``stats`` has the columns of ``with_statistics``. The forests grow on
    ``TREES`` times ``TREE_ROWS`` rows with the lowest hashes of their key; the
    thresholds weigh all labelled rows (1 good, 0 bad) that the base rules
    pass, that of repetition those that the first forest passes too. Without
    such rows no text is rejected. Null labels are left out.
    """
    chosen = lowest_hashes(stats, key, TREES * TREE_ROWS, *STATISTICS)
    sample = chosen.select(*[f.alias(f"f{k}") for k, f in enumerate(_form() + _repetition())])
    rows = np.array([tuple(row) for row in sample.collect()], dtype=float).reshape(-1, len(_form() + _repetition()))
    forest, repetition = Forest.grow(rows[:, : len(_form())]), Forest.grow(rows[:, len(_form()) :])
    marked = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).alias("_label"))
    steps = {
        "_step": F.ceil(anomaly(stats, forest, _form()) * STEPS),
        "_again": F.ceil(anomaly(stats, repetition, _repetition()) * STEPS),
    }
    judged = stats.where(~base_failed()).withColumns(steps).select(F.col(key).alias("_key"), *steps)
    found = judged.join(marked, "_key").groupBy("_step", "_again", "_label").count().collect()
    first, second = Counter(), Counter()
    for r in found:
        first[r["_step"], r["_label"]] += r["count"]
    best = _best_step(first)
    for r in found:
        if r["_step"] <= best:
            second[r["_again"], r["_label"]] += r["count"]
    return RuleModel(forest, best / STEPS, repetition, _best_step(second) / STEPS)


def judge(stats: DataFrame, model: RuleModel) -> DataFrame:
    """Add ``base_failed``, ``anomaly`` (of symbols and word lengths),
    ``repetition`` (the anomaly of repetition and length) and ``kept`` to rows
    that have the columns of ``with_statistics``. Every row stays; equal texts
    get equal verdicts. A text that fails the base rules is never kept."""
    scores = {
        "base_failed": base_failed(),
        "anomaly": anomaly(stats, model.forest, _form()),
        "repetition": anomaly(stats, model.repetition, _repetition()),
    }
    usual = (F.col("anomaly") <= model.threshold) & (F.col("repetition") <= model.repetition_threshold)
    return stats.withColumns(scores).withColumn("kept", ~F.col("base_failed") & usual)
