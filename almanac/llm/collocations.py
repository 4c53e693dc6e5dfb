"""Phrases whose words occur together more often than their parts would.

Phrases of up to ``LONGEST`` words are counted exactly, over whole texts. A
frequent phrase has only frequent parts, so longer phrases are counted only
where all their parts may be frequent. A bit set of fixed size tells that: a
phrase that it lets through in vain costs time and never changes a result.

The counts are then laid out as two ordered streams. In prefix order, a phrase
stands right before all phrases that it begins, so walking along the stream
gives each phrase the counts of its first words. In suffix order, where words
are compared from the last to the first, the same walk gives the counts of its
last words. Each stream is cut into slices of even size, wherever the cuts
fall; the counts that are open at the end of a slice are handed to the next.
The two streams meet in one merge join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.llm.text_arrays import chunks, mixed, range_hashes, texts_of, word_ranges

LONGEST = 4
LEAST_COUNT = 30
TOP = 2_000
#: A phrase goes if a longer one around it has this percentage of its occurrences.
ABSORBED_PERCENT = 80
NO_LANGUAGE = "und"

#: Bits of the set of phrases that may be frequent: 8 MB, whatever the input.
SET_BITS = 26
#: Parts in which each language is ranked before its best are ranked together.
RANK_PARTS = 64

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
#: Lower-case letters for A to Z, and spaces for what ends a piece of text.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[_BREAKS] = 32


class _Words:
    """The words of a chunk of texts, and hashes of the phrases they form."""

    def __init__(self, texts: pa.Array):
        raw, bounds = texts_of(texts)
        self.data = _PLAIN[raw]
        self.starts, self.ends, text = word_ranges(self.data, bounds)
        self.hashes = range_hashes(self.data, self.starts, self.ends)
        breaks = np.concatenate([[0], np.cumsum(_BREAKS[raw])])
        # Both grow along the chunk, so equal sums mean the same piece of the same text.
        self.piece = breaks[self.starts] + text

    def phrases(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the phrase that starts at each word, and whether it lies
        within one piece."""
        n = max(0, len(self.starts) - n_words + 1)
        found = self.hashes[:n]
        for k in range(1, n_words):
            found = mixed(found * np.uint64(31) + self.hashes[k : k + n])
        return found, self.piece[:n] == self.piece[n_words - 1 : n_words - 1 + n]

    def texts(self, first: np.ndarray, n_words: int) -> pa.Array:
        """The phrases starting at the given words, joined by single spaces."""
        words = (first[:, None] + np.arange(n_words)).ravel()
        sizes = self.ends[words] - self.starts[words] + 1  # with a space
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[words] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        out = self.data[np.minimum(at, len(self.data) - 1)]
        out[ends - 1] = 32
        # The space after the last word of each phrase is left out.
        real = np.ones(len(out), dtype=bool)
        real[ends[n_words - 1 :: n_words] - 1] = False
        bounds = np.concatenate([[0], ends[n_words - 1 :: n_words] - np.arange(1, len(first) + 1)])
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out[real]))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - SET_BITS)


def _chunk_counts(texts: pa.Array, n_words: int, known: np.ndarray | None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Distinct phrases of ``n_words`` words with their counts in a chunk.
    ``known`` has the bits of all frequent phrases that are a word shorter."""
    words = _Words(texts)
    hashes, inside = words.phrases(n_words)
    if known is None:
        yield pa.array([None], pa.string()), np.array([len(words.starts)])
    else:
        slots = _slots(words.phrases(n_words - 1)[0])
        likely = (known[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1
        inside = inside & likely[: len(hashes)] & likely[1 : 1 + len(hashes)]
    first = np.flatnonzero(inside)
    _, at, counts = np.unique(hashes[first], return_index=True, return_counts=True)
    yield words.texts(first[at], n_words), counts


def _count(texts: DataFrame, n_words: int, least: int, known: np.ndarray | None = None) -> DataFrame:
    """lang, phrase and n of the phrases of ``n_words`` words that occur at
    least ``least`` times. Without ``known``, a null phrase stands for all words of a language."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            numbers = langs.indices.to_numpy(zero_copy_only=False)
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                for chunk in chunks(batch["text"].take(pa.array(np.flatnonzero(numbers == number)))):
                    for phrases, n in _chunk_counts(chunk, n_words, shared.value):
                        same = pa.DictionaryArray.from_arrays(np.zeros(len(n), np.int32), [lang]).cast(pa.string())
                        yield pa.RecordBatch.from_arrays([same, phrases, pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    found = texts.mapInArrow(counts, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return found.where((F.col("n") >= least) | F.col("phrase").isNull()).checkpoint()


def _bit_set(frequent: DataFrame, n_words: int) -> np.ndarray:
    """The bits of all given phrases, each of ``n_words`` words. What reaches
    the driver is never larger than the set."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(1 << (SET_BITS - 6), dtype=np.uint64)
        for batch in batches:
            for chunk in chunks(batch["phrase"]):
                slots = _slots(_Words(chunk).phrases(n_words)[0][::n_words])
                np.bitwise_or.at(own, slots >> np.uint64(6), np.uint64(1) << (slots & np.uint64(63)))
        at = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(own[at].view(np.int64))], ["at", "bits"])

    found = frequent.select("phrase").mapInArrow(bits, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    known = np.zeros(1 << (SET_BITS - 6), dtype=np.uint64)
    known[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return known


def frequent_phrases(docs: DataFrame, *, text: str = "text", language: str = "lang", least: int = LEAST_COUNT) -> DataFrame:
    """lang, phrase and n: all phrases of up to ``LONGEST`` words that occur at
    least ``least`` times in a language, and one row with a null phrase for all
    its words.

    A to Z are lower-cased. Phrases lie within pieces of text, which end at
    sentence marks and line breaks; words are what stands between spaces and
    tabs. Overlapping occurrences all count. A null text counts as empty, and a
    null language as ``und``.
    """
    texts = docs.select(F.coalesce(language, F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    found = [_count(texts, 1, least)]
    for n_words in range(2, LONGEST + 1):
        shorter = found[-1].where(F.col("phrase").isNotNull())
        found.append(_count(texts, n_words, least, _bit_set(shorter, n_words - 1)))
    return reduce(DataFrame.unionByName, found)


def _opening_counts(counts: DataFrame, words: Column, name: str) -> DataFrame:
    """lang, phrase and n with the array ``name``: the counts of the first 1 to
    ``LONGEST - 1`` words of each phrase, where ``words`` gives their order."""
    ranged = counts.withColumn("_words", words).repartitionByRange("lang", "_words")
    # The checkpoint fixes the slices, which are read twice.
    rows = ranged.withColumn("_slice", F.spark_partition_id()).checkpoint()
    lengths = range(1, LONGEST)

    def of_length(k: int, value: str) -> Column:
        return F.when(F.size("_words") == k, F.col(value))

    # All first words of a frequent phrase are frequent themselves, so the last
    # phrase of k words on the way is always the beginning of the current one.
    ends = rows.groupBy("_slice").agg(*[F.max_by(of_length(k, "n"), F.when(F.size("_words") == k, F.struct("lang", "_words"))).alias(f"_{k}") for k in lengths])
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select("_slice", *[F.last(f"_{k}", ignorenulls=True).over(before).alias(f"_{k}") for k in lengths])
    so_far = Window.partitionBy("_slice").orderBy("lang", "_words").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row for each slice, so the broadcast is bounded by their number.
    walked = rows.select("*", *[F.last(of_length(k, "n"), ignorenulls=True).over(so_far).alias(f"_own{k}") for k in lengths])
    walked = walked.join(F.broadcast(handed), "_slice")
    return walked.select("lang", "phrase", "n", F.array(*[F.coalesce(f"_own{k}", f"_{k}") for k in lengths]).alias(name))


#: Score and counts of every cut of a phrase of m words; products may pass 64 bits.
_CUTS = """transform(sequence(1, m - 1), k -> struct(
  (CAST(n AS DECIMAL(24, 0)) * 2000000) div (get(first, k - 1) + get(last, m - k - 1)) AS score,
  k, get(first, k - 1) AS l, get(last, m - k - 1) AS r))"""


def score_phrases(counts: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r and score of the phrases of two and more words in
    ``frequent_phrases`` that no longer one absorbs.

    A cut after the first k words gives l and r, the counts of both parts, and
    the score 2,000,000 * a / (l + r), rounded down, where a is the phrase's own
    count. The lowest-scoring cut counts, the earliest one among ties. A phrase
    is absorbed by a longer one around it that has at least
    ``ABSORBED_PERCENT`` of its occurrences.
    """
    counts = counts.where(F.col("phrase").isNotNull())
    words = F.split("phrase", " ")
    first, last = _opening_counts(counts, words, "first"), _opening_counts(counts, F.reverse(words), "last")
    both = first.hint("merge").join(last.drop("n"), ["lang", "phrase"]).withColumn("m", F.size(words)).where("m > 1").checkpoint()

    # If a phrase is absorbed at all, one that is a single word longer absorbs it.
    def absorbed(side: str, start: int) -> Column:
        enough = F.col("n").cast("decimal(24, 0)") * 100 >= F.get(side, F.col("m") - 2).cast("decimal(24, 0)") * ABSORBED_PERCENT
        return F.when(enough, F.array_join(F.slice(words, F.lit(start), F.col("m") - 1), " "))

    gone = both.where("m > 2").select("lang", F.explode(F.array(absorbed("first", 1), absorbed("last", 2))).alias("phrase"))
    left = both.join(gone.where(F.col("phrase").isNotNull()).distinct(), ["lang", "phrase"], "left_anti")
    scored = left.withColumn("cut", F.array_min(F.expr(_CUTS)))
    return scored.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, *, text: str = "text", language: str = "lang", least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank (from 1), phrase, a, l,
    r, n (all words of the language) and score, see ``score_phrases``.

    Ranked by score, then by count, both descending, and then by the phrase.
    Languages without such a phrase do not appear, and other columns are
    ignored.
    """
    counts = frequent_phrases(docs, text=text, language=language, least=least)
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # A language may hold most phrases, so its parts are cut to their best first.
    scored = score_phrases(counts).withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    for group in (["lang", "_part"], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where(F.col("phrase").isNull()).select("lang", "n")
    return scored.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
