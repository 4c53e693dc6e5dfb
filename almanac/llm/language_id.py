"""The language of whole texts, by how well a sample of each compresses them.

Each language has a raw-content dictionary for zstandard: pieces of its texts,
end to end. A text is compressed once with every dictionary, and the one that
makes it smallest names its language. If the next best one does nearly as well,
the answer is marked as not certain.

Case and everything but letters are levelled out first. Long texts are
compressed in parts, so that they cannot serve as their own dictionary. Each
part follows the same run of spaces; without it, zstandard stores short parts
as they are, whatever the dictionary.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LEVEL = 6
PART_BYTES = 4096
LEAD = b" " * 256
#: A language is certain if the next best one needs this share more bytes.
LEAST_MARGIN = 0.02

#: About how many documents a dictionary is taken from, and the most pieces of each.
SAMPLE_DOCS, DOC_PIECES = 2_000, 50
PIECE_CHARS, DICTIONARY_PIECES = 200, 160

_OTHER = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class Languages:
    """Dictionaries by language, the most frequent language first."""

    dictionaries: dict[str, bytes]


def plain(text: str) -> str:
    """Lower-case letters, and one space for anything between them."""
    return _OTHER.sub(" ", text.lower())


def _pieces(text: str | None) -> list[str]:
    """Up to ``DOC_PIECES`` pieces, spread over the whole text."""
    own = plain(text or "")
    starts = range(0, len(own), PIECE_CHARS)
    return [own[s : s + PIECE_CHARS] for s in starts[:: max(1, -(-len(starts) // DOC_PIECES))]]


def fit_languages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", language: str = "lang") -> Languages:
    """A dictionary for each language among the documents that name one.

    It is made of distinct pieces from about ``SAMPLE_DOCS`` documents, both
    chosen by hash, so copies of a text count once. Rows without a key, text or
    language are ignored.
    """
    marked = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull() & F.col(language).isNotNull())
    marked = marked.select(F.xxhash64(key).alias("_hash"), F.col(text).alias("_text"), F.col(language).alias("_lang"))
    counts = {r["_lang"]: r["count"] for r in marked.groupBy("_lang").count().collect()}
    if not counts:
        return Languages({})
    # One row for each language, as the dictionaries themselves are one each.
    last = [(lang, int(min(1, SAMPLE_DOCS / n) * ((1 << 64) - 1)) - (1 << 63)) for lang, n in counts.items()]
    bounds = F.broadcast(docs.sparkSession.createDataFrame(last, "_lang string, _last long"))

    @F.arrow_udf("array<string>")
    def pieces(texts: pa.Array) -> pa.Array:
        return pa.array([_pieces(t.as_py()) for t in texts], pa.list_(pa.string()))

    chosen = marked.join(bounds, "_lang").where("_hash <= _last").select("_lang", F.explode(pieces("_text")).alias("piece"))
    place = F.row_number().over(Window.partitionBy("_lang").orderBy(F.xxhash64("piece"), "piece"))
    kept = chosen.distinct().withColumn("place", place).where(F.col("place") <= DICTIONARY_PIECES)
    found = {r["_lang"]: r["text"] for r in kept.groupBy("_lang").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("place", "piece"))).piece, " ").alias("text")
    ).collect()}
    ranked = sorted(found, key=lambda lang: (-counts[lang], lang))
    return Languages({lang: found[lang].encode() for lang in ranked})


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=shared, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _judge(text: str | None, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    own = plain(text or "")
    if not compressors or not any(map(str.isalpha, own)):
        return UNKNOWN, 0.0
    data = own.encode()
    parts = [LEAD + data[at : at + PART_BYTES] for at in range(0, len(data), PART_BYTES)]
    sizes = {lang: sum(len(c.compress(part)) for part in parts) for lang, c in compressors.items()}
    # Ties go to the more frequent language, which comes first.
    best, *others = sorted(sizes, key=sizes.__getitem__)
    return best, 1 - sizes[best] / sizes[others[0]] if others else 1.0


def _language_column(docs: DataFrame, model: Languages, text: str) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language: string, score: double>")
    def judged(texts: pa.Array) -> pa.Array:
        compressors = {lang: _compressor(d) for lang, d in shared.value.dictionaries.items()}
        found = [_judge(t.as_py(), compressors) for t in texts]
        columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, names=["language", "score"])

    return judged(F.col(text))


def identify_language(docs: DataFrame, model: Languages, *, text: str = "text", least_margin: float = LEAST_MARGIN) -> DataFrame:
    """Add ``language``, ``score`` and ``certain`` to whole texts.

    ``score`` is the share of bytes that the best language saves against the
    next best one, from 0 to 1, and 1 if only one language is known. ``certain``
    is false where that is under ``least_margin``. Every row stays. A text that
    is null or without letters, or any text if no language is known, has the
    language ``und`` and the score 0. Columns that have the new names are
    replaced.
    """
    others = [c for c in docs.columns if c not in ("language", "score", "certain")]
    judged = docs.withColumn("_judged", _language_column(docs, model, text)).select(*others, "_judged.*")
    return judged.withColumn("certain", F.col("score") >= least_margin)
