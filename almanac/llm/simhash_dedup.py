"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Two documents are linked when their 64-bit fingerprints differ in at most
three bits, and linked documents form one component. Linked pairs are found by
joins on keys, never by comparing all pairs. A fingerprint is cut into three
segments of 22, 21 and 21 bits:

* Three differing bits leave a segment without any, and then another one with
  at most one; or each segment has exactly one.
* A segment is decoded with the perfect (23, 12) Golay code, in which every
  23-bit word lies within three bits of exactly one codeword. Segments that
  differ in one bit share a codeword when one of them is looked up under the
  codewords of all its neighbours at one bit: one or six of them.

So one side of the join holds each fingerprint under its own keys and the
other looks under all nearby keys; what meets is checked bit by bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.components import connected_components
from almanac.llm.text_arrays import in_chunks, texts_of, word_ranges

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 3

#: Start and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the Golay code.
GOLAY = 0b101011100011


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words modulo the generator polynomial."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GOLAY << (bit - 11))
    return words


def _corrections() -> np.ndarray:
    """For each remainder, the up to three bits that lead to the codeword."""
    bits = np.append(1 << np.arange(23), 0)
    errors = np.unique(bits[:, None, None] | bits[None, :, None] | bits[None, None, :])
    table = np.zeros(1 << 11, dtype=np.int64)
    table[_remainders(errors)] = errors
    return table


_CORRECTIONS = _corrections()


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Number (12 bits) of the only codeword within three bits of each word."""
    return (words ^ _CORRECTIONS[_remainders(words)]) >> 11


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """The codewords of each word and of all its neighbours at one bit, six
    columns in which the word's own may repeat."""
    own = codeword_index(words)
    all_of_them = np.sort(np.stack([own, *(codeword_index(words ^ (1 << bit)) for bit in range(23))], axis=1), axis=1)
    first = np.ones(all_of_them.shape, dtype=bool)
    first[:, 1:] = all_of_them[:, 1:] != all_of_them[:, :-1]
    out = np.repeat(own[:, None], 6, axis=1)
    out[np.nonzero(first)[0], (np.cumsum(first, axis=1) - 1)[first]] = all_of_them[first]
    return out


def _keys(prints: np.ndarray, nearby: bool) -> list[np.ndarray]:
    """Keys of each fingerprint: its own, or all nearby ones, some repeated."""
    parts = [(prints.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
    codes = [nearby_indices(p) if nearby else codeword_index(p)[:, None] for p in parts]
    keys = []
    for same, part in enumerate(parts):
        for other, code in enumerate(codes):
            if other != same:
                keys.append(part[:, None] << 12 | code)
    both = (codes[0][:, :, None] << 12 | codes[1][:, None, :]).reshape(len(prints), -1)
    keys += [both << 11 | (parts[2] & 0x3FF)[:, None], both << 11 | (parts[2] >> 10)[:, None]]
    table = np.concatenate([k << 3 | number for number, k in enumerate(keys)], axis=1)
    return [np.unique(row) for row in table] if nearby else list(table)


def _key_column(column: str, nearby: bool) -> Column:
    @F.arrow_udf("array<bigint>")
    def keys(prints: pa.Array) -> pa.Array:
        found = _keys(prints.to_numpy(), nearby)
        bounds = np.concatenate([[0], np.cumsum([len(k) for k in found])])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))

    return F.explode(keys(F.col(column)))


def text_fingerprints(texts: pa.Array) -> pa.Array:
    """64-bit SimHash of each text over its shingles, repeats included."""
    data, bounds = texts_of(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends, text = word_ranges(data, bounds)
    # The words again, each followed by one space.
    sizes = ends - starts + 1
    after = np.cumsum(sizes)
    joined = np.full(after[-1] if len(after) else 0, 32, dtype=np.uint8)
    letters = np.ones(len(joined), dtype=bool)
    letters[after - 1] = False
    solid = (data != 32) & ((data < 9) | (data > 13))
    joined[letters] = data[solid]
    begin, end = after - sizes, after - 1

    words = np.bincount(text, minlength=len(texts))
    first = np.cumsum(words) - words
    shingles = np.where(words > 0, np.maximum(words - SHINGLE_WORDS + 1, 1), 0)
    of = np.repeat(np.arange(len(texts)), shingles)
    head = np.arange(shingles.sum()) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[of]
    tail = head + np.minimum(SHINGLE_WORDS, words[of]) - 1
    buffer, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(buffer[a:b], SEED) for a, b in zip(begin[head].tolist(), end[tail].tolist(), strict=True)),
        dtype="<u8", count=len(head),
    )
    prints = np.zeros(len(texts), dtype=np.uint64)
    some = np.flatnonzero(shingles)
    if len(some):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, (np.cumsum(shingles) - shingles)[some], axis=0, dtype=np.int64)
        prints[some] = np.packbits(2 * ones > shingles[some, None], axis=1, bitorder="little").view("<u8").ravel()
    return pa.array(prints.view(np.int64))


def fingerprints(docs: DataFrame, *, text: str = "text", name: str = "simhash") -> DataFrame:
    """Add ``name``, the SimHash of each whole text as a signed 64-bit number.

    A-Z are lower-cased and words are runs without ASCII white space. A text
    of one or two words is one shingle. A text without words, or a null, has
    fingerprint zero and is linked like any other.
    """

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return in_chunks(texts, text_fingerprints, pa.int64())

    return docs.withColumn(name, prints(F.col(text)))


def linked_fingerprints(prints: DataFrame, column: str = "simhash") -> DataFrame:
    """Pairs ``a`` > ``b`` of distinct fingerprints at most three bits apart.

    ``prints`` holds each fingerprint once."""
    own = prints.select(F.col(column).alias("b"), _key_column(column, nearby=False).alias("key"))
    near = prints.select(F.col(column).alias("a"), _key_column(column, nearby=True).alias("key"))
    close = (F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    return near.join(own, (near["key"] == own["key"]) & close).select("a", "b")


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, its ``simhash`` and its ``component_id``,
    the smallest key reachable over links, its own included.

    Copies share a fingerprint and are brought down to one before any join.
    Rows whose keys are all null have a null component; an empty table gives
    an empty result.
    """
    prints = fingerprints(docs.select(key, text), text=text).select(key, "simhash").checkpoint()
    # Each fingerprint gives about ninety rows below, so they are spread out.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = prints.groupBy("simhash").agg(F.min(key).alias("_first")).repartition(partitions, "simhash").checkpoint()
    components = connected_components(linked_fingerprints(firsts), "a", "b")
    grouped = firsts.join(components, firsts["simhash"] == components["node"], "left").select(
        "simhash", "_first", F.coalesce("component", "simhash").alias("_group")
    )
    smallest = grouped.groupBy("_group").agg(F.min("_first").alias("component_id"))
    members = grouped.join(smallest, "_group").select("simhash", "component_id")
    return prints.join(members, "simhash").select(key, "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep of each component only the document with the smallest key.

    The columns stay as they are. Rows that share a key stay or go together,
    and rows without a key stay."""
    found = near_duplicates(docs, key=key, text=text)
    extra = found.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(extra, key, "left_anti").select(*docs.columns)
