"""Benchmark passages in documents, by SimHash of item-sized windows.

A window of a document is compared with a benchmark item of as many words.
Both are bags of five-word shingles; a document holds an item if some window
is similar enough to it, measured exactly over the shingles and their counts.

1. Such a window has most of the item's shingles, in any order. Joining on
   shingles gives the places in a document that an item knows. A window that is
   similar enough can be moved to start at such a place, or to end at one if it
   reaches beyond the start of the text, without losing any. Only windows with
   enough known places are kept; all other text is left out from here on.
2. Windows and items get 64-bit SimHash fingerprints, cut into 24 blocks. If two
   fingerprints differ in at most 23 bits, some block is the same in both, so a
   join on items and blocks is sure to find them. Of windows just similar
   enough, about one in 200,000 differs in more bits.
3. What meets within 23 bits is checked by the exact similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIMILARITY = 0.8

RADIUS = 23
BLOCKS = RADIUS + 1


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words, lower-cased, in order; an empty array
    for a text of fewer words, and for a null."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda word: word != "")

    def runs(one: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(one) - SHINGLE_WORDS + 1)
        found = F.transform(starts, lambda start: F.xxhash64(F.slice(one, start, SHINGLE_WORDS)))
        return F.when(F.size(one) >= SHINGLE_WORDS, found).otherwise(F.array().cast("array<bigint>"))

    # A one-element array binds the words to a name, so they are split once.
    return F.element_at(F.transform(F.array(words), runs), 1)


def _simhash(hashes: Column) -> Column:
    """Each bit is 1 if it is set in over half of the hashes."""

    def with_bit(found: Column, bit: Column) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.getbit(h, bit) == 1))
        own = F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0))
        return found.bitwiseOR(own.cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)


def _blocks(fingerprint: str) -> Column:
    """One row for each block, with its number above its bits."""
    starts = [64 * block // BLOCKS for block in range(BLOCKS + 1)]
    keys = []
    for block, (start, end) in enumerate(zip(starts, starts[1:])):
        bits = F.shiftright(fingerprint, start).bitwiseAND(F.lit((1 << (end - start)) - 1))
        keys.append(bits + F.lit(block << 3))
    return F.explode(F.array(*keys))


def _similarity(a: Column, b: Column) -> Column:
    """Shingles in common over all shingles, each as often as it occurs."""

    def count(of: Column, x: Column) -> Column:
        return F.size(F.filter(of, lambda y: y == x))

    both = F.array_intersect(a, b)
    common = F.aggregate(both, F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)))
    return common / (F.size(a) + F.size(b) - common)


def _likely_windows(known: DataFrame, similarity: float) -> DataFrame:
    """_key, _item and _start of the windows in which an item knows enough
    places. ``known`` has each such _place, the _size of the text and the
    item's _n, both in shingles. A window may start before the text."""
    of_pair = Window.partitionBy("_key", "_item")
    ranked = known.withColumn("_rank", F.row_number().over(of_pair.orderBy("_place")))
    # Places up to the end of the window that starts at each place, less those before it.
    place, end = F.col("_place").alias("_at"), (F.col("_place") + F.col("_n") - 1).alias("_at")
    marks = ranked.select("*", place, F.lit(0).alias("_is_end")).union(ranked.select("*", end, F.lit(1).alias("_is_end")))
    so_far = of_pair.orderBy("_at", "_is_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = marks.withColumn("_hits", F.sum(1 - F.col("_is_end")).over(so_far) - F.col("_rank") + 1)
    inside = counted.where("_is_end = 1").select("_key", "_item", "_n", "_size", F.col("_place").alias("_start"), "_hits")
    before = ranked.where("_place + 1 < _n").select(
        "_key", "_item", "_n", "_size", (F.col("_place") + 1 - F.col("_n")).alias("_start"), F.col("_rank").alias("_hits")
    )
    length = F.least(F.col("_start") + F.col("_n"), F.col("_size")) - F.greatest("_start", F.lit(0))
    enough = F.col("_hits") >= similarity * (F.col("_n") + length - F.col("_hits"))
    return inside.union(before).where(enough).select("_key", "_item", "_n", "_start").distinct()


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", similarity: float = SIMILARITY,
) -> DataFrame:
    """Which documents hold which benchmark items: ``key``, ``item``, the
    highest ``similarity`` of a window and its first word ``start`` (from 0).

    Each pair comes once, and documents without a match do not appear. Items
    of fewer than five words, null texts and null keys match nothing. Items or
    documents with equal texts each get their own rows. Other columns are
    ignored.
    """
    items = benchmark.where(F.col(item).isNotNull()).select(F.col(item).alias("_item"), _shingles(F.col(item_text)).alias("_own"))
    items = items.where(F.size("_own") > 0).withColumns({"_n": F.size("_own"), "_item_print": _simhash(F.col("_own"))})
    items = items.checkpoint()

    keyed = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    places = keyed.select("_key", _shingles(F.col("_text")).alias("_all")).select(
        "_key", F.size("_all").alias("_size"), F.posexplode("_all").alias("_place", "_shingle")
    )
    listed = items.select("_item", "_n", F.explode(F.array_distinct("_own")).alias("_shingle"))
    known = places.join(listed, "_shingle").drop("_shingle").distinct()
    windows = _likely_windows(known, similarity).checkpoint()

    # Only the texts with such windows are cut into shingles again.
    held = keyed.join(windows.select("_key").distinct(), "_key", "left_semi").select("_key", _shingles(F.col("_text")).alias("_all"))
    first = F.greatest("_start", F.lit(0))
    own = F.slice("_all", first + 1, F.col("_n") - (first - F.col("_start")))
    held = held.join(windows, "_key").select("_key", "_item", first.alias("_start"), own.alias("_window")).distinct()
    held = held.withColumn("_print", _simhash(F.col("_window"))).checkpoint()

    near = held.select("_key", "_item", "_start", "_print", F.size("_window").alias("_length"), _blocks("_print").alias("_block"))
    close = F.bit_count(F.col("_print").bitwiseXOR(F.col("_item_print"))) <= RADIUS
    met = near.join(items.select("_item", "_item_print", _blocks("_item_print").alias("_block")), ["_item", "_block"])
    met = met.where(close).select("_key", "_item", "_start", "_length").distinct()
    checked = (
        met.join(held.withColumn("_length", F.size("_window")), ["_key", "_item", "_start", "_length"])
        .join(items.select("_item", "_own"), "_item")
        .select("_key", "_item", "_start", _similarity(F.col("_window"), F.col("_own")).alias("similarity"))
        .where(F.col("similarity") >= similarity)
    )
    best = F.max_by(F.struct("similarity", F.col("_start").alias("start")), F.struct("similarity", -F.col("_start")))
    found = checked.groupBy(F.col("_key").alias(key), F.col("_item").alias(item)).agg(best.alias("_best"))
    return found.select(key, item, "_best.similarity", "_best.start")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the documents that hold no benchmark item; columns stay as they
    are, and so do rows without a key."""
    found = benchmark_matches(docs, benchmark, key=key, text=text).select(key).distinct()
    return docs.join(found, key, "left_anti").select(*docs.columns)
