"""Best-fit packing of token sequences by a grouping genetic algorithm.

Documents longer than a sequence are cut into full pieces and a rest; all
others stay whole. Pieces are dealt to blocks of about ``BLOCK_PIECES``. For
each block, several islands evolve packings in tasks of their own: a crossover
puts well-filled sequences of one packing into another, breaks up the
sequences that held the same pieces, and places what is left over by best fit.
Between epochs each island also gets the best packing of its neighbour.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.text_arrays import chunks
from almanac.llm.token_counts import SLICE_BYTES, text_ids

CAPACITY = 2048
END_ID = 0

BLOCK_PIECES = 4096
ISLANDS = 3
EPOCHS = 2
POPULATION = 4
CHILDREN = 12

_PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"

#: A packing: the pieces of each sequence.
Bins = list[list[int]]


def _cut(texts: pa.Array, tokenizer_path: str, capacity: int) -> pa.Array:
    ids, counts = text_ids(texts, tokenizer_path)
    lengths = counts + 1  # with the end id
    ends = np.cumsum(lengths)
    stream = np.full(ends[-1] if len(ends) else 0, END_ID, dtype="<u4")
    real = np.ones(len(stream), dtype=bool)
    real[ends - 1] = False
    stream[real] = ids
    pieces = -(-lengths // capacity)
    of = np.repeat(np.arange(len(texts)), pieces)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = number * capacity
    length = np.minimum(capacity, lengths[of] - start)
    bounds = np.concatenate([[0], np.cumsum(length)]) * 4
    data = pa.Array.from_buffers(
        pa.binary(), len(of), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(stream)]
    )
    rows = pa.StructArray.from_arrays(
        [pa.array(number, pa.int32()), pa.array(start), pa.array(length), data], names=["piece", "start", "length", "ids"]
    )
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(pieces)]), pa.int32()), rows)


def cut_documents(
    docs: DataFrame, tokenizer_path: str, *, text: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """One row per piece of each document, in place of its text.

    A document is the ids of its whole text and then the end id 0; a null text
    counts as empty. Columns added: ``piece`` (from 0), ``start`` (ids of the
    document before the piece), ``length`` and ``ids`` (little-endian unsigned
    32-bit numbers). Other columns stay, save those that have these names.
    """

    @F.arrow_udf(_PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        parts = [_cut(part, tokenizer_path, capacity) for part in chunks(texts, SLICE_BYTES)]
        return pa.concat_arrays(parts) if parts else _cut(texts, tokenizer_path, capacity)

    others = [c for c in docs.columns if c not in (text, "piece", "start", "length", "ids")]
    return docs.select(*others, F.explode(pieces(F.col(text))).alias("_piece")).select(*others, "_piece.*")


class _Sequences:
    """Sequences that are being filled, found by their free space."""

    def __init__(self, bins: Bins, sizes: list[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.by_free: dict[int, Bins] = defaultdict(list)
        self.open = 0  # bit f is set if some sequence has f ids free
        for own in bins:
            self._put(own, capacity - sum(sizes[k] for k in own))

    def _put(self, own: list[int], free: int) -> None:
        self.by_free[free].append(own)
        self.open |= 1 << free

    def best_fit(self, pieces: list[int]) -> None:
        """Put each piece, longest first, where it leaves the least space."""
        for k in sorted(pieces, key=self.sizes.__getitem__, reverse=True):
            size = self.sizes[k]
            fitting = self.open >> size
            if not fitting:
                self._put([k], self.capacity - size)
                continue
            free = size + (fitting & -fitting).bit_length() - 1
            own = self.by_free[free].pop()
            if not self.by_free[free]:
                self.open &= ~(1 << free)
            self._put([*own, k], free - size)

    def bins(self) -> Bins:
        return [own for free in sorted(self.by_free) for own in self.by_free[free]]


def _fitness(bins: Bins, sizes: list[int], capacity: int) -> tuple[int, float]:
    """Few sequences first, then unevenly filled ones, which are easier to empty."""
    return -len(bins), sum((sum(sizes[k] for k in own) / capacity) ** 2 for own in bins)


def _cross(mother: Bins, father: Bins, sizes: list[int], capacity: int, random: np.random.Generator) -> Bins:
    """``mother`` with some of the fuller sequences of ``father``. Both list
    their sequences fullest first."""
    fuller = father[: max(1, len(father) // 2)]
    count = int(random.integers(1, max(2, len(fuller) // 4)))
    start = int(random.integers(0, len(fuller)))
    injected = fuller[start : start + count]
    taken = {k for own in injected for k in own}
    kept, displaced = [], []
    # The emptiest sequence is broken up too, so that its pieces can fill gaps.
    for at, own in enumerate(mother):
        if at == len(mother) - 1 or not taken.isdisjoint(own):
            displaced += [k for k in own if k not in taken]
        else:
            kept.append(own)
    child = _Sequences(injected + kept, sizes, capacity)
    child.best_fit(displaced)
    return child.bins()


def evolve(sizes: list[int], visitors: list[Bins], capacity: int, seed: int) -> Bins:
    """The best packing that one island finds, starting from best fit
    decreasing, best fit of slightly disturbed sizes, and the visitors."""
    random = np.random.default_rng(seed)
    everything = list(range(len(sizes)))
    population = list(visitors)
    while len(population) < POPULATION:
        first = _Sequences([], sizes, capacity)
        if population:  # a random tenth of the pieces goes last
            late = random.random(len(sizes)) < 0.1
            first.best_fit([k for k in everything if not late[k]])
            first.best_fit([k for k in everything if late[k]])
        else:
            first.best_fit(everything)
        population.append(first.bins())
    ranked = sorted(((_fitness(b, sizes, capacity), b) for b in population), key=lambda x: x[0], reverse=True)
    needed = -(-sum(sizes) // capacity)
    for _ in range(CHILDREN):
        if len(ranked[0][1]) <= needed:
            break  # no packing has fewer sequences
        mother, father = random.choice(len(ranked), size=2, replace=False)
        child = _cross(ranked[mother][1], ranked[father][1], sizes, capacity, random)
        ranked = sorted([*ranked, (_fitness(child, sizes, capacity), child)], key=lambda x: x[0], reverse=True)
        ranked = ranked[:POPULATION]
    return ranked[0][1]


def _bins_of(numbers: np.ndarray) -> Bins:
    """The packing that gives each piece the number of its sequence."""
    found: Bins = [[] for _ in range(int(numbers.max()) + 1 if len(numbers) else 0)]
    for k, number in enumerate(numbers.tolist()):
        found[number].append(k)
    return [own for own in found if own]


def _numbers_of(bins: Bins, n: int) -> list[int]:
    numbers = [0] * n
    for number, own in enumerate(bins):
        for k in own:
            numbers[k] = number
    return numbers


def _epoch(blocks: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """Let every island of every block evolve; ``best`` gets their packings."""

    @F.arrow_udf("array<int>")
    def island_best(sizes: pa.Array, best: pa.Array, block: pa.Array, island: pa.Array) -> pa.Array:
        out = []
        for own, packings, b, i in zip(sizes, best, block.to_pylist(), island.to_pylist(), strict=True):
            # Its own best packing of the last epoch, and its neighbour's.
            known = [np.array(p) for p in packings.as_py()]
            visitors = [_bins_of(known[k % ISLANDS]) for k in (i, i + 1)] if known else []
            lengths = own.values.to_pylist() if own.is_valid else []
            fullest_first = [sorted(v, key=lambda bin_: -sum(lengths[k] for k in bin_)) for v in visitors]
            bins = evolve(lengths, fullest_first, capacity, seed=(b * EPOCHS + epoch) * ISLANDS + i)
            out.append(_numbers_of(bins, len(lengths)))
        return pa.array(out, pa.list_(pa.int32()))

    partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    islands = blocks.select("*", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    evolved = islands.repartition(partitions, "block", "island").withColumn(
        "found", island_best("sizes", "best", "block", "island")
    )
    # Groups of ISLANDS rows.
    return evolved.groupBy("block").agg(
        F.first("sizes").alias("sizes"), F.array_sort(F.collect_list(F.struct("island", "found"))).found.alias("best")
    )


def pack(pieces: DataFrame, *, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: which sequence each piece goes to
    and where it starts there.

    ``length`` must be from 1 to ``capacity``. Every row stays, repeated ones
    too; the pieces of a sequence follow each other without gaps from 0. An
    empty table stays empty. Columns that have the new names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "_block", "_at")
    # The checkpoint fixes the row order, and so what the numbers below mean.
    rows = pieces.checkpoint()
    blocks = max(1, math.ceil(rows.count() / BLOCK_PIECES))
    numbered = rows.withColumn("_at", F.monotonically_increasing_id())
    numbered = numbered.withColumn("_block", F.pmod(F.xxhash64("_at"), F.lit(blocks)))
    # A block holds about BLOCK_PIECES pairs of numbers, whatever the input.
    state = numbered.groupBy(F.col("_block").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_at").alias("at"), F.col(length).cast("int").alias("size")))).alias("own")
    )
    members = state.checkpoint()
    state = members.select("block", F.col("own.size").alias("sizes"), F.array().cast("array<array<int>>").alias("best"))
    for epoch in range(EPOCHS):
        state = _epoch(state, capacity, epoch)
    sequences = F.transform("best", lambda packing: F.struct(F.array_max(packing).alias("n"), packing.alias("of")))
    best = state.select("block", F.array_min(sequences).of.alias("of"))
    placed = members.join(best, "block").select("block", F.explode(F.arrays_zip("own.at", "own.size", "of")).alias("p"))
    placed = placed.select(
        F.col("p.at").alias("_at"), F.col("p.size").alias("_size"),
        (F.shiftleft("block", 32) + F.col("p.of")).alias("sequence_id"),
    )
    before = "sum(_size) over (partition by sequence_id order by _size desc, _at rows between unbounded preceding and 1 preceding)"
    placed = placed.withColumn("offset", F.coalesce(F.expr(before), F.lit(0)).cast("long")).drop("_size")
    return numbered.drop("_block").join(placed, "_at").drop("_at")
