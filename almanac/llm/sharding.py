"""Shards of nearly equal bytes by a histogram sort.

Documents are ordered by a 64-bit key. The bytes below candidate boundaries
are counted exactly over all partitions; the ranges in which a shard boundary
must fall are then divided again, until every boundary is within tolerance.
Large groups of equal texts get a shard of their own choice first, and the
boundaries share out the room that is left. Only then are the documents
exchanged, once, in pieces of about ``range_bytes``, each to its own task, so a
shard of any size is written by many tasks.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from heapq import heapreplace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_BITS = 62
#: Bits of the key that one round of counting looks at.
ROUND_BITS = 10
RANGE_BYTES = 256 << 20
#: A boundary may be off by this share of a shard.
TOLERANCE = 0.001
#: Counted for each document beside its text.
ROW_BYTES = 16


#: Bits of the key that tell copies of one text apart.
COPY_BITS = 31


@dataclass(frozen=True)
class _Range:
    """Documents with keys from ``low`` on, ``1 << bits`` of them possible."""

    low: int
    bits: int
    size: int
    rows: int


def text_then_id(text: str, key: str) -> Column:
    """Order in which equal texts stand together: 31 bits of the text's hash,
    then 31 of the key's, so even a text with very many copies can be split."""
    high = F.shiftleft(F.xxhash64(F.coalesce(F.col(text), F.lit(""))).bitwiseAND(F.lit((1 << 31) - 1)), 31)
    return high.bitwiseOR(F.xxhash64(F.col(key)).bitwiseAND(F.lit((1 << 31) - 1)))


def _count(keyed: DataFrame, within: list[_Range], bits: int) -> list[_Range]:
    """Sizes of the parts, ``1 << bits`` keys wide, of the given ranges."""
    wider = within[0].bits
    inside = F.shiftright("_key", wider).isin([r.low >> wider for r in within])
    part = F.shiftright("_key", bits).alias("part")
    found = keyed.where(inside).groupBy(part).agg(F.sum("_size").alias("size"), F.count("*").alias("rows")).collect()
    return [_Range(row["part"] << bits, bits, row["size"], row["rows"]) for row in found]


def _divide(
    keyed: DataFrame, ranges: list[_Range], bounds: list[float], range_bytes: int, allowed: float
) -> list[_Range]:
    """Divide ranges of equal width until none that is larger than
    ``range_bytes``, or that a boundary cuts by more than ``allowed`` bytes,
    can be divided further. In key order."""
    done: list[_Range] = []
    while ranges:
        bits, again, below = ranges[0].bits, set(), 0
        for r in sorted(done + ranges, key=lambda r: r.low):
            cut = r.size / 2 - _nearest(bounds, below + r.size / 2)
            below += r.size
            if r.bits == bits and r.bits > 0 and r.rows > 1 and (r.size > range_bytes or cut > allowed):
                again.add(r)
        done += [r for r in ranges if r not in again]
        ranges = _count(keyed, list(again), max(0, bits - ROUND_BITS)) if again else []
    return sorted(done, key=lambda r: r.low)


def _nearest(bounds: list[float], place: float) -> float:
    """Distance to the nearest boundary."""
    after = bisect_right(bounds, place)
    return min((abs(b - place) for b in bounds[max(0, after - 1) : after + 1]), default=float("inf"))


def _whole_groups(keyed: DataFrame, shards: int, share: float, allowed: float) -> tuple[dict[int, int], list[_Range], list[float]]:
    """Give copies of one text a shard that has room for all of them.

    Only groups of more than ``allowed`` bytes are looked at, of which there are
    at most ``shards / TOLERANCE``; a boundary can pass by smaller ones. Returns
    the shard by text hash, the groups, and the room left in each shard. Groups
    that no shard has room for are left out, to be divided.
    """
    text = F.shiftright("_key", COPY_BITS).alias("text")
    sizes = keyed.groupBy(text).agg(F.sum("_size").alias("size"), F.count("*").alias("rows"))
    large = sizes.where((F.col("size") > allowed) & (F.col("size") <= share) & (F.col("rows") > 1)).collect()
    room = [(-share, shard) for shard in range(shards)]  # a heap, the emptiest shard first
    shard_of, groups = {}, []
    for row in sorted(large, key=lambda row: (-row["size"], row["text"])):
        free, shard = room[0]
        if row["size"] <= -free:
            heapreplace(room, (free + row["size"], shard))
            shard_of[row["text"]] = shard
            groups.append(_Range(row["text"] << COPY_BITS, COPY_BITS, row["size"], row["rows"]))
    return shard_of, groups, [-free for free, _ in sorted(room, key=lambda r: r[1])]


def assign_shards(
    docs: DataFrame, shards: int, *, key: str = "doc_id", text: str = "text",
    range_bytes: int = RANGE_BYTES, tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1), ``slot`` (place in the shard, from
    0 without gaps) and ``size`` to whole documents.

    A document's size is the UTF-8 bytes of its text (none for a null) plus
    16. Shards differ by about the tolerance, or by one document where that is
    more. Equal texts share a shard, unless no shard has room for all of them.
    Rows that repeat both key and text always share a shard. An empty table
    stays empty, and columns that have the new names are replaced.
    """
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")
    order = text_then_id(text, key)
    # Counted several times, so the two numbers of each document are kept.
    keyed = docs.select(order.alias("_key"), size.alias("_size")).checkpoint()
    share = (keyed.agg(F.sum("_size")).first()[0] or 0) / shards
    allowed = max(1.0, tolerance * share)
    shard_of, groups, room = _whole_groups(keyed, shards, share, allowed)

    placed = F.broadcast(docs.sparkSession.range(1).select(F.explode(_literal(list(shard_of))).alias("_text")))
    others = keyed.join(placed, F.shiftright("_key", COPY_BITS) == F.col("_text"), "left_anti")
    bounds = list(accumulate(room))
    ranges = _divide(others, _count(others, [_Range(0, KEY_BITS, 0, 0)], KEY_BITS - ROUND_BITS), bounds, range_bytes, allowed)
    middles = [end - r.size / 2 for r, end in zip(ranges, accumulate(r.size for r in ranges), strict=True)]
    pieces = [(min(shards - 1, bisect_right(bounds, middle)), r) for r, middle in zip(ranges, middles, strict=True)]
    pieces += [(shard_of[r.low >> COPY_BITS], r) for r in _divide(keyed, groups, [], range_bytes, float("inf"))]

    # Pieces of a shard share a task up to range_bytes.
    task_of, task_shard, first_slot = {}, [0], [0]
    in_task, in_shard = 0, 0
    for shard, r in sorted(pieces, key=lambda piece: (piece[0], piece[1].low)):
        if shard != task_shard[-1] or in_task + r.size > range_bytes:
            in_shard = in_shard if shard == task_shard[-1] else 0
            task_shard.append(shard)
            first_slot.append(in_shard)
            in_task = 0
        task_of[r] = len(task_shard) - 1
        in_task, in_shard = in_task + r.size, in_shard + r.rows

    # Where keys pass from one task to another. A range goes on behind a group inside it.
    lows = [r.low for r in ranges]
    starts = {0: 0} | {r.low: task_of[r] for r in ranges}
    for group in groups:
        behind = group.low + (1 << COPY_BITS)
        around = bisect_right(lows, behind) - 1
        if around >= 0:
            starts[behind] = task_of[ranges[around]]
    starts |= {r.low: task_of[r] for _, r in pieces[len(ranges) :]}
    places = sorted(starts)

    numbered = docs.drop("shard", "slot", "size").withColumns({"size": size, "_key": order})
    numbered = numbered.withColumn("_task", F.get(_literal([starts[p] for p in places]), _place(F.col("_key"), places)).cast("int"))
    # Each task numbers its own rows: the id counts them from (task << 33).
    tasks = numbered.repartitionById(len(task_shard), "_task").sortWithinPartitions("_key", key)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return tasks.withColumns({
        "shard": F.get(_literal(task_shard), F.col("_task")).cast("int"), "slot": place + F.get(_literal(first_slot), F.col("_task")),
    }).drop("_key", "_task")


def _literal(numbers: list[int]) -> Column:
    return F.from_json(F.lit(str(numbers)), "array<bigint>")


def _place(key: Column, starts: list[int]) -> Column:
    """Number of the last start that is not above the key. The leading bits of
    the key say among which few starts to look."""
    bits = KEY_BITS - ROUND_BITS
    before = [max(0, bisect_right(starts, lead << bits) - 1) for lead in range(1 << ROUND_BITS)]
    counts = [bisect_right(starts, ((lead + 1) << bits) - 1) - before[lead] for lead in range(1 << ROUND_BITS)]
    lead = F.shiftright(key, bits).cast("int")
    base, count = F.get(_literal(before), lead), F.get(_literal(counts), lead)
    near = F.slice(_literal(starts), (base + 1).cast("int"), count.cast("int"))
    return (base + F.size(F.filter(near, lambda start: start <= key)) - 1).cast("int")
