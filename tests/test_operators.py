"""Operators against brute-force Python versions on small hand-made rows.

The rows include a group holding most of the data, ties, nulls, empty and
overlapping names, and files split across several tasks.
"""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from almanac.operators.extremes import best_row, rows_at_group_max
from almanac.operators.histogram import unit_histogram
from almanac.operators.pairing import pair_arriving_rows, pair_rows
from almanac.operators.substring_join import join_on_contained
from almanac.sources.stations import parse_station_lines
from almanac.streaming.sinks import covering_parts, merged_span


def _skewed_rows(n=3000, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if rng.random() < 0.7 else f"g{rng.randrange(20)}"
        rows.append((group, i, float(rng.randrange(50)) if rng.random() > 0.05 else None))
    return rows


def test_rows_at_group_max_keeps_all_ties(spark):
    rows = [("a", 1, 5.0), ("a", 2, 7.0), ("a", 3, 7.0), ("b", 4, -1.0), ("b", 4, -1.0), ("c", 5, None)]
    df = spark.createDataFrame(rows, "g string, id long, v double")
    got = sorted((r.g, r.id) for r in rows_at_group_max(df, ["g"], "v").collect())
    assert got == [("a", 2), ("a", 3), ("b", 4), ("b", 4)]


def test_best_row_prefers_larger_ranking_and_nulls_lowest(spark):
    rows = [("k", 1, None), ("k", 1, 3.0), ("k", 0, 9.0), ("j", 2, None)]
    df = spark.createDataFrame(rows, "g string, t long, v double")
    got = {r.g: (r.t, r.v, r.n) for r in best_row(df, ["g"], [F.col("t"), F.col("v")], ["t", "v"], count_as="n").collect()}
    assert got == {"k": (1, 3.0, 3), "j": (2, None, 1)}


def test_histogram_edges(spark):
    vals = [-20.5, -20.0, -19.0001, 0.0, 106.999, 107.0, 107.01, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    hist = {r.bucket: r.rows for r in unit_histogram(df, F.col("x"), -20, 107).collect()}
    assert len(hist) == 127
    assert hist[0] == 2 and hist[20] == 1 and hist[126] == 2 and sum(hist.values()) == 5


def test_contained_join_matches_nested_loop(spark):
    # Titles and county names are made up for the test.
    titles = [
        (1, "Unemployment Rate: Pine Lake County, MN (U)"),
        (2, "Unemployment Rate: Pinewood County, MN (U)"),
        (3, "Labor Force: Pine County, WI (U)"),
        (4, None),
        (5, "Ünemployment: Östby County, MN"),
        (5, "Ünemployment: Östby County, MN"),
    ]
    names = [("Pine", "MN"), ("Pine Lake", "MN"), ("Pinewood", "MN"), ("Pine", "WI"), ("Östby", "MN"), (None, "MN"), ("", "WI")]
    left = spark.createDataFrame(titles, "id int, title string")
    right = spark.createDataFrame(names, "county string, state string")
    got = sorted(
        (r.id, r.county, r.state)
        for r in join_on_contained(left, right, "title", "county", F.col("title").contains(F.col("state"))).collect()
    )
    want = sorted(
        (i, c, s)
        for i, t in titles
        for c, s in names
        if t is not None and c is not None and c in t and s in t
    )
    assert got == want


def test_station_lines_keep_padding_and_quarantine_bad_lines(spark):
    # Station lines are made up for the test; some are cut or corrupted on purpose.
    chars = [" "] * 85
    for start, text in ((0, "ST000000001"), (12, " 45.0000"), (21, " -93.0000"), (31, " 250.0"), (38, "MN"),
                        (41, "NORTH FIELD"), (72, "GSN"), (76, "HCN"), (80, "12345")):
        chars[start:start + len(text)] = list(text)
    good = "".join(chars)
    cut = good[:60]
    bad_lat = "ST000000003  ??.????  -93.0000  250.0 MN NAME                          "
    bare = "ST000000004 -77.5000  166.2500   24.0    ICE CAMP                      "
    lines = spark.createDataFrame(
        [("s", 1, good), ("s", 2, cut), ("s", 3, bad_lat), ("s", 4, bare), ("s", 5, "")],
        "source string, line_no bigint, line string",
    )
    parsed = parse_station_lines(lines)
    rows = {r.line_no: r for r in parsed.rows.collect()}
    assert sorted(rows) == [1, 4]
    assert rows[1].name == "NORTH FIELD                   " and len(rows[1].name) == 30
    assert (rows[1].state, rows[1].gsn_flag, rows[1].hcn_flag, rows[1].wmo_id) == ("MN", "GSN", "HCN", "12345")
    assert rows[4].state is None and rows[4].wmo_id is None and rows[4].lat == -77.5
    assert sorted(r.line_no for r in parsed.rejects.collect()) == [2, 3, 5]


def test_pair_rows_splits_hot_keys_without_losing_pairs(spark):
    highs = [("hot", "d", float(i)) for i in range(60)] + [("hot", "d", 5.0)] * 20 + [("cold", "d", 1.0), ("cold", "e", None)]
    lows = [("hot", "d", float(-i)) for i in range(40)] + [("cold", "d", 2.0), ("cold", "e", 3.0), ("lone", "d", 0.0)]
    schema = "sid string, date string, value double"
    got = pair_rows(spark.createDataFrame(highs, schema), spark.createDataFrame(lows, schema), ["sid", "date"], pairs_per_task=50)
    rows = sorted((r.sid, r.date, r.tmax, r.tmin) for r in got.collect())
    want = sorted((h[0], h[1], h[2], lo[2]) for h in highs for lo in lows if h[:2] == lo[:2])
    assert rows == want


def test_merged_parts_cover_each_batch_once():
    # Folders (batch, attempt, start) of 40 batches that merge by threes.
    folders = set()
    for batch in range(40):
        span = merged_span(batch, 3)
        folders |= {(batch, batch, batch)} | ({(batch, batch, batch - span)} if span else set())
    for start, end in [(0, None), (0, 27), (9, 18), (0, 1), (27, 36)]:
        parts = covering_parts(folders, start, end)
        held = [b for batch, _, first in parts for b in (range(first, batch) if first < batch else [batch])]
        assert sorted(held) == list(range(start, 40 if end is None else end))
    assert len(covering_parts(folders, 0, None)) <= 6
    # An attempt whose own rows were never written does not count.
    assert covering_parts({(0, 1, 0), (1, 5, 0)}, 0, None) == [(0, 1, 0)]


def test_salt_is_drawn_where_rows_are_read(spark):
    rows = spark.range(50).selectExpr("'S' AS sid", "CAST(id AS DOUBLE) AS value")
    plan = pair_rows(rows, rows, ["sid"], pairs_per_task=100)._jdf.queryExecution().optimizedPlan().toString()
    drawn = next(line for line in plan.splitlines() if "rand(17)" in line)
    below = plan.splitlines()[plan.splitlines().index(drawn) + 1 :]
    assert "Join" not in drawn and "Range" in below[0]


def test_readings_that_arrive_in_parts_give_each_pair_once(spark):
    # Made-up readings of two days; the value tells each apart.
    columns = "day int, element string, value double"
    rows = [(d, e, float(10 * k + d)) for k in range(6) for d in (1, 2) for e in ("TMAX", "TMIN")]
    found, earlier = [], []
    for part in (rows[:3], rows[3:4], rows[4:15], rows[15:]):
        arrived = spark.createDataFrame(part, columns)
        found += pair_arriving_rows(arrived, spark.createDataFrame(earlier, columns), ["day"]).collect()
        earlier += part
    highs, lows = ([r for r in rows if r[1] == e] for e in ("TMAX", "TMIN"))
    assert sorted(r[:3] for r in found) == sorted((h[0], h[2], v[2]) for h in highs for v in lows if h[0] == v[0])
