"""Runs of reporting days, joined in any order, against the days themselves."""

import datetime
import random

from almanac.streaming.jobs import merged_runs

START = datetime.date(2020, 1, 1)


def test_runs_joined_in_parts_equal_the_pauses_between_days(spark):
    rng = random.Random(8)
    days = {sid: sorted(rng.sample(range(900), 110)) for sid in ("A", "B")}
    schema = "sid string, first_day date, last_day date"
    rows = [(sid, START + datetime.timedelta(d), START + datetime.timedelta(d)) for sid, own in days.items() for d in own]
    rng.shuffle(rows)
    parts = [merged_runs(spark.createDataFrame(rows[k::3] + rows[:5], schema)) for k in range(3)]
    found = merged_runs(merged_runs(parts[2].union(parts[0])).union(parts[1]))
    expected = set()
    for sid, own in days.items():
        ends = [a for a, b in zip(own, own[1:]) if b - a > 14] + [own[-1]]
        starts = [own[0]] + [b for a, b in zip(own, own[1:]) if b - a > 14]
        expected |= {(sid, START + datetime.timedelta(a), START + datetime.timedelta(b)) for a, b in zip(starts, ends, strict=True)}
    rows = found.collect()
    assert len(rows) == len(expected) > 4 and {tuple(r) for r in rows} == expected
