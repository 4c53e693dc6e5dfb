"""Readings of surrounding stations on the same day.

Stations are points on a sphere, and space is cut into cubes whose side is the
search radius, so everything within the radius of a station lies in its own
cube or in one that touches it. That holds at the poles and across the line of
180 degrees alike. A reading is copied to the few cubes around it that hold
stations, never to each neighbour, and one cube and day is compared at a time.
What a task gathers is thus bounded by the stations around one cube.

The number of pairs grows with the square of a network's density. Where only a
figure of each day's neighbours is asked for, the pairs are never listed: the
readings of one cube and some months form a matrix of days and stations, and
each station's figures come from its columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EARTH_KM = 6371.0
_AXES = ("x", "y", "z")
#: Days of a cube that are compared together.
SPAN_DAYS = 128

#: From the km of some stations, and a row for each day with their readings (NaN
#: if missing) and which of these are known, to one figure for each day.
Summary = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _points(places: DataFrame, side: float) -> DataFrame:
    """sid, its point in km from the centre of the sphere, and its cube."""
    lat, lon = F.radians("lat"), F.radians("lon")
    at = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = places.select("sid", *[(at[a] * EARTH_KM).alias(a) for a in _AXES])
    return points.withColumn("cube", F.struct(*[F.floor(F.col(a) / side).alias(a) for a in _AXES]))


def _touching(cube: Column) -> Column:
    """The cube itself and the 26 around it."""
    steps = F.array(*[F.struct(*[F.lit(d).alias(a) for a, d in zip(_AXES, (i, j, k))]) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    return F.transform(steps, lambda step: F.struct(*[(cube[a] + step[a]).alias(a) for a in _AXES]))


def daily_median(km: np.ndarray, values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Exact median of each day, the mean of the middle two for an even number."""
    ordered, n, days = np.sort(values, axis=1), known.sum(axis=1), np.arange(len(values))
    return (ordered[days, (n - 1) // 2] + ordered[days, np.minimum(n // 2, values.shape[1] - 1)]) / 2


def daily_weighted_mean(km: np.ndarray, values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Mean of each day, weighted by the inverse square of the distance.
    Stations less than a kilometre away count as if they were that far."""
    weights = 1 / np.maximum(km * km, 1.0)
    with np.errstate(invalid="ignore"):  # days without readings
        return np.where(known, values, 0.0) @ weights / (known @ weights)


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table[name].chunks) if table[name].num_chunks else pa.array([], table[name].type)


def _points_of(table: pa.Table) -> list[np.ndarray]:
    return [table[a].to_numpy() for a in _AXES]


def _summarised(asked: DataFrame, readings: DataFrame, points: DataFrame, reach: DataFrame, chord: float, summary: Summary) -> DataFrame:
    span = F.floor(F.unix_date("date") / SPAN_DAYS).alias("span")
    day = F.pmod(F.unix_date("date"), F.lit(SPAN_DAYS)).alias("day")
    row = F.struct(*[asked[c] for c in asked.columns]).alias("row")
    questions = asked.join(points, "sid").groupBy("cube", span, "sid", *_AXES).agg(F.collect_list(F.struct(day, row)).alias("asked"))
    series = readings.groupBy("sid", span).agg(F.collect_list(F.struct(day, "value")).alias("_r"))
    series = series.select("sid", "span", F.col("_r.day").alias("days"), F.col("_r.value").alias("values"))
    copies = series.join(reach, "sid")

    def answer(group: pa.Table) -> pa.Table:
        own, around = (group.filter(pc.is_valid(group[c])) for c in ("asked", "days"))
        days, found = _column(around, "days"), _column(around, "values")
        at = pc.list_flatten(days).to_numpy(), np.repeat(np.arange(len(days)), pc.list_value_length(days).to_numpy())
        values, known = np.full((SPAN_DAYS, len(days)), np.nan), np.zeros((SPAN_DAYS, len(days)), dtype=bool)
        values[at], known[at] = pc.list_flatten(found).to_numpy(zero_copy_only=False), True

        lists = _column(own, "asked")
        rows, ends = pc.list_flatten(lists), np.cumsum(pc.list_value_length(lists).to_numpy())
        wanted = pc.struct_field(rows, "day").to_numpy()
        itself = pc.fill_null(pc.index_in(own["sid"], value_set=_column(around, "sid")), -1).to_numpy()
        places, others = np.array(_points_of(own)), _points_of(around)
        neighbours, figures = np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows))
        for k, end in enumerate(ends):
            start = ends[k - 1] if k else 0
            squared = sum((b - a) * (b - a) for a, b in zip(places[:, k], others, strict=True))
            near = np.flatnonzero((squared <= chord * chord) & (np.arange(len(squared)) != itself[k]))
            if len(near):
                km = 2 * EARTH_KM * np.arcsin(np.minimum(np.sqrt(squared[near]) / (2 * EARTH_KM), 1.0))
                cells = np.ix_(wanted[start:end], near)
                neighbours[start:end] = known[cells].sum(axis=1)
                figures[start:end] = summary(km, values[cells], known[cells])
        nearby = pa.StructArray.from_arrays([pa.array(neighbours), pa.array(figures, mask=neighbours == 0)], names=["neighbours", "figure"])
        kept = pc.struct_field(rows, "row")
        return pa.table([*kept.flatten(), nearby], names=[*asked_columns, "nearby"])

    asked_columns = asked.columns
    nearby = T.StructType().add("neighbours", T.LongType()).add("figure", T.DoubleType())
    schema = T.StructType([*asked.schema.fields, T.StructField("nearby", nearby)])
    return questions.unionByName(copies, allowMissingColumns=True).groupBy("cube", "span").applyInArrow(answer, schema)


def with_nearby(asked: DataFrame, readings: DataFrame, places: DataFrame, radius_km: float, summary: Summary | None = None) -> DataFrame:
    """Add ``nearby`` to each row of ``asked``: km and value of all readings of
    the same date from other stations within the radius.

    ``asked`` has sid and date, ``readings`` has sid, date and value with one
    row per station and day, and ``places`` has one row per sid with lat and
    lon. Distances run along the sphere. Rows of stations that are not in
    ``places`` are left out; a station without a location has nothing nearby.

    With ``summary``, ``nearby`` has the number of these readings (``neighbours``)
    and their ``figure``, null if there are none. Dates must then be of type date
    and values numbers.
    """
    # The straight line through the sphere between two points at the radius.
    chord = 2 * EARTH_KM * math.sin(min(radius_km / (2 * EARTH_KM), math.pi / 2))
    points = _points(places, chord * (1 + 1e-9))
    held = points.select("cube").distinct()
    reach = points.select("sid", *_AXES, F.explode(_touching(F.col("cube"))).alias("cube")).join(held, "cube", "left_semi")

    if summary:
        return _summarised(asked, readings, points, reach, chord, summary)

    questions = asked.join(points, "sid").select(
        "cube", "date", F.struct("sid", *_AXES, F.struct(*[asked[c] for c in asked.columns]).alias("row")).alias("question")
    )
    copies = readings.join(reach, "sid").select("cube", "date", F.struct("sid", *_AXES, "value").alias("reading"))
    days = questions.unionByName(copies, allowMissingColumns=True).groupBy("cube", "date").agg(
        F.collect_list("question").alias("questions"), F.collect_list("reading").alias("readings")
    )

    def squared(a: Column, b: Column) -> Column:
        return sum(((a[c] - b[c]) * (a[c] - b[c]) for c in _AXES), F.lit(0.0))

    def answer(question: Column) -> Column:
        near = F.filter("readings", lambda r: (r.sid != question.sid) & (squared(r, question) <= chord * chord))
        km = F.transform(near, lambda r: F.struct(
            (2 * EARTH_KM * F.asin(F.least(F.sqrt(squared(r, question)) / (2 * EARTH_KM), F.lit(1.0)))).alias("km"), r.value.alias("value")
        ))
        return F.struct(question.row.alias("row"), km.alias("nearby"))

    answered = days.select(F.explode(F.transform("questions", answer)).alias("a"))
    return answered.select("a.row.*", "a.nearby")
