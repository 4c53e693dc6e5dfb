"""Exactly-once outputs for Structured Streaming jobs.

Two kinds of output table are used:

- append tables: Spark's file sink. Its metadata log records which files each
  micro-batch committed, so a batch re-run after a failure never shows up
  twice, and readers of the folder see committed files only.
- keyed tables: each micro-batch reduces its own rows with ordinary aggregates
  and writes the result to a folder of its own; no state is kept between
  batches. Every so many batches, the results since the last merge are merged
  into one table; every so many merges, the merged tables are, and so on. So a
  row is written again only a few times however long the stream runs. Reading
  merges the few tables that together cover all batches. A batch that runs
  again after a failure writes a new attempt from the batches before it, and
  only the last attempt of each batch counts, so no input is lost or counted
  twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: A folder holds the batches from ``START`` up to but not including ``BATCH``,
#: or the rows of ``BATCH`` itself if the two are equal.
BATCH, ATTEMPT, START = "_batch", "_attempt", "_start"
#: Batches, or merged tables, that one merge takes.
MERGE_EVERY = 16

Step = Callable[[DataFrame], DataFrame]


def start_append(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Append the stream's rows to a Parquet folder through the file sink."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_partials(
    stream: DataFrame,
    reduce: Step,
    merge: Step,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
    merge_every: int = MERGE_EVERY,
    emit: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    emitted: str | None = None,
) -> StreamingQuery:
    """Write ``reduce`` of the rows of each micro-batch.

    ``merge`` brings the results of several batches down to one row per key,
    with the same columns. ``emit`` gets the result of a batch and that of all
    batches before it; what it returns is added to the folder ``emitted``, to
    be read by ``read_emitted``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{BATCH}={batch_id}/{ATTEMPT}={time.time_ns()}"
        folder = f"{path}/{attempt}"
        if span := merged_span(batch_id, merge_every):
            start = batch_id - span
            earlier = read_partials(batch.sparkSession, path, merge, start, batch_id)
            earlier.write.parquet(f"{folder}/{START}={start}")
        # Written last: a merged table counts only once this stands beside it.
        reduce(batch).write.parquet(f"{folder}/{START}={batch_id}")
        if emit:
            written = batch.sparkSession.read.parquet(f"{folder}/{START}={batch_id}")
            earlier = read_partials(batch.sparkSession, path, merge, 0, batch_id)
            emit(written, earlier).write.parquet(f"{emitted}/{attempt}")

    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(write_batch)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def merged_span(batch_id: int, merge_every: int) -> int:
    """How many batches are merged before this one: the greatest power of
    ``merge_every`` that divides its number, or 0 if none above 1 does."""
    span = 1
    while batch_id and batch_id % (span * merge_every) == 0:
        span *= merge_every
    return span if span > 1 else 0


def covering_parts(folders: set[tuple[int, int, int]], start: int, end: int | None) -> list[tuple[int, int, int]]:
    """The fewest folders (batch, attempt, start) that together hold the
    batches from ``start`` up to but not including ``end``, or to the last."""
    last = dict(sorted((batch, attempt) for batch, attempt, first in folders if first == batch))
    complete = {(batch, attempt, first) for batch, attempt, first in folders if last.get(batch) == attempt}
    at, found = max(last, default=-1) + 1 if end is None else end, []
    while at > start:
        merged = [part for part in complete if part[0] == at and start <= part[2] < at]
        part = min(merged, key=lambda p: p[2]) if merged else (at - 1, last.get(at - 1), at - 1)
        if part in complete:
            found.append(part)
        at = part[2]
    return found


def read_partials(spark: SparkSession, path: str, merge: Step, start: int = 0, end: int | None = None) -> DataFrame:
    """The current table of ``start_partials``: one row per key. ``start`` and
    ``end`` limit it to some of the batches."""
    written = spark.read.parquet(path)
    # One row per folder, as Spark has just listed them.
    folders = {tuple(row) for row in written.select(BATCH, ATTEMPT, START).distinct().collect()}
    parts = covering_parts(folders, start, end)
    own = [attempt for batch, attempt, first in parts if first == batch]
    merged = [attempt for batch, attempt, first in parts if first < batch]
    counts = F.when(F.col(START) == F.col(BATCH), F.col(ATTEMPT).isin(own)).otherwise(F.col(ATTEMPT).isin(merged))
    return merge(written.where(counts).drop(BATCH, ATTEMPT, START))


def read_emitted(spark: SparkSession, path: str) -> DataFrame:
    """All rows that the batches of ``start_partials`` have emitted."""
    written = spark.read.parquet(path)
    last = dict(sorted(tuple(row) for row in written.select(BATCH, ATTEMPT).distinct().collect()))
    return written.where(F.col(ATTEMPT).isin(list(last.values()))).drop(BATCH, ATTEMPT)


def read_appended(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Committed rows of a folder written by ``start_append``."""
    return spark.read.parquet(path).select(*columns)
