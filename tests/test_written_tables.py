"""Tables that jobs write: few files, refused rows apart, batches merged."""

import shutil
from functools import partial

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, data_dir, spark_rows

from almanac.session import TABLE_PREFIX, fresh_path, save_table, save_with_rejects
from almanac.sources.stations import parse_station_lines
from almanac.sources.tables import LINE_SCHEMA, read_table
from almanac.streaming import jobs
from almanac.streaming.sinks import BATCH, START, read_partials, start_partials


def test_many_tasks_write_few_files_per_year(spark):
    rows = spark.range(20_000, numPartitions=40).withColumn("year", 2000 + F.col("id") % 5)
    saved = save_table(rows, "few_files", partition_by=["year"])
    files = saved.select("year", F.input_file_name().alias("file")).distinct().groupBy("year").count().collect()
    assert saved.count() == 20_000
    assert len(files) == 5 and all(f["count"] <= 2 for f in files)


def test_refused_rows_are_kept_apart_with_their_reason(spark):
    rows = spark.sql("SELECT id, IF(id % 3 = 0, 'odd_one', 'ok') AS status FROM range(9)")
    kept = save_with_rejects(rows, "split", ["id"])
    assert kept.columns == ["id"] and {r["id"] for r in kept.collect()} == {1, 2, 4, 5, 7, 8}
    refused = {tuple(r) for r in spark.table(f"{TABLE_PREFIX}split_quarantine").collect()}
    assert refused == {(0, "odd_one"), (3, "odd_one"), (6, "odd_one")}


def test_batches_are_merged_and_none_counts_twice(spark):
    base = fresh_path(spark, "merged_batches")
    for k in range(5):
        spark.range(k + 1).withColumn("key", F.col("id") % 2).coalesce(1).write.parquet(f"{base}/in/{k}")
    stream = spark.readStream.schema("id long, key long").option("maxFilesPerTrigger", 1).parquet(f"{base}/in/*")

    def reduce(rows):
        return rows.groupBy("key").agg(F.count("*").alias("n"))

    def merge(rows):
        return rows.groupBy("key").agg(F.sum("n").alias("n"))

    start_partials(stream, reduce, merge, f"{base}/out", f"{base}/state", merge_every=2).awaitTermination()
    assert spark.read.parquet(f"{base}/out").where(F.col(START) < F.col(BATCH)).count() > 0
    assert {tuple(r) for r in read_partials(spark, f"{base}/out", merge).collect()} == {(0, 9), (1, 6)}


STREAMS = {
    "observation_stream_upsert": "observations",
    "station_mean_temperature_stream": "observations",
    "on_time_daily_counts_stream": "observations",
    "weather_summary_stream": "weather_lines",
    "series_value_stream_latest": "series_value_lines",
}


@pytest.mark.parametrize("name,table", STREAMS.items(), ids=list(STREAMS))
def test_a_merging_batch_that_runs_again_changes_nothing(spark, monkeypatch, name, table):
    monkeypatch.setattr(jobs, "start_partials", partial(start_partials, merge_every=2))
    root, base = data_dir("odd"), fresh_path(spark, f"again_{name}").removeprefix("file:")
    rows = read_table(spark, root, table)
    for k in range(3):
        rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == k).coalesce(1).write.parquet(f"{base}/in/{k}")
    opened = jobs.observation_stream if table == "observations" else jobs.line_stream

    def result():
        more = [parse_station_lines(read_table(spark, root, "station_lines")).rows] if name == "station_mean_temperature_stream" else []
        return spark_rows(getattr(jobs, f"{name}_result")(spark, f"{base}/out", *more))

    jobs.run_to_completion(getattr(jobs, name)(opened(spark, f"{base}/in/*", files_per_batch=1), f"{base}/out", f"{base}/state"))
    once = result()
    # As after a failure between the last batch's output and its commit.
    shutil.copytree(f"{base}/state", f"{base}/earlier", ignore=lambda folder, names: [n for n in names if folder.endswith("commits") and "2" in n])
    jobs.run_to_completion(getattr(jobs, name)(opened(spark, f"{base}/in/*", files_per_batch=1), f"{base}/out", f"{base}/earlier"))
    assert once
    assert_same_rows(result(), once)


def test_equal_readings_have_no_spread(spark):
    base = fresh_path(spark, "no_spread")
    for k in range(2):  # made-up days of one station
        lines = spark.range(1, 1 + 900 * (k + 1)).selectExpr("'f' AS source", f"id + {k * 5000} AS line_no", "'1,1,1,7,2000,0.1,0.0,50.3,60.7,39.9' AS line")
        lines.select(*[F.col(f.name).cast(f.dataType) for f in LINE_SCHEMA]).coalesce(1).write.parquet(f"{base}/in/{k}")
    lines = jobs.line_stream(spark, f"{base}/in/*", files_per_batch=1)
    jobs.run_to_completion(jobs.weather_summary_stream(lines, f"{base}/out", f"{base}/state"))
    found = jobs.weather_summary_stream_result(spark, f"{base}/out").first()
    assert (found.days, found.max_tmax, found.tmax_sd, found.tmin_sd, found.tave_sd) == (2700, 60.7, 0.0, 0.0, 0.0)
