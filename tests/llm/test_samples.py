from pyspark.sql import functions as F

from almanac.llm.samples import lowest_hashes


def test_sample_holds_exactly_the_lowest_hashes(spark):
    rows = spark.range(20_000, numPartitions=8)
    expected = [r["id"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(500).collect()]
    assert [r["id"] for r in lowest_hashes(rows, "id", 500).collect()] == expected


def test_small_and_empty_tables_are_taken_whole(spark):
    rows = spark.sql("SELECT * FROM VALUES (1L), (1L), (NULL) AS t(id)")
    assert lowest_hashes(rows, "id", 10).count() == 3
    assert lowest_hashes(rows.where("false"), "id", 10).count() == 0
