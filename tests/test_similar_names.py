"""Names with typing errors: the segment join against all pairs."""

import random

from support import spark_rows

from almanac.operators.similar_names import join_similar_names
from almanac.plans.county_names import county_name_repairs


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_pairs_within_the_distance_are_found(spark):
    rng = random.Random(6)
    names = sorted({"".join(rng.choices("abñ ", k=rng.choice([0, 1, 2, 3, 5, 8]))) for _ in range(260)})
    mine, others = names[::2], names[1::2]
    left = spark.createDataFrame([(n, "s") for n in mine] + [(None, "s"), ("ab", None)], "a string, state string")
    right = spark.createDataFrame([(n, "s") for n in others] + [("ab", "t"), (None, "s")], "b string, state string")
    for errors in (0, 1, 2):
        found = join_similar_names(left, right, ("a", "b"), ["state"], errors).select("a", "b", "distance")
        expected = {(a, b, _distance(a, b)) for a in mine for b in others if _distance(a, b) <= errors}
        rows = spark_rows(found)
        assert len(rows) == len(expected) and set(rows) == expected


def test_nearest_names_and_ties(spark):
    areas = spark.createDataFrame(
        [("CN1", "Saint Clair County, Ohio"), ("CN2", "Dade County, Ohio"), ("CN3", "Wade County, Ohio"), ("CN4", "Lake County, Iowa"),
         ("CN5", "Lake County, Upper County, Iowa"), ("ST1", "Ohio")],
        "area_code string, area_text string",
    )
    # Made-up spellings.
    given = [("Saint Clare", "Ohio"), ("Jade", "Ohio"), (" lake", "Iowa"), ("Lake", "Ohio"), ("Dade", "Ohio"), (None, "Ohio"), ("Zzzzzzz", "Iowa"), ("Jade", "Ohio")]
    zips = spark.createDataFrame([(str(i), *pair) for i, pair in enumerate(given)], "zip string, county string, state string")
    assert sorted(spark_rows(county_name_repairs(zips, areas)), key=str) == sorted([
        ("Saint Clare", "Ohio", "Saint Clair", "Ohio", 2, 1),
        ("Jade", "Ohio", "Dade", "Ohio", 1, 2), ("Jade", "Ohio", "Wade", "Ohio", 1, 2),
        (" lake", "Iowa", "Lake", "Iowa", 0, 1),
        ("Lake", "Ohio", "Dade", "Ohio", 2, 1), ("Lake", "Ohio", "Wade", "Ohio", 2, 1),
        ("Zzzzzzz", "Iowa", None, None, None, 1),
    ], key=str)
