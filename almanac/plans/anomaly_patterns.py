"""The main patterns in which temperature departures around the world vary.

The departures of all grid cells form one vector per month. Their principal
components are maps: cells with loadings of one sign tend to be warm together.
The grid bounds a vector to 2592 cells, however many stations there are.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.plans.anomalies import CELL_DEGREES, cell_departures, possible_highs, station_normals_anomaly
from almanac.plans.stations import station_latest_metadata
from almanac.session import folder_table, save_table
from almanac.sources.stations import parse_station_lines
from almanac.sources.tables import RawTables

PATTERNS = 5
#: Patterns that explain no more than this share are rounding errors.
LEAST_SHARE = 1e-9
STRENGTHS_TABLE = "gridded_anomaly_strengths"
PATTERN_SCHEMA = "pattern int, lat double, lon double, loading double, share double"


def weighted_departures(cells: DataFrame) -> DataFrame:
    """Each cell's monthly departure from its own mean, weighted so that equal
    areas count alike: year, month, lat, lon (of the cell's centre), x."""
    own_mean = F.avg("departure").over(Window.partitionBy("_south", "_west"))
    centre = F.col("_south") + CELL_DEGREES / 2
    weighted = (F.col("departure") - own_mean) * F.sqrt(F.cos(F.radians(centre)))
    return cells.select("year", "month", centre.alias("lat"), (F.col("_west") + CELL_DEGREES / 2).alias("lon"), weighted.alias("x"))


def anomaly_patterns(departures: DataFrame, patterns: int = PATTERNS) -> DataFrame:
    """The strongest patterns, as one row per pattern and cell.

    ``loading`` is the cell's part in the pattern, a vector of length one whose
    largest entry is positive; ``share`` is the part of all variation that the
    pattern explains. Months in which a cell has no departure count as normal
    for it. Fewer patterns are found where the data don't vary in more ways.
    """
    spark = departures.sparkSession
    # At most one row for each cell of the globe.
    cells = [tuple(row) for row in departures.select("lat", "lon").distinct().orderBy("lat", "lon").collect()]
    numbered = spark.createDataFrame([(*cell, i) for i, cell in enumerate(cells)], "lat double, lon double, cell int")

    @F.udf(VectorUDT())
    def vector(entries):
        return Vectors.sparse(len(cells), sorted((e["cell"], e["x"]) for e in entries))

    monthly = departures.join(F.broadcast(numbered), ["lat", "lon"]).groupBy("year", "month").agg(
        vector(F.collect_list(F.struct("cell", "x"))).alias("months")
    ).checkpoint()
    if monthly.count() < 2:
        return spark.createDataFrame([], PATTERN_SCHEMA)
    model = PCA(k=min(patterns, len(cells)), inputCol="months").fit(monthly)
    rows = []
    for k, (loadings, share) in enumerate(zip(model.pc.toArray().T, model.explainedVariance.toArray(), strict=True)):
        if share > LEAST_SHARE:
            # Cells run from south to north and west to east, so the first of equal entries counts.
            top = loadings[abs(loadings).round(12).argmax()]
            rows += [(k + 1, *cell, float(v if top > 0 else -v), float(share)) for cell, v in zip(cells, loadings, strict=True)]
    return spark.createDataFrame(rows, PATTERN_SCHEMA)


def pattern_strengths(departures: DataFrame, patterns: DataFrame) -> DataFrame:
    """How strongly each month shows each pattern; negative where the map is
    reversed."""
    maps = F.broadcast(patterns.select("pattern", "lat", "lon", "loading"))
    return departures.join(maps, ["lat", "lon"]).groupBy("year", "month", "pattern").agg(F.sum(F.col("x") * F.col("loading")).alias("strength"))


def gridded_anomaly_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the monthly strengths as a table and returns the patterns."""
    tables = RawTables(spark, data_dir)
    anomalies = station_normals_anomaly(possible_highs(tables.observations))
    stations = station_latest_metadata(parse_station_lines(tables.station_lines).rows)
    departures = weighted_departures(cell_departures(anomalies, stations)).checkpoint()
    patterns = anomaly_patterns(departures)
    save_table(pattern_strengths(departures, patterns), folder_table(STRENGTHS_TABLE, data_dir))
    return patterns
