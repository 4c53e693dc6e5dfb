"""Climate regions: clustering station locations and profiling the clusters.

Stations are grouped by k-means on raw (lat, lon) degrees. A cluster's
profile pools every observation of its stations: location spread, mean and
spread of highs and lows, mean precipitation, and the amplitude of a yearly
sine/cosine cycle fitted to its highs and lows. Per-station profiles and
seasonal fits use the same building blocks.

Every profile of every cluster (or station) comes from one aggregation over
the joined observations: counts, means, deviations and the regression moments
are all ordinary aggregates, so the job count does not grow with k.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.dates import day_of_year_angle
from almanac.operators.clustering import assign_nearest, centres_table, fit_kmeans
from almanac.operators.seasonal import harmonic_coefficients, harmonic_moments
from almanac.session import folder_table, save_table, stored_table
from almanac.sources.observations import PRCP, TMAX, TMIN, VALID_OBSERVATIONS_DUCKDB_SQL, element_rows, with_day
from almanac.sources.stations import parse_station_lines
from almanac.sources.tables import RawTables

CLUSTERS = 2000
KMEANS_SEED = 7
MIN_TMAX, MIN_TMIN, MIN_PRCP = 20, 20, 3
CENTRES_TABLE = "station_cluster_centres"
ASSIGNMENT_TABLE = "station_clusters"
FIT_TABLE = "station_seasonal_fit"
STATION_POINT_COLUMNS = ["source", "line_no", "sid", "lat", "lon"]


def _support_counts() -> list:
    e = F.col("element")
    return [
        F.count_if(e == TMAX).alias("n_tmax"),
        F.count_if(e == TMIN).alias("n_tmin"),
        F.count_if(e == PRCP).alias("n_prcp"),
    ]


def _passes() -> F.Column:
    return (F.col("n_tmax") >= MIN_TMAX) & (F.col("n_tmin") >= MIN_TMIN) & (F.col("n_prcp") >= MIN_PRCP)


def fit_station_centres(spark: SparkSession, stations: DataFrame, k: int = CLUSTERS, seed: int = KMEANS_SEED) -> DataFrame:
    """Fit k-means to station locations; centres: cluster, centre_lat, centre_lon.

    There are fewer than k centres if there are fewer distinct locations.
    """
    model = fit_kmeans(stations, ["lat", "lon"], k=k, seed=seed)
    return centres_table(spark, model, ["centre_lat", "centre_lon"])


def cluster_assign(stations: DataFrame, centres: DataFrame) -> DataFrame:
    """Label each station row with its nearest centre (ties: lowest cluster)."""
    labelled = assign_nearest(
        stations.select(*STATION_POINT_COLUMNS), centres, ("lat", "lon"), ("centre_lat", "centre_lon")
    )
    return labelled.select(*STATION_POINT_COLUMNS, "cluster", "centre_lat", "centre_lon")


def station_clusters(spark: SparkSession, stations: DataFrame, k: int = CLUSTERS, seed: int = KMEANS_SEED):
    """Fit the centres and label every station row. Returns (assignment, centres)."""
    centres = fit_station_centres(spark, stations, k, seed)
    return cluster_assign(stations, centres), centres


def climate_regions(observations: DataFrame, assignment: DataFrame) -> DataFrame:
    """Profile of each cluster with enough support.

    Observations join every assignment row with their sid. lat and lon are
    averaged over all joined rows of every element; highs and lows in raw
    tenths; amplitudes from the seasonal fit of the cluster's rows.
    """
    joined = with_day(observations).join(assignment.select("sid", "cluster", "lat", "lon"), "sid")
    return _profile(joined, "cluster", with_location=True).withColumnRenamed("cluster", "num")


def _profile(rows: DataFrame, group: str, with_location: bool) -> DataFrame:
    e, v = F.col("element"), F.col("value")
    aggs = list(_support_counts())
    if with_location:
        aggs += [
            F.avg("lat").alias("lat"),
            F.avg("lon").alias("lon"),
            F.stddev_samp("lat").alias("latstd"),
            F.stddev_samp("lon").alias("lonstd"),
        ]
    aggs += [
        F.avg(F.when(e == TMAX, v)).alias("tmax"),
        F.avg(F.when(e == TMIN, v)).alias("tmin"),
        F.stddev_samp(F.when(e == TMAX, v)).alias("tmaxstd"),
        F.stddev_samp(F.when(e == TMIN, v)).alias("tminstd"),
        F.avg(F.when(e == PRCP, v)).alias("precip"),
        *harmonic_moments("hi", v, F.col("date"), where=e == TMAX),
        *harmonic_moments("lo", v, F.col("date"), where=e == TMIN),
    ]
    stats = rows.groupBy(group).agg(*aggs).where(_passes())
    location = ["lat", "lon", "latstd", "lonstd"] if with_location else []
    return stats.select(
        group,
        *location,
        "tmax",
        "tmin",
        "tmaxstd",
        "tminstd",
        "precip",
        harmonic_coefficients("hi")["amplitude"].alias("tmax_amplitude"),
        harmonic_coefficients("lo")["amplitude"].alias("tmin_amplitude"),
    )


def station_support_gate(observations: DataFrame) -> DataFrame:
    """Per sid: TMAX, TMIN and PRCP row counts and whether all three meet
    the minimum support (20, 20, 3)."""
    return observations.groupBy("sid").agg(*_support_counts()).withColumn("passes", _passes())


def station_climate_profile(observations: DataFrame) -> DataFrame:
    """Profile per station that passes the support gate."""
    return _profile(with_day(observations), "sid", with_location=False)


def station_seasonal_fit(observations: DataFrame) -> DataFrame:
    """Per (sid, element) for TMAX and TMIN: rows used, a, b, c, amplitude."""
    rows = element_rows(observations, TMAX, TMIN, non_null=True)
    moments = rows.groupBy("sid", "element").agg(*harmonic_moments("m", F.col("value"), F.col("date")))
    coef = harmonic_coefficients("m")
    return moments.select(
        "sid", "element", F.col("m_rows").alias("rows"), coef["a"].alias("a"), coef["b"].alias("b"),
        coef["c"].alias("c"), coef["amplitude"].alias("amplitude"),
    )


def seasonal_fitted_values(observations: DataFrame, fits: DataFrame) -> DataFrame:
    """Fitted seasonal value and residual beside every high and low used by
    the fits; null when the station's fit is null."""
    rows = element_rows(observations, TMAX, TMIN, non_null=True)
    joined = rows.join(fits.select("sid", "element", "a", "b", "c"), ["sid", "element"])
    theta = day_of_year_angle(F.col("date"))
    fitted = F.col("a") * F.sin(theta) + F.col("b") * F.cos(theta) + F.col("c")
    return joined.select(
        "sid", "date", "element", "value", fitted.alias("fitted"), (F.col("value") - fitted).alias("residual")
    )


# Jobs over a data folder ------------------------------------------------------


def _stations(tables: RawTables) -> DataFrame:
    return parse_station_lines(tables.station_lines).rows


def _stored_centres(spark: SparkSession, tables: RawTables) -> DataFrame:
    """The centres of the folder's last clustering, fitted and written if none."""
    name = folder_table(CENTRES_TABLE, tables.data_dir)
    stored = stored_table(spark, name)
    return stored if stored is not None else save_table(fit_station_centres(spark, _stations(tables)), name)


def station_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the clusters, write the centres table, return the labelled stations."""
    t = RawTables(spark, data_dir)
    stations = _stations(t)
    centres = save_table(fit_station_centres(spark, stations), folder_table(CENTRES_TABLE, data_dir))
    return cluster_assign(stations, centres)


def cluster_assign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return cluster_assign(_stations(t), _stored_centres(spark, t))


def climate_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit clusters, write the station-to-cluster assignment, profile clusters."""
    t = RawTables(spark, data_dir)
    assignment = save_table(station_clusters_job(spark, data_dir), ASSIGNMENT_TABLE)
    return climate_regions(t.observations, assignment)


def station_support_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_support_gate(RawTables(spark, data_dir).observations)


def station_climate_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_climate_profile(RawTables(spark, data_dir).observations)


def station_seasonal_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the coefficients as a table keyed by sid and element."""
    fits = station_seasonal_fit(RawTables(spark, data_dir).observations)
    return save_table(fits, FIT_TABLE, key=["sid", "element"])


def seasonal_fitted_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    observations = RawTables(spark, data_dir).observations
    return seasonal_fitted_values(observations, station_seasonal_fit(observations))


# DuckDB checks, over a view ``observations`` ---------------------------------

STATION_SUPPORT_GATE_DUCKDB_SQL = """
SELECT sid, count(*) FILTER (WHERE element = 'TMAX') AS n_tmax, count(*) FILTER (WHERE element = 'TMIN') AS n_tmin,
       count(*) FILTER (WHERE element = 'PRCP') AS n_prcp,
       count(*) FILTER (WHERE element = 'TMAX') >= 20 AND count(*) FILTER (WHERE element = 'TMIN') >= 20
         AND count(*) FILTER (WHERE element = 'PRCP') >= 3 AS passes
FROM observations GROUP BY sid
"""

# Means and deviations of the station profile; the amplitudes are checked
# against the seasonal fit separately.
STATION_CLIMATE_PROFILE_STATS_DUCKDB_SQL = """
SELECT sid, avg(value) FILTER (WHERE element = 'TMAX') AS tmax, avg(value) FILTER (WHERE element = 'TMIN') AS tmin,
       stddev_samp(value) FILTER (WHERE element = 'TMAX') AS tmaxstd,
       stddev_samp(value) FILTER (WHERE element = 'TMIN') AS tminstd,
       avg(value) FILTER (WHERE element = 'PRCP') AS precip
FROM observations GROUP BY sid
HAVING count(*) FILTER (WHERE element = 'TMAX') >= 20 AND count(*) FILTER (WHERE element = 'TMIN') >= 20
   AND count(*) FILTER (WHERE element = 'PRCP') >= 3
"""

_DUCK_FIT_ROWS = (
    "r AS (SELECT sid, element, value AS y, "
    "sin(CAST(dayofyear(date) AS DOUBLE) / 365.0 * 2.0 * pi()) AS s, "
    "cos(CAST(dayofyear(date) AS DOUBLE) / 365.0 * 2.0 * pi()) AS c, "
    "dayofyear(date) % 365 AS d "
    "FROM (" + VALID_OBSERVATIONS_DUCKDB_SQL + ") WHERE element IN ('TMAX', 'TMIN') AND value IS NOT NULL), "
    "m AS (SELECT sid, element, count(*) AS rows, var_pop(s) AS vss, var_pop(c) AS vcc, covar_pop(s, c) AS csc, "
    "covar_pop(s, y) AS csy, covar_pop(c, y) AS ccy, avg(s) AS ms, avg(c) AS mc, avg(y) AS my, "
    "count(DISTINCT d) AS nd FROM r GROUP BY sid, element), "
    "f AS (SELECT sid, element, rows, ms, mc, my, "
    "CASE WHEN nd >= 3 THEN (csy * vcc - ccy * csc) / (vss * vcc - csc * csc) END AS a, "
    "CASE WHEN nd >= 3 THEN (ccy * vss - csy * csc) / (vss * vcc - csc * csc) END AS b FROM m)"
)

# Ordinary least squares per (sid, element) by the normal equations.
STATION_SEASONAL_FIT_DUCKDB_SQL = (
    "WITH " + _DUCK_FIT_ROWS + " SELECT sid, element, rows, a, b, my - a * ms - b * mc AS c, sqrt(a * a + b * b) AS amplitude FROM f"
)

STATION_CLIMATE_PROFILE_DUCKDB_SQL = (
    "WITH " + _DUCK_FIT_ROWS + ", p AS (" + STATION_CLIMATE_PROFILE_STATS_DUCKDB_SQL + ") "
    "SELECT p.sid, p.tmax, p.tmin, p.tmaxstd, p.tminstd, p.precip, "
    "sqrt(hi.a * hi.a + hi.b * hi.b) AS tmax_amplitude, sqrt(lo.a * lo.a + lo.b * lo.b) AS tmin_amplitude "
    "FROM p LEFT JOIN f hi ON hi.sid = p.sid AND hi.element = 'TMAX' LEFT JOIN f lo ON lo.sid = p.sid AND lo.element = 'TMIN'"
)

SEASONAL_FITTED_VALUES_DUCKDB_SQL = (
    "WITH " + _DUCK_FIT_ROWS + ", k AS (SELECT sid, element, a, b, my - a * ms - b * mc AS c FROM f), "
    "v AS (SELECT o.sid, o.date, o.element, o.value, "
    "k.a * sin(CAST(dayofyear(o.date) AS DOUBLE) / 365.0 * 2.0 * pi()) "
    "+ k.b * cos(CAST(dayofyear(o.date) AS DOUBLE) / 365.0 * 2.0 * pi()) + k.c AS fitted "
    "FROM (" + VALID_OBSERVATIONS_DUCKDB_SQL + ") o JOIN k ON k.sid = o.sid AND k.element = o.element "
    "WHERE o.value IS NOT NULL) "
    "SELECT sid, date, element, value, fitted, value - fitted AS residual FROM v"
)
