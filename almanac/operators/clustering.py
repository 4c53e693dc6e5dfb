"""K-means clustering of locations and nearest-centre assignment.

Fitting uses MLlib's distributed k-means on raw feature values (flat
Euclidean distance, no wrap-around). Assignment to a stored set of centres is
an expression, not a join: the centres (a model of at most k rows) are
gathered into one array by a scalar subquery, and each point takes the smallest
(squared distance, cluster) pair over that array, so ties go to the lowest
cluster number.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The fit stops where no centre moves further than this. A fit that has not
# settled after so many rounds is an error.
TOLERANCE = 1e-4
MAX_ROUNDS = 1_000


def fit_kmeans(points: DataFrame, features: list[str], k: int, seed: int = 1) -> KMeansModel:
    """Fit k-means to the rows of ``points`` until the centres settle (rows
    with a null feature are skipped)."""
    usable = points
    for c in features:
        usable = usable.where(F.col(c).isNotNull())
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(usable.select(*features))
    km = KMeans(k=k, seed=seed, maxIter=MAX_ROUNDS, tol=TOLERANCE, featuresCol="_features", predictionCol="_cluster")
    persisted = assembled.persist()
    try:
        model = km.fit(persisted)
    finally:
        persisted.unpersist()
    if model.summary.numIter >= MAX_ROUNDS:
        raise RuntimeError(f"the centres still moved after {MAX_ROUNDS} rounds")
    return model


def centres_table(spark: SparkSession, model: KMeansModel, names: list[str]) -> DataFrame:
    """The fitted centres as rows: cluster, then one column per feature.

    The model already lives on the driver and has at most k centres.
    """
    rows = [(i, *[float(v) for v in centre]) for i, centre in enumerate(model.clusterCenters())]
    schema = "cluster int, " + ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame(rows, schema)


def _with_nearest(
    points: DataFrame, centres: DataFrame, point_cols: tuple[str, str], centre_cols: tuple[str, str], name: str
) -> DataFrame:
    """Add ``name``: the (d2, id, x, y) struct of the nearest of ``centres``.

    The centres are gathered into one array column by a scalar subquery,
    then every point takes the smallest struct over that array.
    """
    cx, cy = centre_cols
    packed = centres.select(
        F.collect_list(F.struct(F.col("cluster").cast("int").alias("id"), F.col(cx).alias("x"), F.col(cy).alias("y")))
    ).scalar()
    px, py = F.col(point_cols[0]), F.col(point_cols[1])
    best = F.array_min(
        F.transform(
            "_centres",
            lambda c: F.struct(
                (F.pow(px - c["x"], 2) + F.pow(py - c["y"], 2)).alias("d2"),
                c["id"].alias("id"),
                c["x"].alias("x"),
                c["y"].alias("y"),
            ),
        )
    )
    return (
        points.withColumn("_centres", packed)
        .withColumn(name, F.when(px.isNotNull() & py.isNotNull(), best))
        .drop("_centres")
    )


def assign_nearest(
    points: DataFrame,
    centres: DataFrame,
    point_cols: tuple[str, str],
    centre_cols: tuple[str, str],
) -> DataFrame:
    """Add cluster and the centre's two coordinates to every point row.

    The centre with the smallest squared Euclidean distance wins; ties go to
    the lowest cluster number. Points with a null coordinate get nulls.
    """
    cx, cy = centre_cols
    with_best = _with_nearest(points, centres, point_cols, centre_cols, "_best")
    return (
        with_best.withColumn("cluster", F.col("_best.id"))
        .withColumn(cx, F.col("_best.x"))
        .withColumn(cy, F.col("_best.y"))
        .drop("_best")
    )
