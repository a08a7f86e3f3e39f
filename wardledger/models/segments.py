"""Patient segmentation by billing behaviour."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    datediff,
    lit,
    ln,
    rint,
    stddev_pop,
    struct,
)

from wardledger.functions.money import has_valid_charge
from wardledger.settings import DEFAULT_SEED, OPENING_DATE, resolve_run_date
from wardledger.sources.tables import Location, read_tables
from wardledger.sources.workspace import materialize

_BINS_PER_STDDEV = 10
_MAX_ITERATIONS = 60
# Clustering stops once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.005
# A smaller standard deviation is treated as floating-point noise in a constant feature.
_MIN_DEVIATION = 1e-9


def patient_segments(
    spark: SparkSession,
    source: Location,
    *,
    segments: int = 5,
    run_date: date | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster patients by the frequency, mean amount and recency of their valid charges.

    Segments are numbered in ascending order of bill count. Patients without a valid charge since
    the billing system opened are excluded.
    """
    run_date = resolve_run_date(run_date)
    patients, billing = read_tables(spark, source, "patients", "billing")
    metrics = materialize(
        billing.filter(
            has_valid_charge() & F.col("bill_date").between(OPENING_DATE, run_date)
        )
        .groupBy("patient_id")
        .agg(
            count("*").alias("num_bills"),
            (F.sum("amount_charged").cast("double") / count("*")).alias("mean_charge"),
            datediff(lit(run_date), F.max("bill_date")).alias("days_since_last"),
        )
        .join(patients, "patient_id", "semi")
    )
    features = _standardize_features(
        metrics, [ln("num_bills"), ln("mean_charge"), F.col("days_since_last")]
    )
    return metrics.withColumn(
        "segment",
        _nearest_centroid_index(
            features, _fit_centroids(metrics, features, segments, seed)
        ),
    )


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    stats = df.agg(*(struct(avg(col), stddev_pop(col)) for col in features)).first()
    return [
        (col - mean) / stddev if (stddev or 0) > _MIN_DEVIATION else lit(0.0)
        for col, (mean, stddev) in zip(features, stats, strict=True)
    ]


def _fit_centroids(
    df: DataFrame, features: list[Column], k: int, seed: int
) -> list[list[float]]:
    """Fit k-means on the non-empty cells of a fine grid, weighting each cell by its row count.

    The grid barely grows with the input, so the cost per iteration is roughly constant.
    """
    cell = array(*(rint(col * _BINS_PER_STDDEV).cast("int") for col in features))
    grid = df.groupBy(cell.alias("cell")).agg(
        array(*map(avg, features)).alias("mean"), count("*").alias("weight")
    )
    # Initialization picks cells by position, so a fixed order makes the segments reproducible.
    cells = materialize(grid.repartition(1).sortWithinPartitions("cell"))
    first_cells = cells.take(k + 1)
    if len(first_cells) <= k:
        return sorted(cell.mean for cell in first_cells) or [[0.0] * len(features)]
    kmeans = KMeans(
        k=k, weightCol="weight", maxIter=_MAX_ITERATIONS, tol=_TOLERANCE, seed=seed
    )
    model = kmeans.fit(cells.withColumn("features", array_to_vector(F.col("mean"))))
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _nearest_centroid_index(
    features: list[Column], centroids: list[list[float]]
) -> Column:
    distances = array(
        *(
            sum(
                (col - coord) ** 2
                for col, coord in zip(features, centroid, strict=True)
            )
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
