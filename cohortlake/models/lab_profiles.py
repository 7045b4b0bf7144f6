"""K-means clustering of patients by their routine lab values."""

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from cohortlake.functions.predicates import is_finite, present
from cohortlake.sources.files import materialize
from cohortlake.sources.warehouse import Warehouse

# Relative tolerance: means of identical values can differ this much from floating-point error alone.
EPSILON = 1e-12


def _standardise_columns(profiles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale the columns to mean 0 and population standard deviation 1. A constant column becomes 0."""
    stats = profiles.agg(
        *(struct(avg(name), stddev_pop(name)) for name in columns)
    ).first()
    return profiles.withColumns(
        {
            name: (
                (col(name) - mean) / stddev
                if stddev and stddev > EPSILON * abs(mean)
                else lit(0.0)
            )
            for name, (mean, stddev) in zip(columns, stats)
        }
    )


def _assign_clusters(
    profiles: DataFrame, columns: Sequence[str], n_clusters: int, n_runs: int
) -> DataFrame:
    """Add ``cluster`` from the lowest-cost k-means run, since a single run can converge to a poor local optimum."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(array(*columns)))
    # Unlike the default solver, the row solver handles having fewer distinct profiles than clusters.
    kmeans = KMeans(k=n_clusters, tol=1e-2, solver="row", predictionCol="cluster")
    models = (kmeans.setSeed(seed).fit(features_df) for seed in range(n_runs))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def lab_profile_clusters(
    spark: SparkSession,
    warehouse: str,
    analytes: int = 4,
    clusters: int = 6,
    attempts: int = 2,
) -> DataFrame:
    """Cluster patients by their mean values of the most frequently measured analytes.

    Only patients with results for all of these analytes are included. ``distance`` is the Euclidean distance from
    a patient's standardised profile to the cluster centroid, and ``n_results`` is the number of lab results used.
    """
    is_valid = present("patient_ref", "lab_sap_ref") & is_finite("result_num")
    labs = Warehouse(spark, warehouse).table("labs").filter(is_valid)
    top_analytes = (
        labs.groupBy("lab_sap_ref")
        .count()
        .orderBy(desc("count"), "lab_sap_ref")
        .limit(analytes)
    )
    codes = [row.lab_sap_ref for row in top_analytes.collect()]
    # If the data has too few analytes, the codes are padded with None, which matches nothing, so no patient qualifies.
    means = {
        f"value_{index}": avg(when(col("lab_sap_ref") == code, col("result_num")))
        for index, code in zip_longest(range(analytes), codes)
    }
    columns = list(means)
    profiles = (
        labs.filter(col("lab_sap_ref").isin(codes))
        .groupBy("patient_ref")
        .agg(
            count("*").alias("n_results"),
            *(mean.alias(name) for name, mean in means.items()),
        )
        .filter(present(*columns))
    )
    profiles = _standardise_columns(materialize(profiles, "lab-profiles"), columns)
    clustered = _assign_clusters(profiles, columns, clusters, attempts)

    centroids = clustered.groupBy("cluster").agg(
        *(avg(name).alias(f"centre_{name}") for name in columns)
    )
    distance = sqrt(
        sum((col(name) - col(f"centre_{name}")) ** 2 for name in columns)
    ).alias("distance")
    # Safe to broadcast: there is only one row per cluster.
    return clustered.join(broadcast(centroids), "cluster").select(
        "patient_ref", "n_results", "cluster", distance
    )
