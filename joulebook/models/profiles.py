"""Nearest-neighbour search and clustering of countries by energy mix, independent of country size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from joulebook.analytics.figures import compute_yearly_schooling
from joulebook.functions.expressions import exprs
from joulebook.model import FUELS, REPORT_YEAR
from joulebook.operators.neighbours import find_nearest_neighbours
from joulebook.session import run_concurrently
from joulebook.sources.scratch import checkpoint_rows
from joulebook.sources.tables import Dataset


def build_energy_profiles(energy_feed: DataFrame) -> DataFrame:
    """Build each country's `profile` vector of fuel shares in mean consumption. Negative values are ignored."""
    mean_exprs = (
        f"coalesce(avg(if({fuel}_consumption >= 0, {fuel}_consumption, NULL)), 0) AS {fuel}"
        for fuel in FUELS
    )
    return (
        energy_feed.filter("country IS NOT NULL")
        .groupBy("country")
        .agg(*exprs(*mean_exprs))
        .withColumn("total", expr(" + ".join(FUELS)))
        .filter("total > 0")
        .selectExpr(
            "country",
            f"array({', '.join(f'{fuel} / total' for fuel in FUELS)}) AS profile",
        )
    )


def find_similar_energy_profiles(
    energy_feed: DataFrame, num_peers: int = 5
) -> DataFrame:
    """Find each country's nearest neighbours by Euclidean distance between profiles, ranked nearest first."""
    profiles = checkpoint_rows(
        build_energy_profiles(energy_feed).toDF("item", "vector")
    )
    return find_nearest_neighbours(profiles, num_peers).toDF(
        "country", "peer_no", "peer", "distance"
    )


def cluster_energy_profiles(
    energy_feed: DataFrame,
    education_feed: DataFrame,
    num_clusters: int = 6,
    year: int = REPORT_YEAR,
    num_runs: int = 3,
) -> DataFrame:
    """Return each country's k-means cluster, distance to the centroid and mean schooling in `year`."""
    profiles = checkpoint_rows(build_energy_profiles(energy_feed)).withColumn(
        "features", array_to_vector(col("profile"))
    )
    assigned = _assign_clusters(profiles, num_clusters, num_runs)
    # Recompute the centroids because the model's own predate its final cluster assignment.
    dims = range(len(FUELS))
    centroids = assigned.groupBy("cluster_no").agg(
        expr(f"array({', '.join(f'avg(profile[{dim}])' for dim in dims)}) AS centre")
    )
    squared_distance = " + ".join(
        f"pow(profile[{dim}] - centre[{dim}], 2)" for dim in dims
    )
    return (
        assigned.join(broadcast(centroids), "cluster_no")
        .join(
            compute_yearly_schooling(education_feed).filter(col("year") == year),
            "country",
            "left",
        )
        .selectExpr(
            "country",
            "cluster_no",
            f"sqrt({squared_distance}) AS distance",
            "schooling AS mean_schooling",
        )
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, num_runs: int
) -> DataFrame:
    """Assign clusters using the best of several seeded runs, since k-means can converge to a poor local optimum."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", lit(0))
    estimators = [
        KMeans(k=num_clusters, seed=seed, tol=1e-3, predictionCol="cluster_no")
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        profiles.sparkSession, lambda estimator: estimator.fit(profiles), estimators
    )
    return min(
        models, key=lambda model: round(model.summary.trainingCost, 9)
    ).transform(profiles)


def run_similar_energy_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five closest peers by energy mix, for use in schooling comparisons."""
    return find_similar_energy_profiles(Dataset(spark, data_dir)["energy_feed"])


def run_energy_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries into six energy mix clusters and report their mean schooling in 2010."""
    return cluster_energy_profiles(*Dataset(spark, data_dir).feeds())
