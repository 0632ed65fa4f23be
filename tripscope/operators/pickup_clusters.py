"""Pickup clusters learnt from where trips start.

Trips are first counted per distinct position, so a stand where thousands start weighs much but is one
row. K-means then runs on those weighted positions, several times from different seeds; the run with the
smallest summed squared distance gives the centres. Centres are a handful of numbers: a trip's cluster is
a plain expression over its coordinates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.predicates import nan_to_null
from tripscope.rules import N_CLUSTERS

POSITION = ("pickup_latitude", "pickup_longitude")


@dataclass(frozen=True)
class PickupClusters:
    """Centres as (latitude, longitude); a cluster's number is its place in the list."""

    centres: tuple[tuple[float, float], ...]

    def nearest(self, latitude: str = POSITION[0], longitude: str = POSITION[1]) -> Column:
        """The number of the nearest centre by plain distance in degrees; in a tie, of the southernmost."""
        lat, lon = F.col(latitude), F.col(longitude)
        return F.array_min(F.array(*[
            F.struct(((lat - y) * (lat - y) + (lon - x) * (lon - x)).alias("distance"), F.lit(y).alias("latitude"),
                     F.lit(x).alias("longitude"), F.lit(i).alias("cluster"))
            for i, (y, x) in enumerate(self.centres)]))["cluster"]

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(i, *centre) for i, centre in enumerate(self.centres)],
                                     "pickup_cluster int, centre_latitude double, centre_longitude double")

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_table(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PickupClusters:
        rows = spark.read.parquet(path).orderBy("pickup_cluster").collect()
        return cls(tuple((row.centre_latitude, row.centre_longitude) for row in rows))


def learn_pickup_clusters(trips: DataFrame, k: int = N_CLUSTERS, seeds: Sequence[int] = (1, 2, 3)) -> PickupClusters:
    """Up to ``k`` centres that keep trips' summed squared distance to them small, the busiest first.

    ``trips`` must have both coordinates. Repeated trips count each time. With at most ``k`` distinct
    positions, each is a centre. Without trips there are no centres.
    """
    places = trips.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("n_trips")).checkpoint()
    few = places.limit(k + 1).collect()
    if len(few) <= k:
        centres = [tuple(row[:2]) for row in few]
    else:
        points = VectorAssembler(inputCols=list(POSITION), outputCol="position").transform(places)
        runs = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-4, featuresCol="position", weightCol="n_trips").fit(points)
                for seed in seeds]
        best = min(runs, key=lambda run: run.summary.trainingCost)
        centres = [(float(y), float(x)) for y, x in best.clusterCenters()]
    if not centres:
        return PickupClusters(())
    sizes = places.groupBy(PickupClusters(tuple(centres)).nearest().alias("cluster")).agg(F.sum("n_trips").alias("n"))
    busiest = sorted(sizes.collect(), key=lambda row: (-row.n, centres[row.cluster]))
    return PickupClusters(tuple(centres[row.cluster] for row in busiest))


@dataclass(frozen=True)
class ClusteredTrips:
    report: DataFrame       # one row per cluster: centre, trips and mean total
    clusters: PickupClusters
    centres_path: str
    trips_path: str


def cluster_trips(trips: DataFrame, out_dir: str, k: int = N_CLUSTERS) -> ClusteredTrips:
    """Learn ``k`` clusters from ``trips``, save their centres, and write every trip with its pickup_cluster."""
    spark, centres_path, trips_path = trips.sparkSession, f"{out_dir}/centres", f"{out_dir}/trips"
    clusters = learn_pickup_clusters(trips, k)
    clusters.save(spark, centres_path)
    number = clusters.nearest() if clusters.centres else F.lit(None).cast("int")
    trips.withColumn("pickup_cluster", number).write.mode("overwrite").parquet(trips_path)
    return ClusteredTrips(describe_clusters(spark.read.parquet(trips_path), clusters), clusters, centres_path, trips_path)


def describe_clusters(clustered: DataFrame, clusters: PickupClusters) -> DataFrame:
    """Trips and mean non-missing total_amount of each cluster, beside its centre."""
    found = clustered.groupBy("pickup_cluster").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg(nan_to_null("total_amount")).alias("mean_total"))
    return clusters.to_table(clustered.sparkSession).join(found, "pickup_cluster").select(
        "pickup_cluster", "centre_latitude", "centre_longitude", "n_trips", "mean_total")
