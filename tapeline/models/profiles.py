"""Cluster symbols by their intraday trading profiles."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tapeline.functions.times import EXCHANGE_ZONE, local_hour
from tapeline.operators.cleaning import select_valid_trades, partial_tick_counts
from tapeline.sources.workspace import materialize

_HOURS = range(24)
_SEEDS = (1, 2, 3)


def trading_profiles(
    ticks: DataFrame, min_ticks: int = 30, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Compute each symbol's `tick_count` and `profile`: the fraction of its ticks per hour of the day in `zone`."""
    counts = partial_tick_counts(
        select_valid_trades(ticks), "symbol", local_hour("ts", zone).alias("hour")
    )
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "count")))

    def get_tick_fraction(hour: Column) -> Column:
        return F.coalesce(F.try_element_at("by_hour", hour), F.lit(0)) / F.col(
            "tick_count"
        )

    return (
        counts.groupBy("symbol", "hour")
        .agg(F.sum("tick_count").alias("count"))
        .groupBy("symbol")
        .agg(F.sum("count").alias("tick_count"), by_hour.alias("by_hour"))
        .filter(F.col("tick_count") >= min_ticks)
        .select(
            "symbol",
            "tick_count",
            F.transform(F.lit(list(_HOURS)), get_tick_fraction).alias("profile"),
        )
    )


def cluster_profiles(profiles: DataFrame, cluster_count: int = 4) -> DataFrame:
    """Assign each symbol a k-means `cluster_no` and compute its `squared_distance` from the centroid.

    Clusters are numbered in order of their lowest symbol. There are fewer than `cluster_count` clusters
    only if there are fewer distinct profiles than that.
    """
    assignments = _fit_best_kmeans(
        materialize(profiles, "trading_profiles"), cluster_count
    )
    clusters = _summarise_clusters(assignments)
    while len(clusters) < cluster_count:
        # K-means may leave a cluster empty. Replace it by splitting a profile off a cluster that has several.
        splittable = next(
            (cluster for cluster in clusters if cluster.least != cluster.greatest), None
        )
        if splittable is None:
            break
        should_reassign = (F.col("label") == splittable.label) & (
            F.col("profile") == F.lit(splittable.greatest)
        )
        new_label = max(cluster.label for cluster in clusters) + 1
        assignments = assignments.withColumn(
            "label", F.when(should_reassign, new_label).otherwise(F.col("label"))
        )
        clusters = _summarise_clusters(assignments)

    cluster_no = (
        F.array_position(
            F.lit([c.label for c in clusters]).cast("array<int>"), F.col("label")
        )
        - 1
    )
    centroids = F.lit([cluster.mean for cluster in clusters]).cast(
        "array<array<double>>"
    )
    diffs = F.zip_with(
        "profile", F.get(centroids, "cluster_no"), lambda value, mean: value - mean
    )
    squared_distance = F.aggregate(
        diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff
    )
    numbered = assignments.withColumn("cluster_no", cluster_no.cast("int"))
    return numbered.select(
        "symbol", "tick_count", "cluster_no", squared_distance.alias("squared_distance")
    )


def _fit_best_kmeans(profiles: DataFrame, cluster_count: int) -> DataFrame:
    """Fit k-means with several seeds in parallel and add the `label` from the lowest-cost model."""
    if (
        len(profiles.select("profile").distinct().take(cluster_count + 1))
        <= cluster_count
    ):
        # Too few distinct points for k-means. Return one cluster, which the caller splits into the exact solution.
        return profiles.withColumn("label", F.lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(
            k=cluster_count,
            initSteps=cluster_count,
            maxIter=100,
            tol=1e-9,
            seed=seed,
            predictionCol="label",
        )
        for seed in _SEEDS
    ]
    with ThreadPoolExecutor(len(estimators)) as pool:
        models = list(pool.map(lambda estimator: estimator.fit(points), estimators))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )


def _summarise_clusters(assignments: DataFrame) -> list[Row]:
    """Collect one summary row per cluster, sorted by lowest symbol."""
    clusters = assignments.groupBy("label").agg(
        F.min("symbol").alias("lowest_symbol"),
        F.array(*[F.avg(F.col("profile")[hour]) for hour in _HOURS]).alias("mean"),
        F.min("profile").alias("least"),
        F.max("profile").alias("greatest"),
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.lowest_symbol)
