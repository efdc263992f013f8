"""Connected components: within one task in NumPy, and across the cluster by joins."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.groups import skew_aware_left_join
from tapeline.sources.workspace import materialize


def union_components(
    roots: np.ndarray, ones: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """Given each item's root, the smallest item of its component, the roots after linking pairs of items."""
    while True:
        ones, others = roots[ones], roots[others]
        apart = ones != others
        if not apart.any():
            return roots
        ones = ones[apart]
        others = others[apart]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(ones, others), np.minimum(ones, others))
        while not np.array_equal(jumped := roots[roots], roots):
            roots = jumped


def component_roots(links: DataFrame) -> DataFrame:
    """From links between a `node` and an `other`: each `node` but the smallest of its component, with that `root`.

    This is the alternation of large-star and small-star steps by Kiveris and others (2014), which needs a number
    of passes that is polylogarithmic in the size of a component. Neighbours are reduced to their minimum before a
    shuffle and never listed, a hub's links are salted, and every step is stored.
    """
    node = F.col("node")
    other = F.col("other")
    least = F.col("least")
    edges = _materialize_oriented_edges(links)
    while True:
        both_ways = edges.union(edges.select("other", "node"))
        degrees = both_ways.groupBy("node").agg(
            F.min("other").alias("least"),
            F.count("*").alias("degree"),
            F.count_if(other < node).alias("smaller"),
        )
        degrees = materialize(degrees, "degrees")
        if degrees.filter((F.col("smaller") > 0) & (F.col("degree") > 1)).isEmpty():
            return edges.withColumnRenamed("other", "root")

        # Large star: a node's larger neighbours move to the smallest node that it sees.
        upwards = skew_aware_left_join(
            both_ways.filter(other > node),
            degrees,
            ["node"],
            "degree",
            F.xxhash64("other"),
        )
        edges = _materialize_oriented_edges(
            upwards.select(other.alias("node"), F.least(node, least).alias("other"))
        )

        # Small star: a node and its smaller neighbours move to the smallest of them.
        lows = materialize(
            edges.groupBy("node").agg(
                F.min("other").alias("least"), F.count("*").alias("n")
            ),
            "lows",
        )
        downwards = skew_aware_left_join(
            edges, lows, ["node"], "n", F.xxhash64("other")
        )
        moved = F.when(other == least, node).otherwise(other)
        edges = _materialize_oriented_edges(
            downwards.select(moved.alias("node"), least.alias("other"))
        )


def _materialize_oriented_edges(links: DataFrame) -> DataFrame:
    """Distinct links, each from its larger `node` to its smaller `other`."""
    ordered = links.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    return materialize(
        ordered.filter(F.col("node") != F.col("other")).distinct(), "links"
    )
