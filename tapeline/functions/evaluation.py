"""Optimizer barriers that control where and how often an expression is evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse its result instead of recomputing it.

    The optimizer pushes a filter through a projection by inlining the projected expression at every
    reference in the filter. It does not push such a filter through a generator.
    """
    return F.explode_outer(F.array(expr))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without changing the upstream plan, so that Spark can reuse its exchange.

    The optimizer does not push down a nondeterministic filter or any filter after it. It also does not prune
    columns that the filter references, even in an unreachable branch.
    """
    return df.filter(
        F.when(F.spark_partition_id() >= 0, condition).otherwise(
            F.hash(*df.columns) == 0
        )
    )
