"""Skew-aware joins and prefix sums that stay distributed when one key dominates a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.operators.joins import lookup_join
from tapeline.session import shuffle_partitions
from tapeline.sources.workspace import materialize

# Session config key for the broadcast threshold, compared against a lookup table's measured size in bytes.
BROADCAST_BYTES_SETTING = "spark.tapeline.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 8 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the broadcast threshold."""
    return (
        F.broadcast(df)
        if _fits_broadcast_limit(
            df.sparkSession, df.agg(_estimate_size_bytes(df)).first()[0]
        )
        else df
    )


def skew_aware_left_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt_hash: Column,
) -> DataFrame:
    """Left join `df` to `lookup`, a materialized table with one row per key, using null-safe equality.

    A small lookup table is broadcast. Otherwise, each hot key, whose row count in `count_col` exceeds the
    average per shuffle partition, is salted in proportion to that count, with rows distributed by `salt_hash`.
    There are fewer hot keys than shuffle partitions, which bounds the size of the salt table.
    """
    spark = df.sparkSession
    size_bytes, total_rows = lookup.agg(
        _estimate_size_bytes(lookup), F.sum(count_col)
    ).first()
    if _fits_broadcast_limit(spark, size_bytes):
        return lookup_join(df, F.broadcast(lookup), keys)

    n_salts = F.ceil(
        F.col(count_col) * (shuffle_partitions(spark) / max(total_rows, 1))
    ).cast("int")
    hot_keys = lookup.filter(n_salts > 1).select(*keys, n_salts.alias("_salts"))
    salt = F.coalesce(F.pmod(salt_hash, F.col("_salts")).cast("int"), F.lit(0))
    salted_df = (
        lookup_join(df, F.broadcast(hot_keys), keys)
        .withColumn("_salt", salt)
        .drop("_salts")
    )
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.greatest(n_salts - 1, F.lit(0))))
    )
    return lookup_join(salted_df, salted_lookup.hint("merge"), [*keys, "_salt"]).drop(
        "_salt"
    )


def hash_bucket(spark: SparkSession, hash_value: Column) -> Column:
    """Bucket a 64-bit hash by its leading bits, preserving order and giving a few buckets per shuffle partition."""
    return F.shiftright(hash_value, 64 - (2 * shuffle_partitions(spark)).bit_length())


def with_bucketed_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `value` within each group of `keys`. Keys must not be null.

    `bucket` must split each group into contiguous ranges of its sort order. Each bucket is summed within one task,
    and only subtotals are combined across buckets. `df` is evaluated twice and must be deterministic.
    """
    bucketed = df.withColumn("_bucket", bucket)
    subtotal = F.col("_subtotal")
    offsets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            *keys,
            "_bucket",
            (
                F.sum(subtotal).over(_cumulative_window(keys, ["_bucket"])) - subtotal
            ).alias("_base")
        )
    )
    local_sum = (
        F.sum(value).over(_cumulative_window([*keys, "_bucket"], order_by)) - value
    )
    return bucketed.join(offsets, [*keys, "_bucket"]).select(
        *df.columns, (F.col("_base") + local_sum).alias(output_col)
    )


def with_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `value` ordered by `order_by` and optionally grouped by `keys`."""
    # Range boundaries are sampled, so materialize the partition ids to keep them stable across both reads.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    )
    return with_bucketed_prefix_sum(
        partitioned, keys, F.col("_range"), order_by, value, output_col
    ).drop("_range")


def _cumulative_window(keys: Sequence[str], order_by: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of a DataFrame of numbers, strings, binaries, and arrays of numbers or strings."""
    lengths = [
        F.octet_length(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    lengths += [
        8 * F.array_size(name).cast("long")
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    lengths += [
        F.octet_length(F.array_join(name, ""))
        for name, dtype in df.dtypes
        if dtype == "array<string>"
    ]
    fixed_bytes = F.lit(8 * (len(df.columns) + 1)).cast("long")
    return F.sum(sum((F.coalesce(length, F.lit(0)) for length in lengths), fixed_bytes))


def _fits_broadcast_limit(spark: SparkSession, size_bytes: int | None) -> bool:
    return (size_bytes or 0) <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
