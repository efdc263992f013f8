"""Lookup joins for fact tables with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 128 << 20

# A table with a planner estimate below this is known to be small, so it is not measured.
_TRUSTED_ESTIMATE_BYTES = 10 << 20


def lookup_join(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup` to `facts` using null-safe equality on `join_keys`.

    Unless `lookup` is broadcast, both sides are shuffled and adaptive query execution splits skewed
    partitions. That requires each side to end in its own shuffle. A table just aggregated by the
    same keys would skip that shuffle; the null-safe comparison forces it.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return facts.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if `df` fits within `max_bytes`, otherwise return it unchanged. Assumes a flat schema.

    The planner estimates an aggregate to be about as large as its input, and would shuffle the whole
    fact table before learning the actual size. An extra scan of `df` is much cheaper.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if estimated_bytes > min(_TRUSTED_ESTIMATE_BYTES, max_bytes):
        string_sizes = [
            F.coalesce(F.octet_length(name), F.lit(0))
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        measured_bytes = df.agg(
            F.sum(sum(string_sizes, F.lit(8 * (len(df.columns) + 1))))
        ).first()[0]
        if (measured_bytes or 0) > max_bytes:
            return df
    return F.broadcast(df)
