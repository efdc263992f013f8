"""Approximate reports built on mergeable sketches. Each scans its input once and shuffles only sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.prices import is_positive
from tapeline.functions.times import (
    HOUR_MS,
    arrival_date,
    is_in_date_range,
    interval_start,
)
from tapeline.operators.cleaning import drop_incomplete, all_not_null, with_trade_date
from tapeline.operators.ordered import SUM, OrderedGroups, overall, running
from tapeline.schemas import TRADE_KEY
from tapeline.sources.workspace import materialize

_LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Quantile sketches store doubles, which represent integers exactly below this limit.
_SKETCH_PRECISION_LIMIT = 2**53


def price_quantiles(ticks_df: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per symbol and day, with relative rank error `rank_error`."""
    valid_df = ticks_df.filter(
        all_not_null("symbol") & is_in_date_range("ts") & is_positive(F.col("price"))
    )
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx(
        "price", list(probabilities.values()), round(1 / rank_error)
    )
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(probabilities)
    ]
    return (
        with_trade_date(valid_df)
        .groupBy("trade_date", "symbol")
        .agg(F.count("*").alias("row_count"), *quantile_cols)
    )


def feed_latency(ticks_df: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of trade-to-arrival latency per hour.

    Each percentile is an observed latency. Hours where the sketch may have lost precision, such as those with
    nanosecond timestamps, are rescanned to compute exact percentiles.
    """
    arrival_ms = F.unix_millis("received_at")
    latency = F.col("latency")
    hour_start = F.timestamp_millis(interval_start(arrival_ms, HOUR_MS)).alias(
        "hour_start"
    )
    latencies_df = ticks_df.filter(F.col("ts") >= 0).select(
        hour_start, (arrival_ms - F.col("ts")).alias("latency")
    )
    estimates = F.percentile_approx(
        latency, list(_LATENCY_QUANTILES.values()), round(1 / rank_error)
    )
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(_LATENCY_QUANTILES)
    ]
    agg_exprs = [
        F.count("*").alias("row_count"),
        *quantile_cols,
        F.max(latency).alias("max_ms"),
    ]
    hourly_df = materialize(
        latencies_df.groupBy("hour_start").agg(*agg_exprs), "hourly_latencies"
    )

    # Arrival times are bounded, so only negative latencies can reach the limit. Check p50, the lowest estimate.
    is_imprecise = F.col("p50_ms") <= -_SKETCH_PRECISION_LIMIT
    if hourly_df.filter(is_imprecise).isEmpty():
        return hourly_df
    recompute_df = latencies_df.join(
        F.broadcast(hourly_df.filter(is_imprecise)), "hour_start", "left_semi"
    )
    return hourly_df.filter(~is_imprecise).unionByName(
        _exact_latency_quantiles(recompute_df)
    )


def _exact_latency_quantiles(latencies_df: DataFrame) -> DataFrame:
    counts = OrderedGroups(
        latencies_df.groupBy("hour_start", "latency").count(),
        ["hour_start"],
        ["latency"],
    )
    ranked_df = counts.annotate(
        rank=running(SUM, F.col("count")), row_count=overall(SUM, F.col("count"))
    )
    quantile_cols = [
        F.min(
            F.when(F.col("rank") >= probability * F.col("row_count"), F.col("latency"))
        ).alias(name)
        for name, probability in _LATENCY_QUANTILES.items()
    ]
    return ranked_df.groupBy("hour_start", "row_count").agg(
        *quantile_cols, F.max("latency").alias("max_ms")
    )


def dedup_state_growth(ticks_df: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimate deduplication state growth as daily and cumulative distinct key counts.

    The HyperLogLog sketches have a standard error of about `1 / sqrt(2 ** lg_config_k)`. The
    cumulative union processes only one sketch per day.
    """
    cumulative_window = Window.orderBy("arrival_date")
    return (
        drop_incomplete(ticks_df)
        .groupBy(arrival_date())
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(*TRADE_KEY), lg_config_k).alias("keys"),
        )
        .select(
            "arrival_date",
            "row_count",
            F.hll_sketch_estimate("keys").alias("day_keys"),
            F.hll_sketch_estimate(
                F.hll_union_agg("keys").over(cumulative_window)
            ).alias("total_keys"),
        )
    )


def heavy_symbols(ticks_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: every symbol with at least `min_share` of a day's rows, and none with less than half that.

    A frequent-items sketch tracking n items has a count error of at most 3.5 / n of the rows. It is sized
    to keep the error well under 25% of `min_share`, and the filter threshold is 75% of `min_share`.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(40 / min_share)
    frequent_items = F.call_function(
        "approx_top_k", F.col("symbol"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        ticks_df.filter(all_not_null("symbol"))
        .groupBy(arrival_date())
        .agg(frequent_items.alias("frequent"), F.count("*").alias("day_rows"))
        .select(
            "arrival_date",
            F.inline("frequent").alias("symbol", "estimated_rows"),
            "day_rows",
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("day_rows"))
    )
