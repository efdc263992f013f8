"""Return correlations and co-movement groups for symbols that share a watchlist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import interval_number
from tapeline.models.returns import MIN_RETURNS
from tapeline.operators.joins import lookup_join
from tapeline.session import shuffle_partitions
from tapeline.sources.workspace import materialize

_TILE_SYMBOLS = 256
_HOURS_PER_WEEK = 168


def watched_pairs(members: DataFrame, tile_symbols: int = _TILE_SYMBOLS) -> DataFrame:
    """Return the distinct pairs `symbol_a < symbol_b` that share a watchlist.

    The report has a row per pair, so none can be pruned. To avoid skew, large watchlists are split into tiles of
    about `tile_symbols` symbols and each tile pair is joined separately, so no task self-joins a whole large list.
    """
    members = members.select("list_id", "symbol").distinct()
    tile_counts = members.groupBy("list_id").agg(
        F.ceil(F.count("*") / tile_symbols).alias("tiles")
    )
    tiled = lookup_join(members, tile_counts, ["list_id"]).select(
        "list_id",
        "symbol",
        F.pmod(F.xxhash64("symbol"), "tiles").alias("own_tile"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other_tile"),
    )
    left = tiled.toDF("list_id", "symbol_a", "tile_a", "tile_b")
    right = tiled.toDF("list_id", "symbol_b", "tile_b", "tile_a")
    # Repartition explicitly: the join's input is much smaller than its output, so Spark would use too few tasks.
    join_keys = ["list_id", "tile_a", "tile_b"]
    pairs = left.repartition(shuffle_partitions(members.sparkSession), *join_keys).join(
        right.hint("merge"), join_keys
    )
    return (
        pairs.filter(F.col("symbol_a") < F.col("symbol_b"))
        .select("symbol_a", "symbol_b")
        .distinct()
    )


def return_correlations(
    returns: DataFrame, watchlists: DataFrame, min_hours: int = MIN_RETURNS
) -> DataFrame:
    """Compute the Pearson correlation of each watchlist pair over the hours in which both symbols have returns.

    Returns are packed into arrays by symbol and week for the joins. They are exploded only inside the
    task that aggregates a pair, which avoids shuffling one row per pair and hour.
    """
    eligible = (
        returns.groupBy("symbol")
        .count()
        .filter(F.col("count") >= min_hours)
        .select("symbol")
    )
    pairs = watched_pairs(lookup_join(watchlists, eligible, ["symbol"], "left_semi"))

    slot = F.pmod("hour", F.lit(_HOURS_PER_WEEK)).cast("int").alias("slot")
    weekly = returns.groupBy(
        "symbol", interval_number("hour", _HOURS_PER_WEEK).alias("week")
    ).agg(F.sort_array(F.collect_list(F.struct(slot, "log_return"))).alias("entries"))
    sparse = weekly.toDF("symbol_a", "week", "returns_a")
    dense = weekly.withColumn("entries", _to_dense_returns(F.col("entries"))).toDF(
        "symbol_b", "week", "returns_b"
    )
    # Pairs are small but expensive to process, so set the partition count instead of deriving it from data size.
    repartitioned = pairs.repartition(
        shuffle_partitions(returns.sparkSession), "symbol_a", "symbol_b"
    )

    a, b = F.col("a"), F.col("b")
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return (
        lookup_join(
            lookup_join(repartitioned, sparse, ["symbol_a"]),
            dense,
            ["symbol_b", "week"],
        )
        .select(
            "symbol_a",
            "symbol_b",
            "returns_b",
            F.inline("returns_a").alias("slot", "a"),
        )
        .withColumn("b", F.get("returns_b", "slot"))
        .filter(b.isNotNull())
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.count("*").alias("shared_hours"),
            F.when(both_vary, pearson).alias("correlation"),
        )
        .filter(F.col("shared_hours") >= min_hours)
    )


def _to_dense_returns(entries: Column) -> Column:
    """Convert sorted (slot, log_return) entries to an array of returns indexed by slot, with nulls in the gaps."""

    def pad_with_nulls(entry: Column, index: Column) -> Column:
        gap = entry["slot"] - F.coalesce(
            F.get(entries, index - 1)["slot"] + 1, F.lit(0)
        )
        return F.concat(
            F.array_repeat(F.lit(None).cast("double"), gap),
            F.array(entry["log_return"]),
        )

    return F.flatten(F.transform(entries, pad_with_nulls))


def comovement_groups(returns: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Group watchlist symbols into connected components by linking each to its most positively correlated peer."""
    # Round so that equal correlations tie regardless of floating-point summation order.
    correlations = return_correlations(returns, watchlists).withColumn(
        "correlation", F.round("correlation", 12)
    )
    peers = correlations.filter(F.col("correlation") > 0)
    directed_edges = [
        F.struct(F.col(src).alias("symbol"), F.col(dst).alias("peer"))
        for src, dst in (("symbol_a", "symbol_b"), ("symbol_b", "symbol_a"))
    ]
    links = (
        peers.select("correlation", F.inline(F.array(*directed_edges)))
        .groupBy("symbol")
        .agg(F.min_by("peer", F.struct(-F.col("correlation"), "peer")).alias("peer"))
    )
    symbol_roots = (
        watchlists.select("symbol")
        .distinct()
        .join(link_roots(links), "symbol", "left")
        .select("symbol", F.coalesce("root", "symbol").alias("root"))
    )
    groups = symbol_roots.groupBy("root").agg(
        F.min("symbol").alias("group_symbol"), F.count("*").alias("group_size")
    )
    return lookup_join(symbol_roots, groups, ["root"]).drop("root")


def link_roots(links: DataFrame) -> DataFrame:
    """Map each `symbol` to the `root` of its connected component in the best-peer graph.

    Correlation never decreases along a chain of best peers, so each chain ends in two mutually linked symbols.
    The lower symbol is the root. Each pointer-jumping iteration doubles the distance covered along the chain.
    """
    links = materialize(links, "peer_links")
    symbol, peer = F.col("symbol"), F.col("peer")
    is_root = (F.col("peers_peer") == symbol) & (symbol < peer)
    pointers = lookup_join(links, links.toDF("peer", "peers_peer"), ["peer"]).select(
        symbol, F.when(is_root, symbol).otherwise(peer).alias("root")
    )
    while True:
        next_pointers = lookup_join(
            pointers, pointers.toDF("root", "next_root"), ["root"]
        )
        next_pointers = materialize(next_pointers, "peer_roots")
        pointers = next_pointers.select(symbol, F.col("next_root").alias("root"))
        if next_pointers.filter(F.col("root") != F.col("next_root")).isEmpty():
            return pointers
