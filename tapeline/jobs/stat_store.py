"""The statistics store, written by ingestion and the quote loader and read by enrichment."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.stat_keys import key_date, stat_key
from tapeline.operators.cleaning import filter_by_watchlist
from tapeline.operators.quotes import latest_quoted_closes
from tapeline.operators.statistics import (
    current_statistics,
    current_values,
    unpivot_ranges,
    parse_stat_keys,
    filter_writes_by_dates,
    filter_writes_by_field,
)
from tapeline.schemas import SYMBOL_DAY
from tapeline.sources.stored import VersionedTable

RANGE_SCHEMA = "trade_date date, symbol string, high double, low double"
CLOSE_SCHEMA = (
    "stat_key string, previous_close double, request_seq bigint, trade_date date"
)

# Streaming jobs call their sources on every micro-batch, so they pick up changes without a restart.
# WriteLogSource returns the full write log. StatisticsSource returns statistics per day and symbol for the given days.
WriteLogSource = Callable[[], DataFrame]
StatisticsSource = Callable[[Collection[date]], DataFrame]


def statistics_from_write_log(read_write_log: WriteLogSource) -> StatisticsSource:
    """Adapt an external key-value store's write log for use in place of `StatisticsStore.daily`."""
    return lambda days: current_statistics(
        filter_writes_by_dates(read_write_log(), days)
    )


class StatisticsStore:
    """Daily highs, lows and previous closes, partitioned by trade date.

    Ranges and closes are separate tables so that their writers can run concurrently.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.ranges = VersionedTable(
            spark, f"{base_dir}/ranges", RANGE_SCHEMA, "trade_date"
        )
        self.closes = VersionedTable(
            spark, f"{base_dir}/closes", CLOSE_SCHEMA, "trade_date"
        )

    def import_closes(self, write_log: DataFrame) -> None:
        """Import the current closes from a key-value write log without overwriting closes loaded from quotes."""
        closes = current_values(filter_writes_by_field(write_log, "pc")).select(
            "stat_key",
            F.col("stat_value").alias("previous_close"),
            F.lit(None).cast("bigint").alias("request_seq"),
            key_date(F.col("stat_key")).alias("trade_date"),
        )
        self._upsert_closes(closes)

    def load_quotes(
        self,
        responses: DataFrame,
        watchlists: DataFrame | None = None,
        stop_at_first_invalid: bool = False,
    ) -> None:
        """Upsert closes from valid quotes, optionally restricted to the symbols in `watchlists`.

        The latest request per key takes precedence, so reloading the same or older responses has no effect.
        """
        filtered = (
            responses
            if watchlists is None
            else filter_by_watchlist(responses, watchlists)
        )
        closes = latest_quoted_closes(filtered, stop_at_first_invalid)
        self._upsert_closes(
            closes.withColumn(
                "stat_key", stat_key(F.col("trade_date"), F.col("symbol"), "pc")
            )
        )

    def values(self) -> DataFrame:
        """Return all stored statistics as `stat_key` and `stat_value` pairs."""
        closes = self.closes.read().select(
            "stat_key", F.col("previous_close").alias("stat_value")
        )
        return unpivot_ranges(self.ranges.read()).unionByName(closes)

    def daily_closes(self, days: Collection[date]) -> DataFrame:
        """Return each symbol's `previous_close` for the given days."""
        return parse_stat_keys(self.closes.read(days=days)).select(
            *SYMBOL_DAY, "previous_close"
        )

    def daily(self, days: Collection[date]) -> DataFrame:
        """Return each symbol's high, low and previous close for the given days."""
        return self.ranges.read(days=days).join(
            self.daily_closes(days), list(SYMBOL_DAY), "full"
        )

    def _upsert_closes(self, closes: DataFrame) -> None:
        self.closes.upsert(
            closes,
            ["trade_date", "stat_key"],
            self.closes.next_version(),
            rank=["request_seq"],
        )
