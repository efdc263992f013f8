"""Input table schemas and column groups shared across jobs."""

from collections.abc import Sequence

TRADES_TYPE = "array<struct<c:array<string>,p:double,s:string,t:bigint,v:double>>"

TABLES = {
    "ticks": (
        "msg_seq bigint, pos int, symbol string, price double, volume double, trade_type string, "
        "ts bigint, received_at timestamp"
    ),
    "feed_frames": "msg_seq bigint, received_at timestamp, payload string",
    "raw_records": (
        "msg_seq bigint, partition_no bigint, record_offset bigint, appended_at timestamp, payload string"
    ),
    "trade_messages": f"msg_seq bigint, received_at timestamp, trade_type string, trades {TRADES_TYPE}",
    "processed_records": "record_seq bigint, appended_at timestamp, record_key string, payload string",
    "stat_writes": "write_seq bigint, written_at timestamp, stat_key string, stat_value string",
    "quote_responses": (
        "request_seq bigint, run_id bigint, trade_date date, symbol string, http_status int, "
        "response_body string"
    ),
    "watchlists": "list_id bigint, symbol string",
    "consumer_commits": (
        "commit_seq bigint, committed_at timestamp, group_name string, run_id bigint, partition_no bigint, "
        "next_offset bigint"
    ),
}

# A tick's unique key and arrival order: the message sequence number and the tick's index within the message.
ARRIVAL_ORDER = ("msg_seq", "pos")

# Order by trade time, breaking ties by arrival order.
TRADE_ORDER = ("ts", *ARRIVAL_ORDER)

# Key for keep-latest deduplication. Price comes first because it is the most selective
# column, which makes sorting by the key cheaper.
TRADE_KEY = ("price", "volume", "symbol")

SYMBOL_DAY = ("symbol", "trade_date")

TICK_COLUMNS = ("symbol", "price", "volume", "trade_type", "ts")

# Column names and types of a published trade, in output order.
ENRICHED_TYPES = {
    "symbol": "string",
    "price": "double",
    "volume": "double",
    "high": "double",
    "low": "double",
    "previous_close": "double",
    "price_change": "double",
    "change_percentage": "double",
    "trade_type": "string",
    "ts": "bigint",
}
ENRICHED_COLUMNS = tuple(ENRICHED_TYPES)
ENRICHED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ENRICHED_TYPES.items()
)
TICK_SCHEMA = ", ".join(f"{name} {ENRICHED_TYPES[name]}" for name in TICK_COLUMNS)


def identity_schema(key_columns: Sequence[str]) -> str:
    """Build the DDL schema for record or tick key columns: sequence numbers, offsets and `pos`."""
    return ", ".join(
        f"{name} {'int' if name == 'pos' else 'bigint'}" for name in key_columns
    )
