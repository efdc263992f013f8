"""Key and value helpers for the daily statistics store. Keys have the format `yyyyMMdd-symbol-field`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each key's field suffix to its output column.
STAT_COLUMNS = {"high": "high", "low": "low", "pc": "previous_close"}

# Default returned by a lookup when the store has no valid value.
MISSING_STAT = 0.0

_KEY_PATTERN = rf"(?s)\A\d{{8}}-.*-({'|'.join(STAT_COLUMNS)})\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"


def stat_key(trade_date: Column, symbol: Column, field: Column | str) -> Column:
    """Build the key for a statistic, or return null if any component is null."""
    date_prefix = F.replace(trade_date.cast("string"), F.lit("-"), F.lit(""))
    return F.concat(date_prefix, F.lit("-"), symbol, F.lit("-"), F.lit(field))


def key_date(key: Column) -> Column:
    """Extract the date from a key, or return null if the key is malformed or the date is invalid."""
    trade_date = F.concat_ws(
        "-", key.substr(1, 4), key.substr(5, 2), key.substr(7, 2)
    ).try_cast("date")
    return F.when(key.rlike(_KEY_PATTERN) & ~key.startswith("0000"), trade_date)


def key_field(key: Column) -> Column:
    """Extract the field suffix after a key's last hyphen."""
    return F.substring_index(key, "-", -1)


def key_symbol(key: Column) -> Column:
    """Extract the symbol as everything between a key's date and field, since symbols may contain hyphens."""
    return key.substr(F.lit(10), F.length(key) - F.length(key_field(key)) - 10)


def parse_stat_value(raw_value: Column) -> Column:
    """Parse a stored string as a double, ignoring surrounding spaces. Return null unless it is a finite decimal."""
    parsed_value = F.when(
        raw_value.rlike(_DECIMAL_PATTERN), raw_value.try_cast("double")
    )
    return F.when(F.abs(parsed_value) < float("inf"), raw_value.try_cast("double"))
