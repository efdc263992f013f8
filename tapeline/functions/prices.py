"""Formulas on prices, and aggregates that pick a price by tick order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.schemas import TRADE_ORDER


def is_positive(number: Column) -> Column:
    """Whether a number is finite and above zero. NaN ranks above infinity, so it fails too."""
    return (number > 0) & (number < float("inf"))


def price_change(price: Column, base: Column) -> Column:
    """How far a price is from its base, unrounded."""
    return price - base


def change_percentage(price: Column, base: Column) -> Column:
    """The change as a percentage of the base; null when the base is zero."""
    return F.try_divide(price_change(price, base), base) * 100


def first_price() -> Column:
    """Aggregate: the price of a group's first tick by trade time."""
    return F.min_by("price", F.struct(*TRADE_ORDER))


def last_price() -> Column:
    """Aggregate: the price of a group's last tick by trade time."""
    return F.max_by("price", F.struct(*TRADE_ORDER))


def first_symbol(trades: Column) -> Column:
    """The symbol of a message's first tick; null for an empty message."""
    return F.get(trades, 0)["s"]


def message_max_price(trades: Column) -> Column:
    """The highest price in a message, across all of its symbols."""
    return F.array_max(trades["p"])
