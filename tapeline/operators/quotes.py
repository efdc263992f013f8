"""Extract the previous close from daily quote responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.strict_json import (
    PLAIN_VALUES,
    as_number,
    decode_json,
    variant_struct,
)
from tapeline.operators.cleaning import all_not_null
from tapeline.operators.ordered import MIN, OrderedGroups, running

HTTP_OK = 200

# Matches nearly every valid body: a flat object of numbers with no whitespace. Captures its single `pc` value.
_OTHER_MEMBER_PATTERN = rf'"(?!pc")\w++":{PLAIN_VALUES["double"]}'
_FAST_PATH_QUOTE_PATTERN = rf'\A\{{(?:{_OTHER_MEMBER_PATTERN},)*+"pc":({PLAIN_VALUES["double"]})(?:,{_OTHER_MEMBER_PATTERN})*+\}}\z'


def parse_quotes(responses: DataFrame) -> DataFrame:
    """Add `previous_close`: the body's `pc` if it is a non-zero number and the status is 200, otherwise null."""
    extracted_close = F.regexp_extract(
        "response_body", _FAST_PATH_QUOTE_PATTERN, 1
    ).try_cast("double")
    fast_path = F.transform(
        F.array(extracted_close),
        lambda close: F.when(close.isNotNull(), F.struct(close.alias("_pc"))),
    )[0]
    decoded = decode_json(
        responses,
        "response_body",
        variant_struct(["pc"]),
        lambda body: {"_pc": as_number(body["pc"])},
        fast_path,
    )
    is_valid = (F.col("http_status") == HTTP_OK) & (F.col("_pc") != 0)
    return decoded.withColumn("previous_close", F.when(is_valid, F.col("_pc"))).drop(
        "_pc", "response_body"
    )


def valid_quotes(
    responses: DataFrame, stop_at_first_invalid: bool = False
) -> DataFrame:
    """Return the responses that have a valid previous close.

    With `stop_at_first_invalid`, also drop every response after the first invalid one in each run.
    """
    quotes = parse_quotes(responses)
    is_valid = all_not_null("previous_close")
    if not stop_at_first_invalid:
        return quotes.filter(is_valid)
    runs = OrderedGroups(quotes, ["run_id"], ["request_seq"])
    return (
        runs.annotate(_unbroken=running(MIN, is_valid))
        .filter("_unbroken")
        .drop("_unbroken")
    )


def latest_quoted_closes(
    responses: DataFrame, stop_at_first_invalid: bool = False
) -> DataFrame:
    """Return the `previous_close` and `request_seq` of the latest valid response per date and symbol."""
    return (
        valid_quotes(responses, stop_at_first_invalid)
        .groupBy("trade_date", "symbol")
        .agg(
            F.max_by("previous_close", "request_seq").alias("previous_close"),
            F.max("request_seq").alias("request_seq"),
        )
    )


def forward_fill_closes(responses: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Forward-fill the last valid previous close for every watchlist symbol on every quote date.

    `quoted_on` and `age_days` indicate staleness. Each symbol has one row per day, so the number of
    dates bounds both the date array and the window partition.
    """
    quote_dates = responses.agg(F.collect_set("trade_date")).scalar()
    date_spine = (
        watchlists.select("symbol")
        .distinct()
        .select("symbol", F.explode(quote_dates).alias("trade_date"))
    )
    joined = date_spine.join(
        latest_quoted_closes(responses), ["trade_date", "symbol"], "left"
    )
    quote = F.when(
        all_not_null("previous_close"), F.struct("trade_date", "previous_close")
    )
    last_quote = F.last(quote, ignorenulls=True).over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    return joined.withColumn("_quote", last_quote).select(
        "trade_date",
        "symbol",
        "_quote.previous_close",
        F.col("_quote.trade_date").alias("quoted_on"),
        F.datediff("trade_date", "_quote.trade_date").alias("age_days"),
    )
