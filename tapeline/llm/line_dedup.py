"""Boilerplate removal: drop lines that appear on too large a fraction of a host's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.columns import (
    count_at_most,
    let,
    text_or_empty,
    alias_to_placeholders,
    restore_column_names,
)
from tapeline.llm.groups import skew_aware_left_join
from tapeline.sources.workspace import materialize

DEFAULT_MAX_RATIO = 0.01
DEFAULT_MIN_PAGES = 3

_TRIM_CHARS = " \t\x0b\x0c\r"


def url_host(url: Column | str) -> Column:
    """Return the lower-cased host of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def boilerplate_lines(
    pages: DataFrame,
    host: Column,
    max_ratio: float = DEFAULT_MAX_RATIO,
    min_pages: int = DEFAULT_MIN_PAGES,
) -> DataFrame:
    """Return each (`host`, `line_hash`) where `pages` >= `min_pages` and `pages` / `host_pages` > `max_ratio`.

    Lines are split on line feeds, trimmed, and compared by 64-bit hash within each host. A line counts at most once
    per page, and blank lines are ignored. `min_pages` prevents false positives on small sites, where every line has
    a high ratio. Pages with a null host are treated as one site. Every row counts towards its host's total,
    including duplicate rows and rows without text.
    """
    texts = pages.select(host.alias("host"), text_or_empty().alias("text"))
    host_counts = materialize(
        texts.groupBy("host").agg(F.count("*").alias("host_pages")), "host_pages"
    )
    line_hashes = F.array_distinct(F.transform(_lines(F.col("text")), _line_hash))
    frequent_lines = (
        texts.select("host", F.explode_outer(line_hashes).alias("line_hash"))
        .filter(F.col("line_hash").isNotNull())
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    line_stats = skew_aware_left_join(
        frequent_lines, host_counts, ["host"], "host_pages", F.col("line_hash")
    )
    return line_stats.filter(F.col("pages") / F.col("host_pages") > max_ratio)


def drop_boilerplate(
    pages: DataFrame,
    host: Column,
    max_ratio: float = DEFAULT_MAX_RATIO,
    min_pages: int = DEFAULT_MIN_PAGES,
) -> DataFrame:
    """Remove the host's `boilerplate_lines` from each page's `text`, and add `n_lines` and `dropped_lines`.

    Remaining lines are preserved byte for byte and in order. A page containing only boilerplate is retained with
    empty text. Null text stays null and has zero lines.

    Regardless of page count, a host has at most 1 / `max_ratio` times as many boilerplate lines as its average page
    has lines. The hashes can therefore be joined to the pages as one array, without shuffling individual page lines.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1.")
    hashes_by_host = (
        boilerplate_lines(pages, host, max_ratio, min_pages)
        .groupBy("host", "host_pages")
        .agg(F.sort_array(F.collect_list("line_hash")).alias("boilerplate"))
    )
    df = alias_to_placeholders(
        pages, host=host, original=F.col("text"), spread=F.xxhash64("doc_id")
    )
    df = skew_aware_left_join(
        df,
        materialize(hashes_by_host, "boilerplate"),
        ["host"],
        "host_pages",
        F.col("spread"),
    )

    def is_boilerplate(line_hash: Column) -> Column:
        return (
            F.get("boilerplate", count_at_most(F.col("boilerplate"), line_hash) - 1)
            == line_hash
        )

    def should_keep(line: Column) -> Column:
        return ~F.coalesce(let(_line_hash(line), is_boilerplate), F.lit(False))

    n_lines, n_kept = (
        F.coalesce(F.array_size(name), F.lit(0)) for name in ("lines", "kept")
    )
    cleaned = (
        df.withColumn("lines", _lines(F.col("original")))
        .withColumn("kept", F.filter("lines", should_keep))
        .withColumns(
            {
                "text": F.array_join("kept", "\n"),
                "n_lines": n_lines,
                "dropped_lines": n_lines - n_kept,
            }
        )
    )
    return restore_column_names(cleaned, pages, "text", "n_lines", "dropped_lines")


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    trimmed = F.trim(line, F.lit(_TRIM_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))
