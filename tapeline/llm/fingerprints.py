"""FracMinHash (scaled MinHash) document sketches, implemented entirely as column expressions.

A sketch is the sorted set of shingle hashes that fall in the lowest 1 / `scale` of the unsigned hash range.
Its size grows with the document, and each shingle is sampled independently of the rest of the text. The sketch of
a union is therefore the union of the sketches, and sketches can estimate both containment of a short text in a long
one and similarity between texts of equal size. Sketches are comparable only with the same scale and shingle length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.columns import (
    let,
    shingle_hashes,
    text_or_empty,
    alias_to_placeholders,
    restore_column_names,
)

DEFAULT_SCALE = 4
DEFAULT_SHINGLE_WORDS = 5


def sketch(
    text: Column | str,
    scale: int = DEFAULT_SCALE,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
) -> Column:
    """Compute the sketch of the full text. It is empty for null or blank text and may be empty for very short text."""
    sampled_hashes = downsample_sketch(
        shingle_hashes(text_or_empty(text), shingle_words), scale
    )
    return F.sort_array(F.array_distinct(sampled_hashes))


def with_sketch(
    docs: DataFrame,
    scale: int = DEFAULT_SCALE,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
) -> DataFrame:
    """Add a `sketch` column without a shuffle. Identical texts produce identical sketches."""
    return restore_column_names(
        alias_to_placeholders(docs, sketch=sketch("text", scale, shingle_words)),
        docs,
        "sketch",
    )


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Keep the hashes below the threshold for `scale`. An existing sketch can be downsampled without its text."""
    if scale < 1:
        raise ValueError("scale must be 1 or more.")
    return (
        hashes
        if scale == 1
        else F.filter(hashes, lambda value: value.between(0, 2**64 // scale - 1))
    )


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def merge_sketches_by_group(sketches: DataFrame, group: Column) -> DataFrame:
    """Merge sketches by `group`, returning one row per `hash` because a large group's sketch would not fit in a row."""
    return sketches.select(
        group.alias("group"), F.explode("sketch").alias("hash")
    ).distinct()


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of shingles in `query` that also occur in `reference`. Return 0 if `query` is empty."""
    return F.size(F.array_intersect(query, reference)) / F.greatest(
        F.size(query), F.lit(1)
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two documents' shingles. Return 1 for identical sketches, even empty ones."""
    overlap = F.size(F.array_intersect(left, right))
    return let(
        overlap,
        lambda size: F.coalesce(
            F.try_divide(size, F.size(left) + F.size(right) - size), F.lit(1.0)
        ),
    )


def to_hex(hashes: Column) -> Column:
    """Serialize a sketch as a string of 16 lower-case hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def from_hex(hex_string: Column) -> Column:
    """Deserialize a sketch encoded by `to_hex`."""

    def parse_hash(digits: Column) -> Column:
        high, low = (
            F.conv(F.substring(digits, start, 8), 16, 10).cast("long")
            for start in (1, 9)
        )
        return F.shiftleft(high, 32).bitwiseOR(low)

    return F.transform(F.regexp_extract_all(hex_string, F.lit(".{16}"), 0), parse_hash)
