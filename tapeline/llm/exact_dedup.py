"""Exact deduplication by a 128-bit content hash, with every match confirmed byte for byte."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.columns import (
    WHITESPACE_CHARS,
    text_or_empty,
    alias_to_placeholders,
    restore_column_names,
)
from tapeline.llm.groups import skew_aware_left_join
from tapeline.sources.workspace import materialize


def normalize_whitespace(text: Column | str = "text") -> Column:
    """Collapse each run of whitespace to a single space, treating null as an empty string."""
    # The pattern skips single spaces, which avoids most replacements.
    return F.regexp_replace(
        text_or_empty(text),
        rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))",
        " ",
    )


def content_hash(content: Column) -> Column:
    """Return the 128-bit MD5 digest. Collisions can be crafted, so equal hashes do not guarantee equal content."""
    return F.unhex(F.md5(content))


def mark_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    hasher: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """Group documents by content and add `keep_id` (the group's smallest `doc_id`), `group_size` and `kept`.

    `content` defaults to `normalize_whitespace()`. Null content is treated as empty. Duplicate rows each count towards
    `group_size` and get the same result. Null ids sort last, so they are kept only if the group has no non-null id.

    The first pass groups only hashes and ids. Documents that share a hash are then grouped by content with map-side
    aggregation, so even heavily duplicated text is shuffled only once per task. On a hash collision, the distinct
    contents are stored with the hash and each document is matched to its group by content.
    """
    content = normalize_whitespace() if content is None else text_or_empty(content)
    hashed = alias_to_placeholders(
        docs, doc_id=F.col("doc_id"), content=content
    ).withColumn("hash", hasher(F.col("content")))
    salt_hash = F.xxhash64("doc_id")

    shared_hashes = (
        hashed.groupBy("hash")
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    candidates = skew_aware_left_join(
        hashed,
        materialize(shared_hashes, "shared_hashes"),
        ["hash"],
        "members",
        salt_hash,
    )
    groups = (
        candidates.filter(F.col("members").isNotNull())
        .groupBy("hash", "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    by_hash = groups.groupBy("hash").agg(
        F.collect_list(F.struct("content", "keep_id", "group_size")).alias("found")
    )
    group_lookup = by_hash.select(
        "hash",
        F.when(F.size("found") > 1, F.col("found.content")).alias("rivals"),
        F.col("found.keep_id").alias("keep_ids"),
        F.col("found.group_size").alias("group_sizes"),
        F.aggregate(
            "found.group_size", F.lit(0).cast("long"), lambda total, size: total + size
        ).alias("members"),
    )
    group_lookup = materialize(group_lookup, "copy_groups")
    joined = skew_aware_left_join(hashed, group_lookup, ["hash"], "members", salt_hash)

    # Reference `content` only if there was a hash collision, so it can otherwise be pruned from the join.
    group_index = F.lit(0)
    if not group_lookup.filter(F.col("rivals").isNotNull()).isEmpty():
        group_index = F.coalesce(
            F.array_position("rivals", F.col("content")) - 1, group_index
        ).cast("int")
    is_unique = F.col("members").isNull()
    marked = joined.withColumns(
        {
            "keep_id": F.when(is_unique, F.col("doc_id")).otherwise(
                F.get("keep_ids", group_index)
            ),
            "group_size": F.when(is_unique, F.lit(1)).otherwise(
                F.get("group_sizes", group_index)
            ),
        }
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return restore_column_names(marked, docs, "keep_id", "group_size", "kept")
