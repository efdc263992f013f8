"""Token counting with a persistent cache, so each text is tokenized once per tokenizer version."""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.columns import (
    text_or_empty,
    alias_to_placeholders,
    restore_column_names,
)
from tapeline.llm.groups import skew_aware_left_join, broadcast_if_small
from tapeline.llm.tasks import map_batches, text_slices
from tapeline.llm.tokenizing import Vocabulary
from tapeline.sources import files
from tapeline.sources.workspace import materialize

_CACHE_ENTRY_SCHEMA = "digest binary, n_tokens long"


class TokenCountCache:
    """Token counts keyed by the text's SHA-256, stored as Parquet in `folder/tokenizer=VERSION/append=NAME`.

    An append becomes visible only once committed, so a failed run leaves the cache unchanged. Concurrent appends
    are safe: overlapping entries are identical and are deduplicated on lookup.
    """

    def __init__(self, spark: SparkSession, folder: str, vocabulary: Vocabulary):
        self.spark, self.vocabulary = spark, vocabulary
        self.folder = f"{folder}/tokenizer={vocabulary.version}"

    def entries(self) -> DataFrame:
        """Return every cached `digest` and its `n_tokens` for this tokenizer version."""
        committed_appends = files.partition_values_containing(
            self.spark, self.folder, "append", "_SUCCESS"
        )
        return self.spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(
            *[f"{self.folder}/append={name}" for name in committed_appends]
        )

    def count(self, docs: DataFrame, content: Column | str = "text") -> DataFrame:
        """Add `n_tokens`, first tokenizing and caching any distinct content missing from the cache.

        `content` is the column to hash and tokenize: the raw text, or the normalized form the model will see.
        Nulls are treated as empty strings. No other normalization is applied, since even one space can change the count.
        Duplicate rows each get a count without being tokenized again.
        """
        keyed_docs = alias_to_placeholders(
            docs, content=text_or_empty(content), spread=F.xxhash64("doc_id")
        )
        keyed_docs = keyed_docs.withColumn("digest", F.unhex(F.sha2("content", 256)))
        requested_digests = materialize(
            keyed_docs.groupBy("digest").agg(F.count("*").alias("members")),
            "wanted_digests",
        )

        cache_misses = materialize(
            requested_digests.select("digest").join(
                self.entries(), "digest", "left_anti"
            ),
            "missed_digests",
        )
        if not cache_misses.isEmpty():
            # Duplicates are dropped map-side before the shuffle. A small set of misses filters even earlier, at the scan.
            distinct_contents = keyed_docs.select("digest", "content").dropDuplicates(
                ["digest"]
            )
            self._append(
                distinct_contents.join(
                    broadcast_if_small(cache_misses), "digest", "left_semi"
                )
            )

        cached_counts = (
            self.entries().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
        )
        token_counts = materialize(
            requested_digests.join(cached_counts, "digest"), "token_counts"
        )
        return restore_column_names(
            skew_aware_left_join(
                keyed_docs, token_counts, ["digest"], "members", F.col("spread")
            ),
            docs,
            "n_tokens",
        )

    def _append(self, contents: DataFrame) -> None:
        vocabulary = self.vocabulary

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in text_slices(batch["content"]):
                    _, offsets = vocabulary.encode(batch["content"][row_slice])
                    yield pa.record_batch(
                        {
                            "digest": batch["digest"][row_slice],
                            "n_tokens": np.diff(offsets),
                        }
                    )

        map_batches(contents, count_tokens, _CACHE_ENTRY_SCHEMA).write.parquet(
            f"{self.folder}/append={uuid.uuid4().hex}"
        )
