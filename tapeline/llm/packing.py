"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Only a histogram of chunk lengths is collected to the driver. The resulting plan maps the n-th chunk of each length
to a sequence and offset, so placement only requires ranking the chunks within each length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeline.llm.columns import (
    text_or_empty,
    alias_to_placeholders,
    restore_column_names,
)
from tapeline.llm.groups import hash_bucket, with_prefix_sum, with_bucketed_prefix_sum
from tapeline.llm.patterns import DEFAULT_MAX_DOCUMENTS, plan_packing_patterns
from tapeline.llm.seating import PackingLayout
from tapeline.llm.tasks import map_batches, prepare_workers, run_indices, text_slices
from tapeline.llm.tokenizing import Vocabulary, to_binary_array, append_end_id
from tapeline.sources.workspace import materialize

DEFAULT_PHASES = 32


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    **passthrough: Column,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into chunks of `capacity` tokens. The last may be shorter.

    Each chunk has a `doc_id`, a chunk index (`piece`), a `start` offset in the document, a `length`, and token `ids`
    encoded as little-endian uint32. Null or empty text yields one chunk containing only the end id. Duplicate rows
    are chunked independently. `passthrough` columns, such as the document's position in a mix, are copied to each
    chunk under their keyword names.
    """
    passthrough_names = list(passthrough)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            ids, offsets = append_end_id(*vocabulary.encode(sub_batch["text"]), end_id)
            counts = -(-np.diff(offsets) // capacity)
            doc_indices, chunk_indices = np.repeat(
                np.arange(len(sub_batch)), counts
            ), run_indices(np.zeros_like(counts), counts)
            bounds = np.append(
                offsets[doc_indices] + chunk_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": to_binary_array(ids, bounds),
                    **{
                        name: sub_batch[name].take(doc_indices)
                        for name in passthrough_names
                    },
                }
            )

    columns = {
        "doc_id": F.col("doc_id").cast("long"),
        "text": text_or_empty(),
        **passthrough,
    }
    texts = docs.select(*[value.alias(name) for name, value in columns.items()])
    chunk_schema = StructType.fromDDL(
        "doc_id long, piece int, start long, length long, ids binary"
    )
    return map_batches(
        texts,
        chunk_batches,
        StructType([*chunk_schema, *(texts.schema[name] for name in passthrough)]),
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    max_documents: int = DEFAULT_MAX_DOCUMENTS,
    order: Column | None = None,
    n_phases: int = DEFAULT_PHASES,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence. Both start at 0 and leave no gaps.

    Chunks must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises a ValueError.
    Fitted patterns hold at most `max_documents` chunks, while sequences of residual chunks have no such limit.
    Chunks of equal length are placed in order of a hash of their id, so reruns are deterministic. Duplicate rows
    are placed separately.

    If `order` is given, chunks are placed in that order (nulls first), and sequences are numbered in `n_phases`
    phases that follow it. This does not change the sequence count. Ordering is approximate and improves as more
    chunks share each length.
    """
    spark = chunks.sparkSession
    helper_columns = {
        "length": F.col("length").cast("long"),
        "draw": F.xxhash64("doc_id", "piece"),
    }
    if order is not None:
        helper_columns["order"] = order
    df = materialize(alias_to_placeholders(chunks, **helper_columns), "pieces")
    is_valid = F.col("length").between(1, capacity)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        df.groupBy(F.when(is_valid, F.col("length")).otherwise(0)).count().collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}.")

    if order is None:
        ranked = with_bucketed_prefix_sum(
            df,
            ["length"],
            hash_bucket(spark, F.col("draw")),
            ["draw"],
            F.lit(1),
            "rank",
        )
    else:
        ranked = with_prefix_sum(
            df, ["order", "draw"], F.lit(1), "rank", keys=["length"]
        )
    prepare_workers(spark)
    layout = PackingLayout(
        plan_packing_patterns(histogram, max_documents),
        1 if order is None else n_phases,
    )
    packed_chunks = ranked.withColumn("place", _chunk_placement(layout))
    return restore_column_names(
        packed_chunks.select("*", "place.*"), chunks, "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate chunk `ids` into one row per `sequence_id`, along with the chunks' `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("members"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )


def _chunk_placement(layout: PackingLayout) -> Column:
    """Look up a chunk's `sequence_id` and `offset` from its `length` and its `rank` among chunks of that length."""

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_placements(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        placements = layout.places(lengths.to_numpy(), ranks.to_numpy())
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    return lookup_placements("length", "rank")
