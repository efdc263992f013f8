"""Read files that each contain one JSON array, of any size or formatting, as one row per element.

Spark splits the files into blocks. In the first pass, a task cannot know whether a chunk starts inside a string, so it
summarizes both cases. Prefix sums over these summaries then give each chunk's actual string state, nesting depth and
first element index. The second pass splits the chunks at top-level commas, also in parallel.
"""

from collections.abc import Iterator
from itertools import count, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapeline.functions.strict_json import is_json
from tapeline.operators.joins import broadcast_if_small
from tapeline.sources import files
from tapeline.sources.workers import ship_package_to_executors
from tapeline.sources.workspace import materialize

# This delimiter keeps records short: it is frequent regardless of formatting and never part of an escape sequence.
_RECORD_END = b"}"
_JSON_WHITESPACE = b" \t\r\n"

_CHUNK_KEY = ["file", "block", "chunk"]
_CHUNK_SUMMARY_TYPE = pa.struct(
    dict.fromkeys(["depth_change", "comma_level", "commas"], pa.int64())
)
_CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(
            ["block", "chunk", "file_size", "length", "quotes"], pa.int64()
        ),
        "text": pa.binary(),
        "if_outside": _CHUNK_SUMMARY_TYPE,
        "if_inside": _CHUNK_SUMMARY_TYPE,
    }
)
_FRAGMENT_SCHEMA = "file string, block long, chunk long, element_no long, text binary, is_whole boolean"

_DEPTH_STEPS = np.zeros(256, np.int8)
_DEPTH_STEPS[list(b"[{")], _DEPTH_STEPS[list(b"]}")] = 1, -1


def read_elements(
    spark: SparkSession, path: str, file_filter: Column | None = None
) -> DataFrame:
    """Read each array element in a file or directory tree as `file`, zero-based `element_no` and JSON `text`.

    `file_filter` is a predicate on the `file` URI column. As usual in Spark, names starting with a dot or underscore
    are ignored. If a file is not exactly one complete JSON array, the read fails with an error naming that file.
    """
    ship_package_to_executors(spark)
    source = spark.read.options(
        recursiveFileLookup=True, lineSep=_RECORD_END.decode()
    ).text(path)
    for file in source.inputFiles():
        if files.file_size(spark, unquote(file)) == 0:
            raise ValueError(_invalid_array_message(file))
    metadata_fields = {
        "file": "file_path",
        "block": "file_block_start",
        "file_size": "file_size",
    }
    columns = [
        F.col(f"_metadata.{field}").alias(name)
        for name, field in metadata_fields.items()
    ]
    records = source.select(*columns, F.col("value").cast("binary")).where(
        F.lit(True) if file_filter is None else file_filter
    )
    # Block boundaries depend on the input splits, so both passes must use the same materialized scan.
    chunks = materialize(
        records.mapInArrow(_summarize_chunks, from_arrow_schema(_CHUNK_SCHEMA)),
        "json_chunks",
    )
    states = materialize(_compute_initial_states(chunks), "json_chunk_states")
    chunks_with_state = chunks.select(*_CHUNK_KEY, "text").join(
        broadcast_if_small(states), _CHUNK_KEY
    )
    fragments = chunks_with_state.mapInArrow(
        _split_chunks, _FRAGMENT_SCHEMA
    ).withColumn("text", F.col("text").cast("string"))

    sorted_texts = F.sort_array(F.collect_list(F.struct("block", "chunk", "text")))[
        "text"
    ]
    merged = (
        fragments.where("NOT is_whole")
        .groupBy("file", "element_no")
        .agg(F.array_join(sorted_texts, "").alias("text"))
    )
    elements = fragments.where("is_whole").select(*merged.columns).unionByName(merged)
    parse_error = F.raise_error(F.format_string(_invalid_array_message("%s"), "file"))
    trimmed = F.trim(F.col("text"), F.lit(_JSON_WHITESPACE.decode()))
    return elements.withColumn(
        "text", F.when(is_json(elements, "text"), trimmed).otherwise(parse_error)
    )


def _invalid_array_message(file: str) -> str:
    return f"{file} is not one whole JSON array."


def _compute_initial_states(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's initial parser state from earlier summaries in its file, without shuffling the text."""
    file_window = Window.partitionBy("file").orderBy("block", "chunk")

    def sum_preceding(column: Column) -> Column:
        return F.coalesce(
            F.sum(column).over(file_window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    summary = F.when(F.col("in_string"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    separator_count = F.when(
        F.col("depth") + summary["comma_level"] == 1, summary["commas"]
    )
    return (
        chunks.withColumn("in_string", sum_preceding(F.col("quotes")) % 2 == 1)
        .withColumn("depth", sum_preceding(summary["depth_change"]))
        .select(
            *_CHUNK_KEY,
            "in_string",
            "depth",
            sum_preceding(separator_count).alias("first_element"),
            F.lag("chunk").over(file_window).isNull().alias("opens_file"),
            F.lead("chunk").over(file_window).isNull().alias("ends_file"),
            (F.sum("length").over(file_window) == F.col("file_size")).alias(
                "ends_in_brace"
            ),
        )
    )


def _summarize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's records into one chunk per file block, and summarize each chunk."""
    chunk_ids = count()
    for batch in batches:
        is_boundary = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "block")
            )
        )
        for start, end in pairwise(
            [0, *(pc.indices_nonzero(is_boundary).to_numpy() + 1).tolist(), len(batch)]
        ):
            text = _RECORD_END.join([*batch["value"][start:end].to_pylist(), b""])
            data = np.frombuffer(text, np.uint8)
            quote_parity = _quote_parity_mask(text)
            chunk = {
                **{
                    name: batch[name][start].as_py()
                    for name in ("file", "block", "file_size")
                },
                "chunk": next(chunk_ids),
                "length": len(text),
                "quotes": int(quote_parity[-1]),
                "text": text,
                "if_outside": _summarize_chunk(data, quote_parity),
                "if_inside": _summarize_chunk(data, ~quote_parity),
            }
            yield pa.RecordBatch.from_pylist([chunk], _CHUNK_SCHEMA)


def _summarize_chunk(data: np.ndarray, in_string: np.ndarray) -> dict[str, int]:
    """Return the net depth change, and the depth and count of the shallowest commas (only these can be top-level)."""
    depths, comma_offsets = _scan_structure(data, in_string)
    comma_depths, counts = np.unique(depths[comma_offsets], return_counts=True)
    min_comma_depth, comma_count = (
        (int(comma_depths[0]), int(counts[0])) if len(comma_offsets) else (0, 0)
    )
    return {
        "depth_change": int(depths[-1]),
        "comma_level": min_comma_depth,
        "commas": comma_count,
    }


def _split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split chunks at top-level commas. A chunk's first and last fragments may be partial elements."""
    for chunk in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        text, start_depth = (
            _strip_outer_brackets(chunk),
            chunk["depth"] + chunk["opens_file"],
        )
        # Pad with a space so that even empty text has a final parser state.
        in_string = _quote_parity_mask(text + b" ") ^ chunk["in_string"]
        depths, comma_offsets = _scan_structure(
            np.frombuffer(text + b" ", np.uint8), in_string
        )
        if (
            start_depth + depths.min() < 1
            or chunk["ends_file"]
            and (in_string[-1] or start_depth + depths[-1] != 1)
        ):
            raise ValueError(_invalid_array_message(chunk["file"]))
        if (
            chunk["opens_file"]
            and chunk["ends_file"]
            and not text.strip(_JSON_WHITESPACE)
        ):
            continue
        split_offsets = [
            -1,
            *comma_offsets[start_depth + depths[comma_offsets] == 1].tolist(),
            len(text),
        ]
        fragments = [text[start + 1 : end] for start, end in pairwise(split_offsets)]
        is_complete = np.ones(len(fragments), bool)
        is_complete[0] &= chunk["opens_file"]
        is_complete[-1] &= chunk["ends_file"]
        key_columns = {
            name: pa.repeat(chunk[name], len(fragments)) for name in _CHUNK_KEY
        }
        element_ids = chunk["first_element"] + np.arange(len(fragments))
        yield pa.record_batch(
            {
                **key_columns,
                "element_no": element_ids,
                "text": fragments,
                "is_whole": is_complete,
            }
        )


def _strip_outer_brackets(chunk: dict) -> bytes:
    """Return a chunk's text without the outer brackets, which must be the file's first and last tokens."""
    text = chunk["text"]
    if chunk["ends_file"]:
        text = (
            text if chunk["ends_in_brace"] else text.removesuffix(_RECORD_END)
        ).rstrip(_JSON_WHITESPACE)
        if not text.endswith(b"]"):
            raise ValueError(_invalid_array_message(chunk["file"]))
        text = text[:-1]
    if chunk["opens_file"]:
        text = text.lstrip(_JSON_WHITESPACE)
        if not text.startswith(b"["):
            raise ValueError(_invalid_array_message(chunk["file"]))
        text = text[1:]
    return text


def _quote_parity_mask(text: bytes) -> np.ndarray:
    """Return a per-byte mask that is true where the running count of unescaped quotes is odd."""
    masked_text = text.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
    return np.logical_xor.accumulate(np.frombuffer(masked_text, np.uint8) == ord('"'))


def _scan_structure(
    data: np.ndarray, in_string: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk-relative nesting depth after each byte, and the offsets of commas outside strings."""
    depths = np.cumsum(np.where(in_string, 0, _DEPTH_STEPS[data]), dtype=np.int32)
    return depths, np.flatnonzero((data == ord(",")) & ~in_string)
