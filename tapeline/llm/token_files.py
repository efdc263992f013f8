"""Read and write a corpus as binary files of Simple-8b encoded token ids, in ascending `doc_id` order.

Each file is a sequence of little-endian 64-bit integers:

| Section | Entries |
| --- | --- |
| words | The encoded token ids of all documents in the file, concatenated |
| block index | Word offsets, then token offsets, each with one entry per block plus an end offset |
| document index | Token offsets (one per document plus an end offset), then `doc_id`s, then null flags (1 if null) |
| footer | The word, block and document counts, then `MAGIC` |

The Parquet table `manifest` records the files and their order, and is written last. Each task attempt uses unique
file names, so orphan files from failed or speculative attempts never appear in the manifest.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm import simple8b
from tapeline.llm.columns import text_or_empty
from tapeline.llm.groups import with_bucketed_prefix_sum
from tapeline.llm.tasks import (
    bounded_slices,
    map_batches,
    lengths_to_offsets,
    text_slices,
)
from tapeline.llm.tokenizing import Vocabulary, to_binary_array, append_end_id
from tapeline.session import shuffle_partitions
from tapeline.sources import files
from tapeline.sources.workspace import materialize

MAGIC = int.from_bytes(b"TOKS8B01", "little")
DEFAULT_FILE_IDS = 1 << 27

_IDS_PER_READ = 1 << 20
_FILE_SCHEMA = "task long, part long, file string, documents long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    folder: str,
    file_ids: int = DEFAULT_FILE_IDS,
) -> DataFrame:
    """Tokenize each text, append `end_id`, write the token ids to a new folder and return the manifest.

    The manifest lists each `file` with its `documents` and `n_tokens` counts and its `start` offset in the global
    token stream. Files roll over shortly after reaching `file_ids` tokens, always at a document boundary. The folder
    can be on any file system supported by both Spark and Arrow.

    A null or empty text is stored as just `end_id`. Null `doc_id`s sort first. Duplicate rows are preserved, and rows
    with the same `doc_id` are ordered by text.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    files.make_folder(spark, folder)
    folder_uri = files.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
        )
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        for file_index, chunk in enumerate(chunks):
            file_name = f"tokens-{partition_id:06}-{file_index:04}-{attempt_id}.s8b"
            with closing(_FileWriter(f"{folder_uri}/{file_name}")) as writer:
                while chunk is not None:
                    writer.add(
                        chunk["doc_id"],
                        *append_end_id(*vocabulary.encode(chunk["text"]), end_id),
                    )
                    chunk = next(chunks, None) if writer.n_tokens < file_ids else None
                writer.finish()
            counts = {"documents": writer.documents, "n_tokens": writer.n_tokens}
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "task": partition_id,
                        "part": file_index,
                        "file": file_name,
                        **counts,
                    }
                ]
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    written_files = materialize(
        map_batches(sorted_texts, write_partition, _FILE_SCHEMA), "token_file_list"
    )
    manifest = with_bucketed_prefix_sum(
        written_files, [], F.col("task"), ["part"], F.col("n_tokens"), "start"
    )
    manifest.select("file", "documents", "n_tokens", "start").write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest, raising `FileNotFoundError` if the write did not complete."""
    if not files.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no complete set of token files.")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, `n_tokens` and `ids` (little-endian uint32)."""
    folder_uri = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with closing(TokenFile(f"{folder_uri}/{entry['file']}")) as token_file:
                for doc_slice in bounded_slices(
                    np.diff(token_file.doc_offsets), _IDS_PER_READ
                ):
                    offsets = token_file.doc_offsets[
                        doc_slice.start : doc_slice.stop + 1
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": token_file.doc_ids[doc_slice],
                            "start": offsets[:-1] + entry["start"],
                            "n_tokens": np.diff(offsets),
                            "ids": to_binary_array(
                                token_file.ids(offsets[0], offsets[-1]),
                                offsets - offsets[0],
                            ),
                        }
                    )

    return map_batches(
        read_manifest(spark, folder).repartition(shuffle_partitions(spark)),
        read_partition,
        _DOCUMENT_SCHEMA,
    )


class TokenFile:
    """Random-access token file reader for data loaders. Reads only the indexes and the requested blocks."""

    def __init__(self, uri: str):
        filesystem, path = fs.FileSystem.from_uri(uri)
        self._file = filesystem.open_input_file(path)
        n_entries = self._file.size() // 8
        n_words, n_blocks, n_docs, magic = (
            self._read(n_entries - 4, 4) if n_entries >= 4 else (0, 0, 0, 0)
        )
        if magic != MAGIC or n_entries != n_words + 2 * (n_blocks + 1) + 3 * n_docs + 5:
            self.close()
            raise ValueError(f"{uri} is not a complete token file.")
        section_offsets = np.cumsum([n_blocks + 1, n_blocks + 1, n_docs + 1, n_docs])
        indexes = np.split(
            self._read(n_words, n_entries - 4 - n_words), section_offsets
        )
        self._word_offsets, self._id_offsets, self.doc_offsets, doc_ids, is_null = (
            indexes
        )
        self.doc_ids = pa.array(doc_ids, mask=is_null > 0)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at offsets `[start, end)` within this file."""
        first_block = np.searchsorted(self._id_offsets, start, side="right") - 1
        block_slice = slice(first_block, np.searchsorted(self._id_offsets, end) + 1)
        word_offsets = self._word_offsets[block_slice]
        id_offsets = self._id_offsets[block_slice]
        words = self._read(word_offsets[0], word_offsets[-1] - word_offsets[0]).view(
            "<u8"
        )
        decoded = simple8b.decode(words, np.diff(word_offsets), np.diff(id_offsets))
        return decoded[start - id_offsets[0] : end - id_offsets[0]]

    def close(self) -> None:
        self._file.close()

    def _read(self, start: int, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * int(count), 8 * int(start)), "<i8")


class _FileWriter:
    """Streams encoded words to a file, buffering only the indexes until `finish` writes them."""

    def __init__(self, uri: str):
        filesystem, path = fs.FileSystem.from_uri(uri)
        self._stream = filesystem.open_output_stream(path)
        self._block_words = []
        self._block_values = []
        self._doc_lengths = []
        self._doc_ids = []
        self.documents = self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        words, block_word_counts, block_value_counts = simple8b.encode(token_ids)
        self._stream.write(words.astype("<u8", copy=False).data)
        self._block_words.append(block_word_counts)
        self._block_values.append(block_value_counts)
        self._doc_lengths.append(np.diff(offsets))
        # Copy the ids, since a zero-copy slice would keep the whole batch of texts in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self.documents += len(doc_ids)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        lengths = (self._block_words, self._block_values, self._doc_lengths)
        word_offsets, id_offsets, doc_offsets = (
            lengths_to_offsets(np.concatenate(chunks)) for chunks in lengths
        )
        doc_ids = pa.concat_arrays(self._doc_ids)
        doc_id_sections = (
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
        )
        footer = [word_offsets[-1], len(word_offsets) - 1, self.documents, MAGIC]
        sections = [word_offsets, id_offsets, doc_offsets, *doc_id_sections, footer]
        self._stream.write(np.concatenate(sections, dtype="<i8").data)

    def close(self) -> None:
        self._stream.close()
