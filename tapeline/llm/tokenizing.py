"""Encode full texts as token ids using a `tokenizers` or `sentencepiece` tokenizer file."""

import hashlib
import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tapeline.llm.tasks import text_bytes

# Pre-tokenizer patterns for byte-level and end-of-word BPE vocabularies. No match extends from a visible character
# into whitespace or from a letter into punctuation, and no match depends on the preceding text.
_WORD_PATTERNS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_WHITESPACE_MARKERS = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

# Size limits for each worker's word cache.
_MEMO_WORDS = 1_000_000
_WORD_CACHE_BYTES = 32 << 20

_WORDS_PER_CALL = 2_000
_ID_LIST_TYPE = pa.list_(pa.uint32())


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the job so that executors do not need a local copy."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str, folder: str | None = None) -> "Vocabulary":
        """Load a `.json` or `.model` file. Relative paths resolve against `folder` (default `$TOKENIZER_DIR`)."""
        file_path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), path)
        library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
        if file_path.suffix not in library_by_suffix:
            raise ValueError(
                f"A tokenizer file must end in one of {sorted(library_by_suffix)}: {file_path}"
            )
        return cls(library_by_suffix[file_path.suffix], file_path.read_bytes())

    @property
    def version(self) -> str:
        """A hash of everything that determines the token ids: the file contents and the library version."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. `texts` must not contain nulls.

        No special tokens are added, and nothing is truncated or padded. Special tokens already in a text get the
        library's default handling.
        """
        ids, offsets = _get_cached_encoder(self).encode(texts)
        return ids, offsets.astype(np.int64)


def append_end_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each text in the output of `Vocabulary.encode` and adjust the offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive offsets into one binary value, as little-endian uint32."""
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@lru_cache(maxsize=1)
def _get_cached_encoder(vocabulary: Vocabulary) -> "_TextEncoder | _WordEncoder":
    """Return an encoder cached per worker process, so that tasks share the parsed tokenizer and the word cache."""
    if vocabulary.library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
        return _TextEncoder(lambda texts: processor.encode(texts, num_threads=1))

    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return (
        _CachingWordEncoder(encode_batch)
        if supports_wordwise_encoding(json.loads(vocabulary.content))
        else _TextEncoder(encode_batch)
    )


def supports_wordwise_encoding(config: dict) -> bool:
    """Return whether the tokenizer config guarantees that splitting a text at `word_starts` preserves its token ids."""
    normalizers = _get_stage_steps(config.get("normalizer"), "normalizers")
    pre_tokenizers = _get_stage_steps(config.get("pre_tokenizer"), "pretokenizers")

    def is_word_splitter(step: dict) -> bool:
        if step["type"] == "Split":
            return (
                step["pattern"].get("Regex") in _WORD_PATTERNS
                and step["behavior"] == "Removed"
                and step["invert"]
            )
        return is_byte_level_without_prefix(step) and step.get("use_regex", True)

    def is_byte_level_without_prefix(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def is_split_safe(token: dict) -> bool:
        is_literal = not any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        return (
            is_literal
            and not word_starts(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
        )

    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and bool(pre_tokenizers)
        and is_word_splitter(pre_tokenizers[0])
        and all(is_byte_level_without_prefix(step) for step in pre_tokenizers[1:])
        and all(is_split_safe(token) for token in config.get("added_tokens", []))
        and not config["model"].get("dropout")
    )


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word boundaries in UTF-8 bytes.

    A boundary is a space or newline after a visible character, or a period or comma after an ASCII letter.
    """
    current, previous = data[1:], data[:-1]
    is_whitespace_boundary = (previous > 0x20) & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    for marker in _MULTIBYTE_WHITESPACE_MARKERS:
        is_whitespace_boundary[1:] &= data[:-2] != marker
    is_punctuation_boundary = ((previous | 0x20) - np.uint8(ord("a")) < 26) & (
        (current == ord(".")) | (current == ord(","))
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1 : len(data)] = is_whitespace_boundary | is_punctuation_boundary
    return is_word_start


def _get_stage_steps(stage: dict | None, members: str) -> list[dict]:
    return (
        []
        if stage is None
        else stage[members] if stage["type"] == "Sequence" else [stage]
    )


class _TextEncoder:
    """Passes each text to the tokenizer unchanged."""

    def __init__(self, encode_batch):
        self._encode = encode_batch

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = pa.array(self._encode(texts.to_pylist()), _ID_LIST_TYPE)
        return ids.values.to_numpy(), ids.offsets.to_numpy()


class _CachingWordEncoder:
    """Encodes texts word by word from a cache, calling the tokenizer only on cache misses.

    Most words in a corpus are repeats, so this is many times faster than tokenizing full texts and gives the same ids.
    """

    def __init__(self, encode_batch):
        self._encode = encode_batch
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)
        self._uses = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = text_bytes(texts)
        is_word_start = word_starts(data)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        cache_indices = self._learn(words.dictionary)
        ids = self._ids.take(cache_indices).take(words.indices)
        self._forget()
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, tokenizing and caching any misses. `words` must be distinct."""
        input_indices = pc.index_in(self._words, words)
        hit_indices = pc.indices_nonzero(input_indices.is_valid()).to_numpy()
        self._uses[hit_indices] += 1
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = hit_indices

        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words[start : start + _WORDS_PER_CALL].to_pylist()
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                *(pa.array(self._encode(batch), _ID_LIST_TYPE) for batch in batches),
            ]
        )
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        self._uses = np.pad(self._uses, (0, len(new_words)))
        return cache_indices

    def _forget(self) -> None:
        """Evict the least frequently used half of the cache until it fits. Hit counts decay to track corpus drift."""
        while (
            len(self._words) > _MEMO_WORDS
            or self._words.nbytes + self._ids.nbytes > _WORD_CACHE_BYTES
        ):
            retained_indices = np.argsort(self._uses, kind="stable")[
                len(self._uses) // 2 + 1 :
            ]
            self._words, self._ids, self._uses = (
                self._words.take(retained_indices),
                self._ids.take(retained_indices),
                self._uses[retained_indices] // 2,
            )
