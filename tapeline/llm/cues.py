"""Feature extraction for text classification: whole words, plus prefixes that act as stems.

A term (or cue) is a prefix of a lower-cased word, or the whole word with a trailing space: "insul" or "insult ".
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapeline.llm.tasks import text_bytes

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

# Longer words are represented only by their prefixes, which bounds the model size.
_MAX_WORD_LENGTH = 40

# Byte translation table that maps non-alphanumeric ASCII characters to spaces.
_WORD_BYTES = np.array(
    [code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class TermCounts:
    """Sparse document-term matrix in coordinate (COO) format.

    Term `cues[i]` occurs `counts[i]` times in document `texts[i]`. `sizes` holds each document's word count.
    """

    texts: np.ndarray
    cues: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray


def document_frequencies(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary of `texts` and the document frequency of each term."""
    doc_indices, words = _words(texts)
    vocab = pc.unique(pa.chunked_array(_extract_terms(words.dictionary))).drop_null()
    return vocab.cast(pa.string()), np.bincount(
        _build_term_counts(doc_indices, words, vocab, len(texts)).cues,
        minlength=len(vocab),
    )


def count_terms(texts: pa.Array, vocab: pa.Array) -> TermCounts:
    """Count the occurrences of each vocabulary term in each document."""
    return _build_term_counts(*_words(texts), vocab.cast(pa.large_string()), len(texts))


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Tokenize `texts` into parallel arrays of document indices and dictionary-encoded words."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(_WORD_BYTES[data])]
    tokens = pc.utf8_split_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
    is_word = pc.greater(pc.binary_length(tokens.values), 0)
    return (
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
        tokens.values.filter(is_word).dictionary_encode(),
    )


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return one array of whole-word terms and one per stem length, with null where a word is too long or short."""
    lengths = pc.utf8_length(words)
    whole_words = pc.utf8_replace_slice(words, _MAX_WORD_LENGTH, _MAX_WORD_LENGTH, " ")
    stems = [
        pc.if_else(pc.less(lengths, n), None, pc.utf8_slice_codeunits(words, 0, n))
        for n in _STEM_LENGTHS
    ]
    return [
        pc.if_else(pc.less_equal(lengths, _MAX_WORD_LENGTH), whole_words, None),
        *stems,
    ]


def _build_term_counts(
    doc_indices: np.ndarray, words: pa.DictionaryArray, vocab: pa.Array, n_docs: int
) -> TermCounts:
    word_ids = words.indices.to_numpy()
    n_columns = max(len(vocab), 1)
    flat_indices = [np.zeros(0, np.int64)]
    term_ids = (
        pc.index_in(pa.concat_arrays(_extract_terms(words.dictionary)), vocab)
        .fill_null(-1)
        .to_numpy()
    )
    for word_to_term in term_ids.reshape(len(_STEM_LENGTHS) + 1, -1):
        matches = np.flatnonzero((word_to_term >= 0)[word_ids])
        flat_indices.append(
            doc_indices[matches] * n_columns + word_to_term[word_ids[matches]]
        )
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return TermCounts(
        *np.divmod(unique_indices, n_columns),
        counts,
        np.bincount(doc_indices, minlength=n_docs)
    )
