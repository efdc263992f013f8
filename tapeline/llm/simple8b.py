"""Simple-8b encoding of unsigned integers into 64-bit words, vectorized across blocks.

The top 4 bits of a word are a selector giving the count and bit width of the values packed into the other 60, with
the first value in the lowest bits. A value wider than 60 bits takes two words: an escape word holding its top 4 bits,
then a single-value word holding the rest. Words never span blocks, so each block can be decoded independently.
The last word of a block may be zero-padded.
"""

import numpy as np

from tapeline.llm.tasks import lengths_to_offsets

BLOCK_VALUES = 512

# Values per word and bits per value for each selector. The first encodes a run of zeros; the last is the escape.
COUNTS = (120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0)
WIDTHS = (0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 4)

_SINGLE, _ESCAPE = 14, 15
_PAYLOAD_BITS = np.uint64(60)
_COUNT_BY_SELECTOR = np.array(COUNTS)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode unsigned integers and return the packed words, per-block word counts and per-block value counts."""
    block_starts = np.arange(0, len(values), BLOCK_VALUES)
    block_value_counts = np.minimum(len(values) - block_starts, BLOCK_VALUES)
    # Zero-pad every block so that no word extends into the next one.
    blocks = np.zeros((len(block_starts), BLOCK_VALUES + COUNTS[0]), values.dtype)
    n_full_blocks = len(values) // BLOCK_VALUES
    blocks[:n_full_blocks, :BLOCK_VALUES] = values[
        : n_full_blocks * BLOCK_VALUES
    ].reshape(n_full_blocks, BLOCK_VALUES)
    blocks[n_full_blocks:, : len(values) % BLOCK_VALUES] = values[
        n_full_blocks * BLOCK_VALUES :
    ]
    padded = blocks.ravel()
    padded_block_starts = np.arange(len(blocks)) * blocks.shape[1]

    best_selectors = _densest_selectors(padded)
    starts = _word_starts(
        best_selectors, padded_block_starts, padded_block_starts + block_value_counts
    )
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector, word_indices in _group_by_selector(selectors):
        positions = starts[word_indices]
        width = WIDTHS[selector]
        payload = np.zeros(len(word_indices), np.uint64)
        for lane in range(COUNTS[selector]):
            payload |= padded[positions + lane].astype(np.uint64) << np.uint64(
                lane * width
            )
        words[word_indices] |= payload & _mask(60)

    single_value_indices = np.flatnonzero(selectors == _SINGLE)
    high_bits = padded[starts[single_value_indices]].astype(np.uint64) >> _PAYLOAD_BITS
    if high_bits.any():
        overflow_indices = single_value_indices[high_bits > 0]
        words = np.insert(
            words,
            overflow_indices,
            (np.uint64(_ESCAPE) << _PAYLOAD_BITS) | high_bits[high_bits > 0],
        )
        starts = np.insert(starts, overflow_indices, starts[overflow_indices])
    return (
        words,
        np.diff(np.searchsorted(starts, padded_block_starts), append=len(words)),
        block_value_counts,
    )


def decode(
    words: np.ndarray, block_word_counts: np.ndarray, block_value_counts: np.ndarray
) -> np.ndarray:
    """Decode complete blocks in the format returned by `encode`."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(_COUNT_BY_SELECTOR[selectors])
    block_offsets = (
        starts[lengths_to_offsets(block_word_counts)]
        if block_word_counts.sum() == len(words)
        else None
    )
    if block_offsets is None or (np.diff(block_offsets) < block_value_counts).any():
        raise ValueError("The words do not hold the blocks that their index describes.")

    padded = np.zeros(starts[-1], np.uint64)
    for selector, word_indices in _group_by_selector(selectors):
        positions = starts[word_indices]
        payload = words[word_indices]
        width = WIDTHS[selector]
        for lane in range(COUNTS[selector]):
            padded[positions + lane] = (payload >> np.uint64(lane * width)) & _mask(
                width
            )
    escape_indices = np.flatnonzero(selectors == _ESCAPE)
    padded[starts[escape_indices]] |= words[escape_indices] << _PAYLOAD_BITS

    run_lengths = np.column_stack(
        [block_value_counts, np.diff(block_offsets) - block_value_counts]
    ).ravel()
    return padded[
        np.repeat(np.tile([True, False], len(block_value_counts)), run_lengths)
    ]


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values starting at each position.

    If a selector fits, so does every later one, so the best is found by counting the selectors that fit.
    """
    best_selectors = np.full(len(values), _SINGLE, np.uint8)
    for selector in reversed(range(_SINGLE)):
        fits = values <= min((1 << WIDTHS[selector]) - 1, np.iinfo(values.dtype).max)
        window_size = 1
        while window_size < COUNTS[selector]:
            step = min(window_size, COUNTS[selector] - window_size)
            fits = fits[:-step] & fits[step:]
            window_size = window_size + step
        best_selectors[: len(fits)] -= fits
    return best_selectors


def _word_starts(
    best_selectors: np.ndarray, positions: np.ndarray, block_ends: np.ndarray
) -> np.ndarray:
    """Return the start position of each word under greedy packing, advancing all blocks one word per iteration."""
    is_start = np.zeros(len(best_selectors), bool)
    while len(positions):
        is_start[positions] = True
        positions = positions + _COUNT_BY_SELECTOR[best_selectors[positions]]
        is_active = positions < block_ends
        positions = positions[is_active]
        block_ends = block_ends[is_active]
    return np.flatnonzero(is_start)


def _group_by_selector(selectors: np.ndarray):
    """Yield `(selector, word_indices)` for each selector in use, excluding the zero-run and escape selectors."""
    for selector in range(1, _ESCAPE):
        word_indices = np.flatnonzero(selectors == selector)
        if len(word_indices):
            yield selector, word_indices


def _mask(width: int) -> np.uint64:
    return np.uint64((1 << width) - 1)
