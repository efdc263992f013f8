"""Map the n-th chunk of each length to a sequence and offset according to a packing plan.

Sequences are numbered in phases, each with an equal share of every pattern's repeats. Low-ranked chunks of every
length therefore go into early sequences, which approximately preserves chunk order without adding sequences.
"""

import numpy as np

from tapeline.llm.patterns import Pattern
from tapeline.llm.tasks import lengths_to_offsets

# Multiples of the golden ratio spread the remainder across phases when repeat counts do not divide evenly.
_GOLDEN_RATIO = (1 + 5**0.5) / 2


class PackingLayout:
    """Chunk placement lookup for a packing plan. Its size scales with the number of patterns, not chunks or phases."""

    def __init__(self, plan: list[tuple[Pattern, int]], n_phases: int = 1):
        if n_phases < 1:
            raise ValueError("phases must be 1 or more.")
        runs = []
        for pattern_index, (pattern, _) in enumerate(plan):
            offset = 0
            for length, count in pattern:
                runs.append((length, pattern_index, offset, count))
                offset += length * count
        self._lengths, self._patterns, self._offsets, self._copies = (
            np.array(sorted(runs), np.int32).reshape(-1, 4).T
        )
        self._repeats = np.array([repeats for _, repeats in plan], np.int64)
        self._phases = n_phases

    def places(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's sequence id and offset, given its length and zero-based rank within that length."""
        phase_repeats = self._shares()
        matching_runs = np.flatnonzero(np.isin(self._lengths, lengths))

        # A block holds the chunk slots of one pattern run in one phase. Each length's blocks are filled in phase order.
        phases, columns = np.nonzero(
            (phase_repeats > 0)[:, self._patterns[matching_runs]]
        )
        length_order = np.argsort(self._lengths[matching_runs[columns]], kind="stable")
        phases = phases[length_order]
        runs = matching_runs[columns[length_order]]
        flat_indices = phases * len(self._repeats) + self._patterns[runs]
        block_starts = lengths_to_offsets(
            phase_repeats.ravel()[flat_indices] * self._copies[runs]
        )

        slots = block_starts[np.searchsorted(self._lengths[runs], lengths)] + ranks
        block = np.searchsorted(block_starts, slots, side="right") - 1
        repeat_index, index_in_run = np.divmod(
            slots - block_starts[block], self._copies[runs[block]]
        )
        return (
            lengths_to_offsets(phase_repeats.ravel())[flat_indices[block]]
            + repeat_index,
            self._offsets[runs[block]] + index_in_run * lengths,
        )

    def _shares(self) -> np.ndarray:
        """Return each pattern's repeat count per phase, as a (phases, patterns) matrix."""
        shifts = (
            np.arange(len(self._repeats)) * _GOLDEN_RATIO % 1 * self._phases
        ).astype(np.int64)
        return np.diff(
            (np.arange(self._phases + 1)[:, None] * self._repeats + shifts)
            // self._phases,
            axis=0,
        )
