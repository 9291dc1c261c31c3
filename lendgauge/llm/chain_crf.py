"""The forward-backward algorithm of a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from dataclasses import dataclass

import numpy as np

from lendgauge.llm.arrays import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class Lattice:
    """Forward-backward messages for a batch of sequences, with one row per element and one column per label.

    Attributes:
        evidence: the exponentiated emission scores.
        forward, backward: the messages in each direction, with rows summing to 1. `forward` includes `evidence`.
        moves: the exponentiated transition scores, indexed by source label (row) and target label (column).
        places: each element's position within its sequence.
    """

    evidence: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    moves: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls, emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
    ) -> "Lattice":
        """Run forward-backward over a concatenated batch of complete sequences.

        Elements are packed by position, longest sequence first, so that one matrix product advances all sequences.
        """
        positions = concat_ranges(0, lengths)
        batch_sizes = np.bincount(positions, minlength=1)
        offsets = lengths_to_offsets(batch_sizes)
        packed_indices = offsets[positions] + np.repeat(
            np.argsort(np.argsort(-lengths)), lengths
        )

        def get_step_slices(position: int) -> tuple[slice, slice]:
            """Return the packed slices at `position - 1` and `position` for the sequences that reach `position`."""
            prev_start, start, end = offsets[position - 1 : position + 2].tolist()
            return slice(prev_start, prev_start + end - start), slice(start, end)

        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        exp_transitions = np.exp(transitions - transitions.max())
        packed_emissions = np.empty_like(exp_emissions)
        packed_emissions[packed_indices] = exp_emissions
        forward = _normalize_rows(packed_emissions)
        backward = np.ones_like(exp_emissions)
        for prev, curr in map(get_step_slices, range(1, len(batch_sizes))):
            forward[curr] = _normalize_rows(
                forward[prev] @ exp_transitions * packed_emissions[curr]
            )
        for prev, curr in map(get_step_slices, reversed(range(1, len(batch_sizes)))):
            backward[prev] = _normalize_rows(
                (backward[curr] * packed_emissions[curr]) @ exp_transitions.T
            )
        return cls(
            exp_emissions,
            forward.take(packed_indices, axis=0),
            backward.take(packed_indices, axis=0),
            exp_transitions,
            positions,
        )

    def marginals(self) -> np.ndarray:
        """Return each element's marginal label probabilities, given its full sequence."""
        return _normalize_rows(self.forward * self.backward)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels, summed over all sequences."""
        non_initial = np.flatnonzero(self.places)
        prev_forward = self.forward[non_initial - 1]
        weighted_backward = self.evidence[non_initial] * self.backward[non_initial]
        normalizers = (prev_forward @ self.moves * weighted_backward).sum(
            axis=1, keepdims=True
        )
        return self.moves * ((prev_forward / normalizers).T @ weighted_backward)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
