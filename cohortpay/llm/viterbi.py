"""Viterbi decoding, batched over many sequences or block by block for one long sequence.

Costs are integer negative log probabilities, so their sums do not depend on the block boundaries.
``transitions`` has one row per state plus a final row for the start. ``emissions`` has one row per observation.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

START_STATE = -1
UNCONSTRAINED_STATE = -1


def decode(
    transitions: np.ndarray,
    emissions: np.ndarray,
    offsets: np.ndarray,
    prev_states: np.ndarray,
    end_states: np.ndarray,
) -> np.ndarray:
    """Return each sequence's minimum-cost path from ``prev_states`` to ``end_states``, which may be unconstrained."""
    path_costs, backpointers = _forward_pass(
        transitions, emissions, offsets, prev_states
    )
    state = np.where(
        end_states == UNCONSTRAINED_STATE, path_costs.argmin(axis=1), end_states
    )
    lengths = np.diff(offsets)
    path = np.empty(len(emissions), np.int64)
    for step in reversed(range(lengths.max())):
        active = np.flatnonzero(lengths > step)
        path[offsets[active] + step] = state[active]
        state[active] = backpointers[offsets[active] + step, state[active]]
    return path


def block_transition_costs(
    transitions: np.ndarray, emissions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each block's minimum cost from every preceding state, including the start, to every end state."""
    prev_states = (
        np.full(len(offsets) - 1, state) for state in range(len(transitions))
    )
    return np.stack(
        [
            _forward_pass(transitions, emissions, offsets, prev)[0]
            for prev in prev_states
        ],
        axis=1,
    )


def decode_block_end_states(block_costs: Iterable[np.ndarray]) -> list[int]:
    """Return each block's end state on the minimum-cost path, given ``block_transition_costs`` in block order."""
    block_costs = iter(block_costs)
    path_costs = next(block_costs)[START_STATE]
    backpointers = []
    for costs in block_costs:
        candidate_costs = path_costs[:, None] + costs[:START_STATE]
        path_costs = candidate_costs.min(axis=0)
        backpointers.append(candidate_costs.argmin(axis=0).astype(np.uint8).tobytes())
    states = [int(path_costs.argmin())]
    for pointers in reversed(backpointers):
        states.append(pointers[states[-1]])
    return states[::-1]


def _forward_pass(
    transitions: np.ndarray,
    emissions: np.ndarray,
    offsets: np.ndarray,
    prev_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum cost of ending each sequence in each state, and the backpointers for each step."""
    lengths = np.diff(offsets)
    path_costs = transitions[prev_states] + emissions[offsets[:-1]]
    backpointers = np.zeros(emissions.shape, np.uint8)
    for step in range(1, lengths.max()):
        active = np.flatnonzero(lengths > step)
        candidate_costs = path_costs[active, :, None] + transitions[:START_STATE]
        backpointers[offsets[active] + step] = candidate_costs.argmin(axis=1)
        path_costs[active] = (
            candidate_costs.min(axis=1) + emissions[offsets[active] + step]
        )
    return path_costs, backpointers
