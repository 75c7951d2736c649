"""Weighted backoff automaton for an n-gram model, restricted to the states reachable from one block of text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cohortpay.llm.ragged import concat_ranges, sort_with_indices, is_run_start
from cohortpay.llm.words import hash_ngrams

END_TOKEN = 0
ROOT_STATE = 0
TOKENS_PER_LANE = 32


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet interpolation: P(w | h) = (c(hw) + m P(w | shorter h)) / (c(h) + m).

    The prior mass m is ``strength * c(h) ** growth``. It approximates the number of distinct words that
    follow a history, which grows as a power of its count. Unigrams get a pseudocount of 0.5.
    """

    strength: float = 4.0
    growth: float = 0.9

    def prior_mass(self, counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(counts, 1) ** self.growth


@dataclass(frozen=True)
class NGrams:
    """Distinct n-grams of one order: sorted hashes, one end position each, and a position-to-n-gram index."""

    keys: np.ndarray
    end: np.ndarray
    ending_at: np.ndarray


@dataclass(frozen=True)
class TokenStream:
    """Texts concatenated into one array of token IDs, with ``END_TOKEN`` before the first and after each."""

    vocabulary: np.ndarray
    tokens: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(np.flatnonzero(self.tokens == END_TOKEN))

    def grams(self, order: int) -> NGrams:
        """Return the distinct n-grams within texts. The ``END_TOKEN`` before a text is also its start marker."""
        if order == 1:
            sort_idx = np.argsort(self.vocabulary)
            last_pos = np.empty(len(self.vocabulary), np.int32)
            last_pos[self.tokens] = np.arange(len(self.tokens), dtype=np.int32)
            return NGrams(
                self.vocabulary[sort_idx],
                last_pos[sort_idx],
                np.argsort(sort_idx).astype(np.int32)[self.tokens],
            )
        ends = (
            np.flatnonzero(concat_ranges(2, self.lengths) >= order).astype(np.int32) + 1
        )
        hashes = hash_ngrams(self.vocabulary[self.tokens], order)[ends - order + 1]
        hashes, sort_idx = sort_with_indices(hashes)
        ends = ends[sort_idx]
        is_first = is_run_start(hashes)
        ending_at = np.full(len(self.tokens), -1, np.int32)
        ending_at[ends] = np.cumsum(is_first, dtype=np.int32) - 1
        return NGrams(hashes[is_first], ends[is_first], ending_at)


@dataclass(frozen=True)
class NGramAutomaton:
    """Automaton with one state per history and one arc per training n-gram. Weights are log10 probabilities.

    A state's failure arc backs off to the history without its oldest word. ``ROOT_STATE``, the empty
    history, has an arc for every word. Arcs are sorted by ``state * words + word``.
    """

    order: int
    words: int
    arc_keys: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    @classmethod
    def build(
        cls,
        stream: TokenStream,
        counts: Sequence[np.ndarray],
        unigram_mass: float,
        smoothing: Smoothing,
    ) -> NGramAutomaton:
        """Build the automaton from the corpus ``counts`` of ``stream.grams(1)``, ``stream.grams(2)`` and so on."""
        order = len(counts)
        vocab_size = len(stream.vocabulary)
        arcs = []
        failures = [(np.zeros(1), np.full(1, ROOT_STATE, np.int32))]
        prev_ids = np.zeros(len(stream.tokens), np.int32)
        prev_offset = ROOT_STATE
        state_offset = ROOT_STATE + 1
        for n, count in enumerate(counts, 1):
            ngrams = stream.grams(n)
            history = prev_ids[ngrams.end - 1]
            suffix = prev_ids[ngrams.end]
            word = stream.tokens[ngrams.end]
            if n == 1:
                prob = (count + 0.5) / unigram_mass
                start_state = (
                    state_offset + ngrams.ending_at[0] if order > 1 else ROOT_STATE
                )
            else:
                history_counts = counts[n - 2]
                prior = smoothing.prior_mass(history_counts)
                prob = (count + prior[history] * prob[suffix]) / (
                    history_counts + prior
                )[history]
            target = prev_offset + suffix
            if n < order:
                prior = smoothing.prior_mass(count)
                failures.append((np.log10(prior / (count + prior)), target))
                target = state_offset + np.arange(len(count), dtype=np.int32)
            has_arc = (count > 0) | (n == 1)
            key = (prev_offset + history.astype(np.int64)) * vocab_size + word
            key, sort_idx = sort_with_indices(key[has_arc])
            sort_idx = np.flatnonzero(has_arc)[sort_idx]
            arcs.append(
                (
                    key,
                    np.log10(prob[sort_idx]),
                    np.where(word == END_TOKEN, start_state, target)[sort_idx],
                )
            )
            prev_ids = ngrams.ending_at
            prev_offset = state_offset
            state_offset = state_offset + len(count)
        columns = [*zip(*arcs, strict=True), *zip(*failures, strict=True)]
        return cls(order, vocab_size, *map(np.concatenate, columns))

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, backing off until an arc matches. Return the new states and weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            # Sort the lookup keys for better CPU cache locality in the binary search.
            lookup_keys, sort_idx = sort_with_indices(
                states[pending] * self.words + tokens[pending]
            )
            pending = pending[sort_idx]
            current_states = states[pending]
            arc_idx = np.minimum(
                np.searchsorted(self.arc_keys, lookup_keys), len(self.arc_keys) - 1
            )
            found = self.arc_keys[arc_idx] == lookup_keys
            weights[pending] += np.where(
                found, self.arc_weights[arc_idx], self.failure_weights[current_states]
            )
            states[pending] = np.where(
                found, self.arc_targets[arc_idx], self.failure_targets[current_states]
            )
            pending = pending[~found]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the weight of each token in a left-to-right traversal of the automaton.

        Tokens are split into lanes that are processed in lockstep. A state depends only on the last
        ``order - 1`` tokens, so warming up each lane on those gives the same state as a sequential pass.
        """
        warmup = self.order - 1
        lane_starts = np.arange(0, len(tokens), TOKENS_PER_LANE)
        padded = np.pad(tokens, (warmup, TOKENS_PER_LANE), constant_values=END_TOKEN)
        states = np.full(len(lane_starts), ROOT_STATE)
        weights = np.empty((warmup + TOKENS_PER_LANE, len(lane_starts)))
        for offset in range(len(weights)):
            states, weights[offset] = self.step(states, padded[lane_starts + offset])
        return weights[warmup:].T.ravel()[: len(tokens)]
