"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state represents a history. An arc consumes a token observed after that history; any other
token backs off along the failure arc to the history without its oldest token. Texts are
concatenated into one stream, in which the end token transitions back to the start state.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from claimbook.llm.arrays import chain, distinct, ranges

END = 0
_ROOT = 0
_LANE_TOKENS = 64


class NGrams(NamedTuple):
    """The n-grams of a single order in a token stream.

    ``keys`` holds their distinct hashes in ascending order, and ``seen_at`` the end position of
    one occurrence of each. ``index`` maps each position to the n-gram ending there, or to -1 if
    the position is too close to the start of a text.
    """

    keys: np.ndarray
    seen_at: np.ndarray
    index: np.ndarray


class TokenStream(NamedTuple):
    """Concatenated texts, each terminated by ``END``.

    ``tokens`` indexes the word hashes in ``vocabulary``; ``lengths`` is the token count per text.
    """

    tokens: np.ndarray
    vocabulary: np.ndarray
    lengths: np.ndarray

    def grams(self, order: int) -> NGrams:
        """Extract n-grams of ``order``. The start of a text counts as one ``END`` of history."""
        hashes = word_hashes = self.vocabulary[self.tokens]
        for _ in range(order - 1):
            hashes = chain(~np.roll(hashes, 1), word_hashes)
        valid_positions = np.flatnonzero(ranges(0, self.lengths) >= order - 2)
        unique_idx, inverse = distinct(hashes[valid_positions])
        index = np.full(len(hashes), -1, np.int32)
        index[valid_positions] = inverse
        return NGrams(
            hashes[valid_positions[unique_idx]], valid_positions[unique_idx], index
        )


@dataclass(frozen=True)
class BackoffAutomaton:
    """The subset of a backoff model reachable by one stream. Weights are base-10 logarithms."""

    order: int
    n_labels: int
    arcs: pd.Index
    arc_weight: np.ndarray
    arc_target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray

    @classmethod
    def compile(
        cls,
        stream: TokenStream,
        counts: Sequence[np.ndarray],
        unigram_mass: int,
        strengths: Sequence[float],
    ) -> "BackoffAutomaton":
        """Build the states and arcs from the per-order corpus ``counts`` of the stream's n-grams.

        Unigrams have probability ``(count + 1) / unigram_mass``. Higher-order n-grams are smoothed
        with a Dirichlet prior (MacKay and Peto, 1995) using that order's strength ``s``:
        ``P(w | h) = (count(h w) + s * P(w | shorter h)) / (count(h) + s)``.
        """
        order = len(counts)
        n_labels = len(stream.vocabulary)
        state_offsets = np.cumsum([1, *map(len, counts)])
        arcs = []
        failure_arcs = [(np.zeros(1), np.array([_ROOT]))]
        lower_order = probability = None
        for level, count in enumerate(counts):
            ngrams = stream.grams(level + 1)
            if level == 0:
                source = backoff_state = np.full(len(count), _ROOT)
                probability = (count + 1) / unigram_mass
                has_arc = np.ones(len(count), bool)
            else:
                history = lower_order.index[ngrams.seen_at - 1]
                suffix = lower_order.index[ngrams.seen_at]
                source, backoff_state = state_offsets[level - 1] + (history, suffix)
                strength = strengths[level - 1]
                has_arc = count > 0
                smoothed_count = count + strength * probability[suffix]
                probability = smoothed_count / (counts[level - 1][history] + strength)
            if level + 1 < order:
                target = state_offsets[level] + np.arange(len(count))
                backoff_weight = strengths[level] / (count + strengths[level])
                failure_arcs.append((np.log10(backoff_weight), backoff_state))
            else:
                target = backoff_state
            label = stream.tokens[ngrams.seen_at]
            target = np.where(
                label == END, state_offsets[0] + END if order > 1 else _ROOT, target
            )
            key = source * n_labels + label
            arcs.append((key[has_arc], np.log10(probability[has_arc]), target[has_arc]))
            lower_order = ngrams
        keys, weights, targets = map(np.concatenate, zip(*arcs))
        failure_arrays = map(np.concatenate, zip(*failure_arcs))
        return cls(order, n_labels, pd.Index(keys), weights, targets, *failure_arrays)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's weight along the unique path that consumes the stream.

        The stream is processed in vectorized lanes. A state depends only on the last ``order - 1``
        tokens, so each lane recovers its initial state by starting that many tokens early.
        """
        weights = np.zeros(len(tokens))
        for positions, step_weights in self._steps(tokens):
            weights[positions] = step_weights
        return weights

    def _steps(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT)
        for step in range(1 - self.order, min(_LANE_TOKENS, len(tokens))):
            positions = lane_starts[lane_starts + step < len(tokens)] + step
            labels = tokens.take(positions, mode="wrap")
            step_weights = np.zeros(len(positions))
            lanes = np.arange(len(positions))
            while len(lanes):
                arc = self.arcs.get_indexer(
                    states[lanes] * self.n_labels + labels[lanes]
                )
                matched_lanes = lanes[arc >= 0]
                lanes = lanes[arc < 0]
                arc = arc[arc >= 0]
                step_weights[matched_lanes] += self.arc_weight[arc]
                states[matched_lanes] = self.arc_target[arc]
                step_weights[lanes] += self.failure_weight[states[lanes]]
                states[lanes] = self.failure_target[states[lanes]]
            if step >= 0:
                yield positions, step_weights
