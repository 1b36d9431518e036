"""Shingle sets, bottom-k sketches, and set similarity for small batches within a single task."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimbook.llm.arrays import (
    binomial_cdf,
    chain,
    distinct,
    hash_strings,
    segment_offsets,
    split_words,
    window_hashes,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection and sketch-based candidate filtering.

    A text's shingle set contains the 64-bit hashes of its n-grams of ``shingle_words`` words, after
    ASCII lowercasing. Its sketch is the ``sketch_size`` smallest hashes. ``miss_chance`` bounds the
    probability that the sketch filter rejects a pair at or above the Jaccard ``threshold``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        if self.tolerated_misses >= self.threshold * self.sketch_size:
            raise ValueError(
                "the sketch is too small for this threshold and miss_chance"
            )

    @cached_property
    def tolerated_misses(self) -> int:
        """The maximum number of values in a union's sketch that may be missing from either set."""
        size = self.sketch_size
        return next(
            misses
            for misses in range(size + 1)
            if binomial_cdf(size - misses - 1, size, self.threshold) <= self.miss_chance
        )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def reached(self, intersection_size, left_size, right_size):
        """Check if Jaccard similarity meets the threshold. Accepts scalars, arrays or columns."""
        numerator, denominator = self.ratio
        return denominator * intersection_size >= numerator * (
            left_size + right_size - intersection_size
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted shingle set. A text with too few words is a single shingle."""
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_strings(words.vocabulary)[words.ids]
        shingles = window_hashes(hashes, self.shingle_words)
        offsets = segment_offsets(words.per_text).tolist()
        sets = []
        for start, end in zip(offsets, offsets[1:]):
            if end - start >= self.shingle_words:
                text_shingles = shingles[start : end - self.shingle_words + 1]
            else:
                text_shingles = chain(
                    window_hashes(hashes[start:end], end - start),
                    np.uint64(end - start),
                )
            sorted_shingles = np.sort(text_shingles.view(np.int64))
            sets.append(
                np.concatenate(
                    [
                        sorted_shingles[:1],
                        sorted_shingles[1:][
                            sorted_shingles[1:] != sorted_shingles[:-1]
                        ],
                    ]
                )
            )
        return sets

    def spanning_links(
        self,
        sets: list[np.ndarray],
        groups: list[int],
        query_indices: np.ndarray,
        target_indices: np.ndarray,
    ) -> list[tuple[int, int]]:
        """Return spanning edges between ``groups`` that connect every similar query-target pair.

        Pairs with enough sketch overlap are filtered by the sketch of their union, then verified
        against the full sets. Pairs already in the same connected component are skipped.
        """
        sizes = np.array([len(values) for values in sets])
        unique_indices, ranks = distinct(np.concatenate(sets))
        ranked_sets = np.split(ranks, segment_offsets(sizes)[1:-1])
        # Encode values as dense ranks within this batch; the next unused rank pads short sketches.
        padding = len(unique_indices)
        sketch_lengths = np.minimum(sizes, self.sketch_size)
        sketches = np.full((len(sets), self.sketch_size), padding, np.int32)
        for sketch, values, count in zip(sketches, ranked_sets, sketch_lengths):
            sketch[:count] = values[:count]

        query_sizes = sizes[query_indices, None]
        target_sizes = sizes[None, target_indices]
        min_overlap = (
            np.maximum(
                sketch_lengths[query_indices, None],
                sketch_lengths[None, target_indices],
            )
            - self.tolerated_misses
        )
        candidate_mask = _count_overlaps(
            sketches[query_indices], sketches[target_indices], padding
        ) >= min_overlap.clip(1)
        candidate_mask &= self.reached(
            np.minimum(query_sizes, target_sizes), query_sizes, target_sizes
        )

        labels, edges = np.array(groups), []
        for a, is_candidate in zip(query_indices, candidate_mask):
            candidates = target_indices[
                is_candidate & (labels[target_indices] != labels[a])
            ]
            misses = _count_union_misses(sketches[a], sketches[candidates], padding)
            if not len(candidates := candidates[misses <= self.tolerated_misses]):
                continue
            in_query = np.zeros(padding, bool)
            in_query[ranked_sets[a]] = True
            intersection_sizes = np.array(
                [np.count_nonzero(in_query.take(ranked_sets[b])) for b in candidates]
            )
            for b in candidates[
                self.reached(intersection_sizes, sizes[a], sizes[candidates])
            ]:
                if labels[a] != labels[b]:
                    labels[labels == labels[b]] = labels[a]
                    edges.append((groups[a], groups[b]))
        return edges


def _count_overlaps(
    query_sketches: np.ndarray, target_sketches: np.ndarray, padding: int
) -> np.ndarray:
    """Count the values shared by each pair of query and target sketches, ignoring padding."""
    shared_values = np.intersect1d(
        query_sketches[query_sketches != padding], target_sketches
    )

    def build_membership_matrix(sketches: np.ndarray) -> np.ndarray:
        column_index = np.full(padding + 1, len(shared_values))
        column_index[shared_values] = np.arange(len(shared_values))
        membership = np.zeros((len(sketches), len(shared_values) + 1), np.float32)
        np.put_along_axis(membership, column_index[sketches], 1, axis=1)
        return membership[:, :-1]

    return (
        build_membership_matrix(query_sketches)
        @ build_membership_matrix(target_sketches).T
    )


def _count_union_misses(
    sketch: np.ndarray, candidates: np.ndarray, padding: int
) -> np.ndarray:
    """For each candidate, count the values in the union's sketch that occur on only one side."""
    merged = np.sort(np.hstack([np.broadcast_to(sketch, candidates.shape), candidates]))
    run_boundaries = np.diff(merged, prepend=-1, append=padding) > 0
    is_first = run_boundaries[:, :-1]
    is_last = run_boundaries[:, 1:]
    return np.count_nonzero(
        is_first & is_last & (np.cumsum(is_first, axis=1) <= len(sketch)), axis=1
    )
