"""Task-local byte string algorithms: anchors, suffix arrays and longest previous factors.

A *window* is the fixed-length substring starting at a given byte, that is, a suffix truncated to
the minimum match length.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from claimbook.llm.arrays import run_start_mask, ranges, window_hashes

_WINDOWS_PER_STEP = 2**15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: ``count`` windows from ``start`` in ``text``.

    In a ``periodic`` run the anchor recurs, so the run itself may contain duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_bytes: int
) -> AnchorRuns:
    """Group the windows of the texts in ``data`` into runs that share an anchor.

    A window's anchor is its minimizer: the minimum hash of its substrings of ``anchor_bytes`` bytes
    (winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical windows always share an anchor, and
    adjacent windows usually do.
    """
    ngrams_per_window = window_size - anchor_bytes + 1
    n_windows = max(0, len(data) - window_size + 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        np.maximum(offsets[:-1], offsets[1:] - window_size + 1)
    ] = True

    starts, anchors, recurrences = (
        [np.zeros(0, dtype)] for dtype in (np.int64, np.uint64, np.int64)
    )
    for batch_start in range(0, n_windows, _WINDOWS_PER_STEP):
        # Overlap the previous batch by one window so that runs continue across batches.
        slice_start = max(0, batch_start - 1)
        hashes = _ngram_hashes(
            data[slice_start : batch_start + _WINDOWS_PER_STEP + window_size - 1],
            anchor_bytes,
        )
        min_hashes = _sliding_minimum(hashes, ngrams_per_window)
        is_run_start = (
            run_start_mask(min_hashes)
            | is_boundary[slice_start : slice_start + len(min_hashes)]
        )
        is_run_start[0] = batch_start == 0
        starts.append(slice_start + np.flatnonzero(is_run_start))
        anchors.append(min_hashes[is_run_start])
        recurrences.append(
            slice_start
            + 1
            + np.flatnonzero(hashes[ngrams_per_window:] == min_hashes[:-1])
        )

    run_starts = np.concatenate(starts)
    run_anchors = np.concatenate(anchors).view(np.int64)
    run_lengths = np.diff(run_starts, append=n_windows)
    is_periodic = np.zeros(len(run_starts), bool)
    is_periodic[
        np.searchsorted(run_starts, np.concatenate(recurrences), "right") - 1
    ] = True
    text_ids = np.searchsorted(offsets, run_starts, "right") - 1

    # Drop runs that extend past the end of a text, and split long periodic runs into chunks.
    n_chunks = np.where(
        run_starts + window_size <= offsets[text_ids + 1],
        -(-run_lengths // window_size),
        0,
    )
    run_ids = np.repeat(np.arange(len(run_starts)), n_chunks)
    chunk_offsets = ranges(0, n_chunks) * window_size
    return AnchorRuns(
        text_ids[run_ids],
        run_starts[run_ids] - offsets[text_ids[run_ids]] + chunk_offsets,
        np.minimum(run_lengths[run_ids] - chunk_offsets, window_size),
        run_anchors[run_ids],
        is_periodic[run_ids],
    )


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the longest match with an earlier suffix for each of ``starts``, given in text order.

    Returns the match lengths, capped at ``window_size``, and the indices of the matching suffixes.
    The best match is the nearest suffix array entry on either side with a smaller text position
    (Crochemore and Ilie, 2008).
    """
    windows = sliding_window_view(data, window_size)[starts]
    suffix_array = np.argsort(windows.view(f"S{window_size}").ravel(), kind="stable")
    sorted_windows = windows[suffix_array]
    mismatches = np.ones((len(starts) - 1, window_size + 1), bool)
    np.not_equal(
        sorted_windows[1:], sorted_windows[:-1], out=mismatches[:, :window_size]
    )
    lcp = mismatches.argmax(axis=1)

    left_source, left_lcp = _previous_smaller(suffix_array, lcp)
    right_source, right_lcp = (
        result[::-1] for result in _previous_smaller(suffix_array[::-1], lcp[::-1])
    )
    match_lengths = np.empty_like(suffix_array)
    sources = np.empty_like(suffix_array)
    match_lengths[suffix_array] = np.maximum(left_lcp, right_lcp)
    sources[suffix_array] = np.where(left_lcp >= right_lcp, left_source, right_source)
    return match_lengths, sources


def merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the union of half-open intervals as sorted endpoints: start, end, start, end, etc."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return np.sort(
        np.concatenate([starts[:1], starts[1:][has_gap], ends[:-1][has_gap], ends[-1:]])
    )


def subtract_intervals(intervals: np.ndarray, excluded: np.ndarray) -> np.ndarray:
    """Subtract ``excluded`` from ``intervals``, both as returned by ``merge_intervals``."""
    points = np.union1d(intervals, excluded)
    is_included, is_excluded = (
        np.searchsorted(endpoints, points, "right") % 2
        for endpoints in (intervals, excluded)
    )
    return points[np.diff(is_included > is_excluded, prepend=False)]


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's previous smaller position (or -1) and their common prefix length.

    Uses vectorized pointer jumping, keeping the minimum longest common prefix (LCP) along the path.
    """
    values = np.concatenate([[-1], positions])
    pointers = np.arange(-1, len(positions))
    match_lengths = np.concatenate([[0, 0], lcp])
    active = np.arange(1, len(values))
    while len(active := active[values[pointers[active]] > values[active]]):
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
    return values[pointers[1:]], match_lengths[1:]


def _ngram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    if size < 8:
        return window_hashes(data.astype(np.uint64), size)
    uint64_windows = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    return window_hashes(uint64_windows.copy(), size, covered=8)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
