"""NumPy and Arrow helpers for the work inside tasks, which takes a bounded block at a time."""

import ctypes
import math
import platform
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2 * 2**20


class TokenizedTexts(NamedTuple):
    """The words of several texts, as indexes into their common ``vocabulary``."""

    ids: np.ndarray
    vocabulary: pa.Array
    per_text: np.ndarray


def bounded_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose sizes fit ``budget``; a larger element gets one to itself."""
    bounds, start = segment_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1
        )
        yield slice(start, end)
        start = end


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks of whole rows with about ``budget`` bytes in ``column``."""
    for batch in batches:
        for part in bounded_slices(pc.binary_length(batch[column]).to_numpy(), budget):
            yield batch[part]
    _release_memory()


def make_blockwise_udf(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, budget: int = BLOCK_BYTES
) -> Callable[[Column | str], Column]:
    """A column function that applies ``kernel`` to bounded blocks of non-null texts or lists."""

    @F.arrow_udf(result_type)
    def on_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            measure = (
                "list_value_length"
                if pa.types.is_list(values.type)
                else "binary_length"
            )
            for part in bounded_slices(
                pc.call_function(measure, [values]).to_numpy(), budget
            ):
                yield kernel(values[part])
        _release_memory()

    return on_blocks


def _release_memory() -> None:
    """Give freed memory back after a task, since its worker stays alive beside the executor."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive stretches starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each pair, concatenated."""
    bounds = segment_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integer sum of each of consecutive stretches, empty ones included."""
    return np.diff(segment_offsets(values)[segment_offsets(sizes)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for the first element and for each that differs from the one before."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A position of each distinct value, by ascending value, and each element's index in these."""
    order = np.argsort(values)
    first = run_start_mask(values[order])
    index = np.empty(len(values), np.int32)
    index[order] = np.cumsum(first, dtype=np.int32) - 1
    return order[first], index


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts, end to end, and the texts' offsets in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``raw_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """An Arrow list for each of consecutive stretches."""
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets(sizes), pa.int32()), pa.array(values)
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    coded = flat.dictionary_encode()
    per_text = segment_sums(is_word, pc.list_value_length(parts).to_numpy())
    return TokenizedTexts(coded.indices.to_numpy()[is_word], coded.dictionary, per_text)


def split_at(
    data: np.ndarray, bounds: np.ndarray, cut_before: np.ndarray
) -> TokenizedTexts:
    """Split texts before the bytes marked in ``cut_before``, which skips the very first byte."""
    marks = np.zeros(len(data) + 1, bool)
    marks[1 : len(data)] = cut_before
    marks[bounds] = True
    cuts = np.flatnonzero(marks)
    coded = from_byte_buffer(data, cuts).dictionary_encode()
    return TokenizedTexts(
        coded.indices.to_numpy(),
        coded.dictionary,
        np.diff(np.searchsorted(cuts, bounds)),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def chain(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """The 64-bit hash of a sequence, from the hashes of its two parts."""
    # The multipliers are those of SplitMix64.
    mixed = head * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    mixed += tail
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def window_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """The hash of every ``width`` consecutive elements, from those of every ``covered``.

    Only hashes of one width may be compared with each other.
    """
    while covered < width:
        step = min(covered, width - covered)
        hashes = chain(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def binomial_cdf(successes: int, trials: int, chance: float) -> float:
    """The exact probability of at most ``successes`` in ``trials``."""
    if successes >= trials or chance <= 0:
        return 1.0
    if successes < 0 or chance >= 1:
        return 0.0
    count = np.arange(1, successes + 1)
    steps = np.log((trials - count + 1) / count) + math.log(chance / (1 - chance))
    logs = trials * math.log1p(-chance) + np.concatenate([[0], np.cumsum(steps)])
    return min(1.0, float(np.exp(logs).sum()))
