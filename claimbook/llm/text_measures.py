"""Text metrics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimbook.llm.arrays import (
    TokenizedTexts,
    chain,
    run_start_mask,
    segment_ids,
    ranges,
    to_byte_buffer,
    split_words,
    segment_sums,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

TEXT_METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_repeat_words": "words in a run of REPEAT_WINDOW words that occurs twice or more",
    "n_upper_words": "words of several characters whose letters are all capitals",
    "n_letterless_words": "words without a letter",
    "n_top_word": "occurrences of the commonest word",
}


def measure_texts(texts: pa.Array) -> pa.Array:
    """Compute a struct of ``TEXT_METRICS`` for each text."""
    words = split_words(texts)
    vocabulary = words.vocabulary

    def sum_per_text(word_values: pa.Array | np.ndarray) -> np.ndarray:
        return segment_sums(np.asarray(word_values)[words.ids], words.per_text)

    lengths = pc.utf8_length(vocabulary)
    data, offsets = to_byte_buffer(vocabulary)
    n_lines, n_dup_lines = _compute_line_counts(texts)
    metrics = {
        "n_words": words.per_text,
        "word_chars": sum_per_text(lengths),
        "n_symbols": sum_per_text(
            segment_sums(np.isin(data, list(SYMBOLS)), np.diff(offsets))
        ),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_upper_words": sum_per_text(
            pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(lengths, 1))
        ),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
        "n_top_word": _max_word_frequency(words),
    }
    return pa.StructArray.from_arrays(
        [pa.array(metrics[name]) for name in TEXT_METRICS], list(TEXT_METRICS)
    )


def _count_ids_per_text(
    text_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, ID) pair."""
    pairs = np.sort(text_ids << 32 | ids)
    starts = np.flatnonzero(run_start_mask(pairs))
    return pairs[starts] >> 32, np.diff(starts, append=len(pairs))


def _compute_line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_ids = segment_ids(pc.list_value_length(lines_by_text).to_numpy())[has_word]
    distinct_line_text_ids, _ = _count_ids_per_text(
        text_ids, lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    n_lines = np.bincount(text_ids, minlength=len(texts))
    return n_lines, n_lines - np.bincount(distinct_line_text_ids, minlength=len(texts))


def _max_word_frequency(words: TokenizedTexts) -> np.ndarray:
    max_counts = np.zeros(len(words.per_text), np.int64)
    np.maximum.at(
        max_counts, *_count_ids_per_text(segment_ids(words.per_text), words.ids)
    )
    return max_counts


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    text_ids = segment_ids(words.per_text)
    ngram_hashes = window_hashes(
        chain(text_ids.view(np.uint64), words.ids.astype(np.uint64)), REPEAT_WINDOW
    )
    starts = np.flatnonzero(
        text_ids[: len(ngram_hashes)] == text_ids[REPEAT_WINDOW - 1 :]
    )
    ngram_ids = pa.array(ngram_hashes[starts]).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_repeated_ngram = np.zeros(len(text_ids), bool)
    in_repeated_ngram[
        ranges(repeated_starts, np.full(len(repeated_starts), REPEAT_WINDOW))
    ] = True
    return segment_sums(in_repeated_ngram, words.per_text)
