import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimbook.llm import queries
from claimbook.llm.repeated_passages import remove_repeated_passages
from claimbook.llm.suffixes import longest_previous_factors
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    make_corpus,
    documents,
    replace_random_words,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, read_table_rows


def brute_force_remove_passages(rows, length: int, keep_first: bool) -> list[tuple]:
    """Return each row's ID, removed spans and remaining bytes by counting all sliding windows."""
    texts = [(text or "").encode() for _, text, *_ in rows]

    def iter_windows(data: bytes):
        return (data[start : start + length] for start in range(len(data) - length + 1))

    counts = Counter(window for data in texts for window in iter_windows(data))
    seen = set()
    results = []
    for row, data in zip(rows, texts):
        removed, protected = np.zeros((2, len(data)), bool)
        for start, window in enumerate(iter_windows(data)):
            if counts[window] > 1:
                mask = protected if keep_first and window not in seen else removed
                mask[start : start + length] = True
                seen.add(window)
        removed &= ~protected
        spans = [match.span() for match in re.finditer(b"\1+", removed.tobytes())]
        results.append(
            (row[0], spans, np.frombuffer(data, np.uint8)[~removed].tobytes())
        )
    return results


def make_adversarial_texts(length: int) -> list[str]:
    """Build texts with a shared passage, duplicates, periodic runs and boundary-length matches."""
    rng = random.Random(5)
    passage = generate_text(1, 60)
    base_text = generate_text(2, 400)
    at_threshold = "".join(rng.choices("xyz", k=length))
    below_threshold = "".join(rng.choices("uvw", k=length - 1))
    return [
        *(
            f"{generate_text(seed, 9)} {passage} {generate_text(-seed, 30)}"
            for seed in range(10, 90)
        ),
        *(replace_random_words(base_text, seed, 6) for seed in range(12)),
        *[base_text] * 5,
        *(
            f"{delimiter}{part}{delimiter}"
            for part in (at_threshold, below_threshold)
            for delimiter in "12"
        ),
        at_threshold[: length // 2],
        at_threshold[length // 2 :],
        *(
            "ab" * length,
            "q" * length,
            "r" * (length + 1),
            "é世" * length,
            generate_text(3, 3) * length,
        ),
        *("".join(rng.choices("01", k=rng.randint(0, 90))) for _ in range(30)),
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 200]), min_size=6, max_size=50), st.integers(1, 6)
)
def test_longest_previous_factors_match_brute_force(values, length):
    data = bytes(values)
    starts = np.arange(len(values) - length + 1)
    factors, sources = longest_previous_factors(
        np.frombuffer(data, np.uint8), starts, length
    )
    for i in starts:
        match_lengths = [
            len(commonprefix([data[i : i + length], data[j:]])) for j in range(i)
        ]
        assert factors[i] == max(match_lengths, default=0)
        assert factors[i] == 0 or match_lengths[sources[i]] == factors[i]


@pytest.mark.parametrize(
    "length, keep_first", [(200, False), (200, True), (12, False), (12, True)]
)
def test_passage_removal_matches_brute_force(
    spark, without_broadcasts, length, keep_first
):
    rows = documents(make_adversarial_texts(length)) + (
        [] if keep_first else EDGE_CASE_DOCUMENTS
    )
    docs = with_colliding_columns(make_corpus(spark, rows), "removed_spans")
    result = remove_repeated_passages(docs, length, keep_first, pieces_per_anchor=4)
    result_rows = result.collect()
    assert_colliding_columns_preserved(result, result_rows)
    actual = [
        (row.doc_id, row.removed_spans, bytes(row.kept_bytes)) for row in result_rows
    ]
    assert_rows_equal(actual, brute_force_remove_passages(rows, length, keep_first))
    for row in result_rows:
        assert row.n_removed + len(row.kept_bytes) == len((row.text or "").encode())


def test_duplicate_rows_count_as_first_occurrence_and_partial_characters_are_dropped(
    spark,
):
    first, later = documents(["é the same words è", "x© the same words éy"])
    result = remove_repeated_passages(
        make_corpus(spark, [first, later, first]), length=10
    )
    assert_rows_equal(
        result.select("doc_id", "kept_text"), [first[:2], first[:2], (1, "xy")]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []


def test_query_matches_reference_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = []
    for doc_id, spans, kept_bytes in brute_force_remove_passages(
        read_table_rows(data_dir, "documents"), 200, False
    ):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, n_removed + len(kept_bytes), n_removed, len(spans), digest)
        )
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)
