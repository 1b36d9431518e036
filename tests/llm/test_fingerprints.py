from statistics import mean

import pytest

from claimbook.llm.fingerprints import Fingerprinter, as_hex, fingerprint_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    assert_native_plan,
    make_corpus,
    generate_text,
    with_colliding_columns,
)
from tests.support import evaluate_column_function


def jaccard(left: str, right: str) -> float:
    a, b = ({*zip(*(text.split()[i:] for i in range(5)))} for text in (left, right))
    return len(a & b) / len(a | b)


def estimate_similarities(spark, fingerprinter: Fingerprinter, pairs) -> list[float]:
    def compare(left, right):
        return fingerprinter.similarity(
            fingerprinter.fingerprint(left), fingerprinter.fingerprint(right)
        )

    return evaluate_column_function(spark, compare, *map(list, zip(*pairs)))


@pytest.mark.parametrize("bits", [1, 4, 32])
@pytest.mark.parametrize("n_words", [10, 120, 1_500])
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, bits, n_words):
    pairs = [
        tuple(
            f"{generate_text(seed, n_words)} {generate_text(seed + offset, n_words // 2)}"
            for offset in (100, 200)
        )
        for seed in range(40)
    ]
    estimates = estimate_similarities(spark, Fingerprinter(bits=bits), pairs)
    errors = [estimate - jaccard(*pair) for estimate, pair in zip(estimates, pairs)]
    assert abs(mean(errors)) < 0.025 and max(map(abs, errors)) < 0.2


def test_similarity_of_equal_unrelated_and_empty_texts(spark):
    text = generate_text(1, 300)
    pairs = [
        (text, text.upper()),
        ("one", "One"),
        (None, " "),
        ("", text),
        (text, generate_text(2, 300)),
    ]
    *exact, unrelated = estimate_similarities(spark, Fingerprinter(), pairs)
    assert exact == [1.0, 1.0, 1.0, 0.0] and unrelated < 0.08


def test_long_text_is_not_truncated(spark):
    prefix = generate_text(1, 30_000)
    (similarity,) = estimate_similarities(
        spark, Fingerprinter(), [(prefix, f"{prefix} {generate_text(2, 30_000)}")]
    )
    assert 0.4 < similarity < 0.6


def test_edge_case_fingerprints_depend_only_on_text(spark):
    result_df = fingerprint_documents(
        with_colliding_columns(make_corpus(spark, EDGE_CASE_DOCUMENTS), "fingerprint")
    )
    rows = result_df.withColumn("hex", as_hex("fingerprint")).collect()
    assert_native_plan(result_df)
    assert_colliding_columns_preserved(result_df, rows)
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert all(len(row.hex) == (256 if (row.text or "").strip() else 0) for row in rows)
    assert len({(row.text, row.hex) for row in rows}) == len({row.text for row in rows})
    assert fingerprint_documents(make_corpus(spark, [])).collect() == []
