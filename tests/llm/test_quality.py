import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimbook.llm import queries
from claimbook.llm.arrays import binomial_cdf
from claimbook.llm.corpus import SCHEMAS
from claimbook.llm.quality import (
    THRESHOLD_GRID,
    calibrate_cutoffs,
    select_threshold,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    make_corpus,
    make_document,
    documents,
    generate_text,
    run_statement,
    with_colliding_columns,
)
from tests.support import create_arrow_table, assert_rows_equal, create_df

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def make_labelled_corpus(count: int, first_id: int) -> list[tuple[tuple, int]]:
    """Return synthetic (document, quality label) pairs, with every fifth document corrupted."""
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$$ "),
        lambda t: t.replace(" ", " 0 "),
    ]
    rows = []
    for i in range(first_id, first_id + count):
        rng = random.Random(i)
        text, is_good = generate_text(i, rng.randint(40, 90)), i % 5 > 0
        lang = rng.choices(["en", None, "fr", "de", "es"], [10, 5, 1, 1, 1])[0]
        rows.append(
            (
                make_document(
                    i, text if is_good else rng.choice(corruptions)(text), lang
                ),
                int(is_good),
            )
        )
    return rows


def test_binomial_cdf_matches_exact_sum():
    for successes, trials, p in [
        (0, 50, 0.05),
        (7, 200, 0.05),
        (90, 128, 0.85),
        (9, 9, 0.5),
    ]:
        terms = (
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(successes + 1)
        )
        assert binomial_cdf(successes, trials, p) == pytest.approx(sum(terms))


def test_select_threshold_limits_risk_bound_violation_rate():
    """Good and bad scores overlap here, so the optimal cutoff is close to the risk bound."""
    rng = np.random.default_rng(0)
    grid_size = len(THRESHOLD_GRID)
    violations = 0
    for _ in range(200):
        good_counts = np.bincount(
            rng.integers(0, grid_size + 1, 400), minlength=grid_size + 1
        )
        counts = {
            "group": ["en"] * 2 * (grid_size + 1),
            "good": [True] * (grid_size + 1) + [False] * (grid_size + 1),
            "failures": [*range(grid_size + 1)] * 2,
            "count": [*good_counts, *[100] * (grid_size + 1)],
        }
        (selected,) = select_threshold(pa.table(counts), 0.2, 0.1).to_pylist()
        violations += (grid_size - THRESHOLD_GRID.index(selected["leniency"])) / (
            grid_size + 1
        ) > 0.2
    assert violations <= 20


def test_cutoffs_generalize_to_holdout_documents(spark, without_broadcasts):
    calibration = make_labelled_corpus(1_500, 0)
    holdout = make_labelled_corpus(600, 2_000)
    labels = [(row[0], quality, 0) for row, quality in calibration]
    labels += [labels[1], (None, 1, 0), (2_001, None, None), (7, 0, 0), (10**9, 1, 0)]
    docs = make_corpus(spark, [row for row, _ in calibration + holdout])
    cutoffs = calibrate_cutoffs(docs, create_df(spark, SCHEMAS["labels"], labels))

    strata = {row.stratum: row for row in cutoffs.strata.collect()}
    assert {name for name, row in strata.items() if not row.pooled} == {"en", None}
    assert all(row.p_value <= 0.05 / 3 for row in strata.values())
    retained_ids = {row.doc_id for row in drop_low_quality(docs, cutoffs).collect()}
    good_retained, bad_retained = (
        [row[0] in retained_ids for row, quality in holdout if quality == label]
        for label in (1, 0)
    )
    assert sum(good_retained) >= 0.95 * len(good_retained) and sum(
        bad_retained
    ) <= 0.05 * len(bad_retained)


def test_computes_edge_case_metrics_and_applies_only_base_rules_without_labels(spark):
    passage = generate_text(1, 15, 10**6)
    boundary_text = f"{passage} {generate_text(2, 70, 10**6)} {passage}"
    texts = [
        boundary_text,
        f"{passage} {generate_text(2, 69, 10**6)} {passage}",
        "a\n\n \n \na\na \n#<|",
    ]
    rows = EDGE_CASE_DOCUMENTS + documents(
        [*texts, "x " * 8, "x " * 9, generate_text(3, 19), generate_text(3, 20)]
    )
    docs = with_colliding_columns(make_corpus(spark, rows), "kept")
    result = evaluate_quality(
        docs, calibrate_cutoffs(docs, create_df(spark, SCHEMAS["labels"], []))
    )
    actual = result.collect()
    assert_colliding_columns_preserved(result, actual)
    expected = run_statement(
        "text_measures", create_arrow_table(SCHEMAS["documents"], rows)
    )
    assert_rows_equal(
        [[row[name] for name in BASE_COLUMNS] for row in actual], expected
    )
    assert all(row.kept != row.base_failed and not row.failed_rules for row in actual)


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus(spark, [])
    labels = create_df(spark, SCHEMAS["labels"], [(1, 1, 0)])
    assert evaluate_quality(docs, calibrate_cutoffs(docs, labels)).collect() == []


def test_query_matches_reference_on_sample_corpus(spark, data_root):
    data_dir = data_root / "sf0.01"
    actual = queries.evaluate_document_quality(spark, str(data_dir)).collect()
    expected = run_statement(
        "text_measures", pq.read_table(data_dir / "documents.parquet")
    )
    assert_rows_equal(
        [[row[name] for name in BASE_COLUMNS] for row in actual], expected
    )
    labels = pq.read_table(data_dir / "labels.parquet").to_pydict()
    quality_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    labelled = [
        row for row in actual if row.doc_id in quality_by_id and not row.base_failed
    ]
    assert sum(row.kept == quality_by_id[row.doc_id] for row in labelled) >= 0.95 * len(
        labelled
    )
