"""Test that operators that number rows or append to a table recover from repeated shuffle loss."""

import pytest

from claimbook.llm import queries
from tests.support import assert_same_rows_after_stage_retries


@pytest.mark.parametrize(
    "query",
    [
        queries.token_counts,
        queries.near_duplicate_groups,
        queries.source_mix,
        queries.language_model_scores,
    ],
)
def test_stage_retries_do_not_change_results(
    spark, data_root, without_broadcasts, query
):
    assert_same_rows_after_stage_retries(spark, query, data_root / "sf0.001")
