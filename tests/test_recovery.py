"""Tests for row numbering and salted joins under repeated loss of shuffle output."""

from claimbook.plans.serving import search_insurers
from tests.support import assert_same_rows_after_stage_retries


def test_stage_retries_do_not_change_search_pages(spark, data_root, without_broadcasts):
    assert_same_rows_after_stage_retries(spark, search_insurers, data_root / "sf0.001")
