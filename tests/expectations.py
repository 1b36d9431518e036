"""Validate each job's output against an independent reference."""

from claimbook.statements import has_statement, build_statement
from tests import properties
from tests.brute_force import BruteForce
from tests.support import assert_rows_equal, run_sql


def assert_expected(
    job_name: str, data_dir: str, columns: list[str], rows: list
) -> None:
    """Check rows against the job's SQL, falling back to brute force, then to property checks."""
    if has_statement(job_name):
        expected_columns, expected = run_sql(data_dir, build_statement(job_name))
        assert columns == expected_columns
        assert_rows_equal(rows, expected)
    elif hasattr(BruteForce, job_name):
        assert_rows_equal(rows, getattr(BruteForce(data_dir), job_name)())
    else:
        getattr(properties, job_name)(rows, data_dir)
