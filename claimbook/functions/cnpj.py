"""Helpers for the CNPJ, Brazil's company tax ID: 8 company, 4 branch and 2 check digits."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CNPJ_LENGTH = 14
ROOT_LENGTH = 8

# Modulo-11 weights for the two check digits.
FIRST_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def digits_only(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def cnpj_root(digits: Column) -> Column:
    """Extract the CNPJ root, the prefix shared by all branches of a company."""
    return F.substring(digits, 1, ROOT_LENGTH)


def cnpj_validation_status(digits_col: str) -> Column:
    """Validate the CNPJ in ``digits_col``, returning ``ok`` or the first failed check."""

    def digit_sql(position: int) -> str:
        return f"(ascii(substring({digits_col}, {position}, 1)) - ascii('0'))"

    def check_digit_mismatch_sql(weights: Sequence[int]) -> str:
        """Build a mismatch predicate. The check digit is -(weighted sum) mod 11, with 0 for 10."""
        weighted_sum = " + ".join(
            f"{weight} * {digit_sql(i)}" for i, weight in enumerate(weights, 1)
        )
        return f"{digit_sql(len(weights) + 1)} != pmod(-({weighted_sum}), 11) % 10"

    return F.expr(f"""
        CASE
            WHEN {digits_col} IS NULL THEN 'missing'
            WHEN length({digits_col}) != {CNPJ_LENGTH} THEN 'length'
            WHEN {digits_col} = repeat(left({digits_col}, 1), {CNPJ_LENGTH}) THEN 'all_equal'
            WHEN {check_digit_mismatch_sql(FIRST_WEIGHTS)} THEN 'first_digit'
            WHEN {check_digit_mismatch_sql(SECOND_WEIGHTS)} THEN 'second_digit'
            ELSE 'ok'
        END
    """)
