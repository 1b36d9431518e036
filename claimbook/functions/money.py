"""Monetary expressions. Amounts are exact decimals, so totals do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
WIDE_MONEY_TYPE = "decimal(38,2)"


def parse_amount(text: Column, thousands_separators: bool = False) -> Column:
    """Parse a decimal-comma amount, rounded half-up to cents; null if malformed or out of range.

    ``1.234,56`` is treated as malformed unless ``thousands_separators`` is set.
    """
    if thousands_separators:
        text = F.when(text.contains(","), F.replace(text, F.lit("."))).otherwise(text)
    normalized = F.replace(text, F.lit(","), F.lit("."))
    # Check the magnitude first: an extreme exponent would stall or crash the decimal cast.
    magnitude = F.abs(normalized.try_cast("double"))
    scientific = F.when(magnitude < 1e-3, "0").when(magnitude < 1e17, normalized)
    # Reject the most common malformed format up front to avoid a failed cast's exception overhead.
    return (
        F.when(text.contains(".") & text.contains(","), None)
        .when(text.contains("E") | text.contains("e"), scientific)
        .otherwise(normalized)
        .try_cast(MONEY_TYPE)
    )


def floor_at_zero(amount: Column) -> Column:
    """Replace null and negative amounts with zero."""
    return F.greatest(amount, F.lit(0).cast(MONEY_TYPE))


def as_money(amount: Column) -> Column:
    """Cast to ``MONEY_TYPE``. Overflow fails the job regardless of ANSI mode."""
    overflow_error = F.raise_error(F.lit(f"an amount overflows {MONEY_TYPE}"))
    return F.when(
        amount.isNotNull(), F.coalesce(amount.try_cast(MONEY_TYPE), overflow_error)
    )


def money_sum(amount: Column | str) -> Column:
    """Sum amounts as ``MONEY_TYPE``, returning null if there are none."""
    return as_money(F.sum(amount))


def wide_money_sum(amount: Column | str) -> Column:
    """Sum amounts as ``WIDE_MONEY_TYPE`` for totals across insurers; zero if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(WIDE_MONEY_TYPE)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division."""
    return F.call_function("div", dividend, F.lit(divisor))


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(19,0)") / 100).cast(MONEY_TYPE)


def rounded_mean(total: Column, count: Column) -> Column:
    """Round a non-negative ``total / count`` half-up to cents; null when ``count`` is zero.

    ``avg`` rounds to six decimal places first, and double rounding can be off by a cent.
    """
    return F.when(count > 0, from_cents(integer_divide(total * 200 + count, count * 2)))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when ``denominator`` is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
