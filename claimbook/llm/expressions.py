"""Array expressions that Spark lacks, designed to avoid quadratic time on long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it, even inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum, by recursive doubling.

    0 must be the identity element of ``combine``.
    """

    def scan_step(totals: Column, offset: Column) -> Column:
        return F.transform(
            totals,
            lambda total, index: combine(
                total, F.coalesce(F.get(totals, index - offset), F.lit(0))
            ),
        )

    return let(
        values,
        lambda bound: F.aggregate(_powers_of_two(F.size(bound)), bound, scan_step),
    )


def count_leading(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy ``predicate`` by binary search; they must form a prefix."""

    def search_step(count: Column, step: Column) -> Column:
        return F.when(
            predicate(F.get(values, count + step - 1)), count + step
        ).otherwise(count)

    return F.aggregate(F.reverse(_powers_of_two(F.size(values))), F.lit(0), search_step)


def _powers_of_two(limit: Column) -> Column:
    exponents = F.sequence(F.lit(0), F.length(F.bin(limit)) - 1)
    return F.transform(
        exponents, lambda exponent: F.call_function("shiftleft", F.lit(1), exponent)
    )
