"""Constraint validation for published tables.

Parquet does not enforce keys and a failed insert would come too late, so rows are validated first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.money import MONEY_TYPE
from claimbook.functions.text import trim_white_space
from claimbook.operators.registry import INSURER_COLUMNS
from claimbook.scaling.evaluation import with_pushdown_barrier
from claimbook.scaling.joins import lookup_join
from claimbook.scaling.numbering import number_rows
from claimbook.sources.published import INSURERS, STATISTICS, TableSpec, TextLimit


def validate_insurers(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trim the names of repaired registry entries and add a ``violations`` array.

    Keys need to be unique only within each ``by`` group, such as one download.
    """
    key_counts = entries.groupBy(*by, INSURERS.key).agg(F.count("*").alias("_copies"))
    violations = _build_violations(
        INSURERS,
        _violation_if(F.col(INSURERS.key).isNull(), "null_key", F.lit(None)),
        _violation_if(F.col("_copies").isNotNull(), "repeated_key", F.col("_copies")),
    )
    trimmed = entries.withColumn(
        "razao_social", trim_white_space(F.col("razao_social"))
    )
    with_counts = lookup_join(
        trimmed, key_counts.filter("_copies > 1"), [*by, INSURERS.key], "left"
    )
    return with_pushdown_barrier(with_counts, violations=violations).select(
        *by, *INSURER_COLUMNS, "violations"
    )


def validate_statistics(report: DataFrame) -> DataFrame:
    """Trim the report's names and add a ``violations`` array.

    ``load_order`` has the same sort order as the published ``id``. It uses the untrimmed name,
    since rows that differ only in whitespace stay separate.
    """
    load_order = F.struct(
        (-F.col("total_despesas")).alias("descending"), "razao_social", "uf"
    )
    trimmed = report.withColumns(
        {
            "load_order": load_order,
            "razao_social": trim_white_space(F.col("razao_social")),
        }
    )
    return with_pushdown_barrier(trimmed, violations=_build_violations(STATISTICS))


def assign_statistics_ids(
    df: DataFrame, by: Sequence[str] = (), *extra_cols: str
) -> DataFrame:
    """Assign valid statistics a 1-based ``id`` within each ``by`` group, keeping ``extra_cols``."""
    order_by = [F.desc("total_despesas"), "load_order"]
    return number_rows(df, order_by, STATISTICS.key, by).select(
        *by, *STATISTICS.columns, *extra_cols
    )


def has_violations() -> Column:
    return F.array_size("violations") > 0


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(~has_violations()).drop("violations")


def filter_invalid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their ``violations``."""
    return validated.filter(has_violations()).drop("load_order")


def _build_violations(spec: TableSpec, *key_violations: Column) -> Column:
    violations = list(key_violations)
    for name, col_type in spec.columns.items():
        value = F.col(name)
        if isinstance(col_type, TextLimit):
            violations.append(
                _violation_if(
                    F.length(value) > col_type.length,
                    col_type.violation,
                    F.length(value),
                )
            )
        elif col_type == MONEY_TYPE:
            overflows = value.isNotNull() & value.try_cast(MONEY_TYPE).isNull()
            violations.append(_violation_if(overflows, "large_amount", F.lit(None)))
    return F.concat(*violations)


def _violation_if(condition: Column, name: str, observed: Column) -> Column:
    """Return a single-violation array if ``condition`` is true, otherwise an empty array."""
    violation = F.struct(
        F.lit(name).alias("violation"), observed.cast("bigint").alias("observed")
    )
    return F.when(condition, F.array(violation)).otherwise(F.array())
