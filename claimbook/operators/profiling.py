"""Single-pass profiling of the full ledger: coverage, amount quantiles and heavy hitters.

There are few quarters and many scan tasks, so sketches are merged in two stages: first per salt
bucket, then per quarter. This prevents one task from receiving a sketch from every other task.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from claimbook.functions.money import from_cents, to_cents
from claimbook.functions.periods import PERIOD_COLUMNS
from claimbook.operators.claims import kept_lines, get_lines_with_insurer_and_period
from claimbook.operators.grains import aggregate_at_grains

# Distinct counts have a standard error of 0.8 percent and are exact below 16,384 values.
_THETA_LG_NOM_ENTRIES = 14
# Rank error is below 0.04 percent, with 99 percent confidence.
_KLL_SIZE = 8192
_MERGE_SALT_BUCKETS = 256

_COVERAGE_GRAINS = {"quarter": PERIOD_COLUMNS, "year": ("ano",), "all": ()}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_coverage(ledger: DataFrame) -> DataFrame:
    """Count lines and estimate distinct insurers and accounts per quarter, per year and overall.

    A theta sketch union retains exactly the smallest hashes, so estimates depend only on the set
    of values and are unaffected by duplicates, row order or partitioning.
    """
    account_hash = F.when(
        F.col("cd_conta").isNotNull(), F.xxhash64("reg_ans", "cd_conta")
    )
    partial_sketches = _group_by_quarter_and_salt(
        get_lines_with_insurer_and_period(ledger)
    ).agg(
        F.count("*").alias("lines"),
        F.theta_sketch_agg(F.xxhash64("reg_ans"), _THETA_LG_NOM_ENTRIES).alias(
            "insurer_sketch"
        ),
        F.theta_sketch_agg(account_hash, _THETA_LG_NOM_ENTRIES).alias("account_sketch"),
    )
    return aggregate_at_grains(
        partial_sketches,
        _COVERAGE_GRAINS,
        line_count=F.sum("lines"),
        insurers=_estimate_distinct_count("insurer_sketch"),
        insurer_accounts=_estimate_distinct_count("account_sketch"),
    )


def estimate_quantiles(ledger: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate quantiles of each quarter's positive claim amounts.

    The sketch stores integer cents, so every estimate is an amount present in the input. It is
    randomised: estimates may differ between runs, within the rank error set by ``_KLL_SIZE``.
    """
    lines = kept_lines(ledger).select(
        *PERIOD_COLUMNS, to_cents(F.col("valor_despesas")).alias("cents")
    )
    cents = F.nullifzero("cents")
    by_quarter = (
        _group_by_quarter_and_salt(lines)
        .agg(
            F.count(cents).alias("lines"),
            F.min(cents).alias("least"),
            F.max(cents).alias("greatest"),
            F.kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("sketch"),
        )
        .filter(F.col("lines") > 0)
        .groupBy(*PERIOD_COLUMNS)
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", _KLL_SIZE)
    return by_quarter.agg(
        F.sum("lines").alias("line_count"),
        from_cents(F.min("least")).alias("min_amount"),
        *(
            from_cents(
                F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(rank))
            ).alias(name)
            for name, rank in _QUANTILES.items()
        ),
        from_cents(F.max("greatest")).alias("max_amount"),
    )


def find_heavy_hitters(ledger: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return insurers with at least ``1 / share_denominator`` of all lines that have an insurer.

    Counts are exact: tasks shuffle one count per insurer, which is as cheap as a sketch would be.
    """
    insurer_lines = ledger.filter(F.col("reg_ans").isNotNull())
    counts = insurer_lines.groupBy("reg_ans").agg(F.count("*").alias("est_lines"))
    total = counts.agg(F.sum("est_lines")).scalar()
    return counts.withColumn("total_lines", total).filter(
        F.col("est_lines") * share_denominator >= F.col("total_lines")
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, _THETA_LG_NOM_ENTRIES))


def _group_by_quarter_and_salt(lines: DataFrame) -> GroupedData:
    salt = F.spark_partition_id() % _MERGE_SALT_BUCKETS
    return lines.withColumn("lane", salt).groupBy(*PERIOD_COLUMNS, "lane")
