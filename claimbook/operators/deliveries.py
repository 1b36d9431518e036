"""Ledger aggregates that can be merged incrementally, regardless of delivery order or batching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.functions.money import MONEY_TYPE, floor_at_zero, wide_money_sum
from claimbook.functions.periods import quarter_end
from claimbook.operators.claims import (
    DEFAULT_RULES,
    INSURER_QUARTER_KEY,
    kept_lines,
    get_lines_with_insurer_and_period,
    quarterly_totals,
)
from claimbook.scaling.numbering import number_rows

# A filing is the set of lines for one insurer and quarter in one source file.
FILING_KEY = (*INSURER_QUARTER_KEY, "source_file")
LATE_AFTER_DAYS = 90


def get_file_landing_times(ledger: DataFrame) -> DataFrame:
    """Return the latest ``landed_at`` for each ``source_file``."""
    return ledger.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))


def bucket_by_landing_time(files: DataFrame, num_buckets: int) -> DataFrame:
    """Assign files to ``num_buckets`` equal-width landing date buckets, numbered in date order."""
    landing_day = F.unix_date(F.to_date("landed_at"))
    bounds = files.agg(
        F.struct(F.min(landing_day).alias("first"), F.max(landing_day).alias("last"))
    ).scalar()
    bucket = F.width_bucket(
        landing_day, bounds["first"], bounds["last"] + 1, num_buckets
    )
    return files.select("source_file", bucket.alias("span"))


def file_totals(ledger: DataFrame) -> DataFrame:
    """Compute each source file's contribution to the quarterly totals."""
    return quarterly_totals(
        kept_lines(ledger),
        F.count("*").alias("line_count"),
        F.max("landed_at").alias("last_landed_at"),
        by=["source_file"],
    )


def add_totals(parts: DataFrame) -> DataFrame:
    """Merge stored totals and ``file_totals`` into one row per insurer and quarter."""
    return quarterly_totals(
        parts,
        F.sum("line_count").alias("line_count"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def filing_totals(ledger: DataFrame) -> DataFrame:
    """Return each filing's landing time and claim total, which is zero if it has no claim lines."""
    amount = floor_at_zero(F.when(DEFAULT_RULES.is_claim(), DEFAULT_RULES.balance()))
    return add_filing_parts(
        get_lines_with_insurer_and_period(ledger).withColumn("valor_despesas", amount)
    )


def add_filing_parts(parts: DataFrame) -> DataFrame:
    """Aggregate lines or earlier partial totals into one row per filing."""
    last_landed_at = F.max("landed_at").alias("landed_at")
    return quarterly_totals(parts, last_landed_at, by=["source_file"])


def latest_filings(filings: DataFrame) -> DataFrame:
    """Keep the latest filing per insurer and quarter (by time, then file) and sum ``filings``."""
    return (
        filings.groupBy(*INSURER_QUARTER_KEY)
        .agg(
            F.max(F.struct("landed_at", "source_file", "valor_despesas")).alias("last"),
            F.sum("filings").alias("filings"),
        )
        .select(*INSURER_QUARTER_KEY, "last.*", "filings")
    )


def find_restatements(filings: DataFrame) -> DataFrame:
    """Return filings whose total differs from the previous filing for that insurer and quarter.

    The number of filings per quarter is unbounded, so consecutive filings are paired with a
    distributed sort and a self-join instead of a window partitioned by insurer and quarter.
    """
    sort_columns = [*INSURER_QUARTER_KEY, "landed_at", "source_file"]
    numbered_filings = number_rows(filings, sort_columns, "position")
    previous_filings = numbered_filings.select(
        *INSURER_QUARTER_KEY,
        (F.col("position") + 1).alias("position"),
        F.col("source_file").alias("previous_file"),
        F.col("valor_despesas").alias("previous_valor"),
    )
    difference = (F.col("valor_despesas") - F.col("previous_valor")).cast(MONEY_TYPE)
    return (
        numbered_filings.join(previous_filings, [*INSURER_QUARTER_KEY, "position"])
        .select(*FILING_KEY, "valor_despesas", "previous_file", "previous_valor")
        .withColumn("difference", difference)
        .filter(F.col("difference") != 0)
    )


def weekly_lateness(
    ledger: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count and sum late-arriving kept lines per landing week, measuring delay from quarter end."""
    landing_date = F.to_date("landed_at")
    delay_days = F.col("delay")
    is_late = delay_days > late_after_days
    return (
        kept_lines(ledger)
        .withColumn("delay", F.datediff(landing_date, quarter_end()))
        .groupBy(F.trunc(landing_date, "week").alias("week_start"))
        .agg(
            F.count("*").alias("line_count"),
            wide_money_sum("valor_despesas").alias("valor_despesas"),
            F.count_if(is_late).alias("late_lines"),
            wide_money_sum(F.when(is_late, F.col("valor_despesas"))).alias(
                "late_amount"
            ),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
