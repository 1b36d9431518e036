"""Parse string-typed ledger lines and aggregate claim expenses per insurer and quarter."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.money import floor_at_zero, money_sum, parse_amount
from claimbook.functions.periods import (
    DAY_FIRST_FORMATS,
    MONTH_FIRST_FORMATS,
    PERIOD_COLUMNS,
    parse_date,
    period_from_date,
)
from claimbook.scaling.evaluation import with_pushdown_barrier
from claimbook.workspace import checkpointed

INSURER_QUARTER_KEY = ("reg_ans", *PERIOD_COLUMNS)
# Kept lines that match on all of these columns are duplicates.
LINE_DEDUP_KEY = (*INSURER_QUARTER_KEY, "cd_conta", "descricao", "vl_saldo_final")

# Keywords that mark an account description as a claim expense.
CLAIM_KEYWORDS = ("EVENTOS", "SINISTROS")


@dataclass(frozen=True)
class ClaimRules:
    """Rules for parsing a ledger line's description, date and amount."""

    keywords: Sequence[str] = CLAIM_KEYWORDS
    date_forms: Sequence[str] = MONTH_FIRST_FORMATS
    thousands_separators: bool = False

    def is_claim(self) -> Column:
        """Check if the description contains a keyword, ignoring ASCII case; null if it is null."""
        return F.col("descricao").rlike(
            "(?i)" + "|".join(map(re.escape, self.keywords))
        )

    def day(self) -> Column:
        """Parse the reporting date; null if unparseable."""
        return parse_date(F.col("data_ref"), self.date_forms)

    def balance(self) -> Column:
        """Parse the reported closing balance, which may be negative; null if unparseable."""
        return parse_amount(F.col("vl_saldo_final"), self.thousands_separators)

    def expense(self) -> Column:
        """Return the line's expense amount, treating unparseable and negative balances as zero."""
        return floor_at_zero(self.balance())


DEFAULT_RULES = ClaimRules()
BRAZILIAN_RULES = ClaimRules(date_forms=DAY_FIRST_FORMATS, thousands_separators=True)


def with_period(lines: DataFrame, report_date: Column) -> DataFrame:
    """Add ``ano`` and ``trimestre``; both are null where ``report_date`` is null."""
    return (
        with_pushdown_barrier(lines, _day=report_date)
        .withColumns(period_from_date(F.col("_day")))
        .drop("_day")
    )


def has_insurer_and_period() -> Column:
    """Check whether a line's insurer and period are both non-null."""
    return F.col("reg_ans").isNotNull() & F.col("ano").isNotNull()


def get_lines_with_insurer_and_period(
    ledger: DataFrame, rules: ClaimRules = DEFAULT_RULES
) -> DataFrame:
    """Return all lines with an insurer and a period, including non-claim lines."""
    return with_period(ledger, rules.day()).filter(has_insurer_and_period())


def claim_lines(ledger: DataFrame, rules: ClaimRules = DEFAULT_RULES) -> DataFrame:
    """Return the claim lines with their period and ``valor_despesas``."""
    claims = with_period(ledger.filter(rules.is_claim()), rules.day())
    return claims.withColumn("valor_despesas", rules.expense())


def kept_lines(ledger: DataFrame, rules: ClaimRules = DEFAULT_RULES) -> DataFrame:
    """Return the claim lines that can be assigned to an insurer and quarter."""
    return claim_lines(ledger, rules).filter(has_insurer_and_period())


def quarterly_totals(
    lines: DataFrame, *extra: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``valor_despesas`` per insurer and quarter, with any ``extra`` aggregates.

    Partial aggregation runs before the shuffle, so a dominant insurer causes no skew.
    """
    total = money_sum("valor_despesas").alias("valor_despesas")
    return lines.groupBy(*by, *INSURER_QUARTER_KEY).agg(total, *extra)


def consolidate(ledger: DataFrame, rules: ClaimRules = DEFAULT_RULES) -> DataFrame:
    """Sum claim expenses per insurer and quarter, including duplicate lines and zero totals."""
    return quarterly_totals(kept_lines(ledger, rules))


def consolidate_records(
    parsed_records: DataFrame,
    source: Sequence[str],
    by: Sequence[str] = (),
    rules: ClaimRules = DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Return the quarterly totals of parsed files and the rejected records per ``source``.

    Rejected records pass through the aggregation as separate groups, so the files are parsed once
    and the full set of parsed records is never materialised or shuffled.
    """
    is_rejected = F.col("problem").isNotNull()
    lines = (
        with_period(parsed_records.filter(is_rejected | rules.is_claim()), rules.day())
        .filter(is_rejected | has_insurer_and_period())
        .withColumn("valor_despesas", rules.expense())
        .withColumn(
            "rejection", F.when(is_rejected, F.struct(*source, "problem", "record"))
        )
    )
    aggregated = checkpointed(
        quarterly_totals(lines, F.count("*").alias("copies"), by=[*by, "rejection"])
    )
    return (
        aggregated.filter(F.col("rejection").isNull()).drop("rejection", "copies"),
        aggregated.filter(F.col("rejection").isNotNull()).select(
            "rejection.*", "copies"
        ),
    )


def classify_claim_lines(
    ledger: DataFrame, rules: ClaimRules = DEFAULT_RULES
) -> DataFrame:
    """Parse every claim line and label it with its ``amount_state`` and validation ``outcome``.

    Lines that fail validation also include their ``raw`` values.
    """
    claims = with_period(ledger.filter(rules.is_claim()), rules.day())
    balance = F.col("balance")
    raw_values = F.struct("data_ref", "descricao", "vl_saldo_final", "landed_at")
    return claims.withColumn("balance", rules.balance()).select(
        "reg_ans",
        "cd_conta",
        "source_file",
        *PERIOD_COLUMNS,
        floor_at_zero(balance).alias("valor_despesas"),
        F.when(balance.isNull(), "unreadable")
        .when(balance < 0, "negative")
        .otherwise("ok")
        .alias("amount_state"),
        F.when(F.col("reg_ans").isNull(), "no_insurer")
        .when(F.col("ano").isNull(), "no_period")
        .otherwise("kept")
        .alias("outcome"),
        F.when(~has_insurer_and_period(), raw_values).alias("raw"),
    )
