"""Jobs that compute claim expenses from landing zone ledger lines."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.operators import accounts, claims, ledger_quality, trends
from claimbook.operators.claims import DEFAULT_RULES, ClaimRules
from claimbook.plans.landed import LandingZone
from claimbook.sources.exports import export_consolidated
from claimbook.workspace import Workspace


def consolidate_claim_expenses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ClaimRules = DEFAULT_RULES,
) -> DataFrame:
    """Sum claim expenses per insurer and quarter, and export them as ``consolidated_csv``."""
    totals = LandingZone(spark, data_dir, rules).totals()
    return export_consolidated(totals, Workspace.open(spark, output_dir), ordered=False)


def clean_claim_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ClaimRules = DEFAULT_RULES,
) -> DataFrame:
    """Write typed, cleaned claim lines and quarantine the invalid ones.

    A single scan writes ``claim_lines``, partitioned by outcome, year and quarter. ``outcome=kept``
    holds the clean rows; the other partitions hold quarantined rows along with their raw values.
    """
    lines = claims.classify_claim_lines(LandingZone(spark, data_dir).ledger(), rules)
    workspace = Workspace.open(spark, output_dir)
    return workspace.save("claim_lines", lines, ["outcome", "ano", "trimestre"]).drop(
        "raw"
    )


def consolidate_local_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare totals under default and locale-aware parsing (day-first dates, 1.234,56 amounts)."""
    return ledger_quality.compare_totals_by_format(
        LandingZone(spark, data_dir).ledger()
    )


def leaf_account_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum claim expenses over leaf accounts to avoid double-counting subtotals."""
    return accounts.totals_without_subtotals(LandingZone(spark, data_dir).ledger())


def quarterly_expense_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert year-to-date claim balances to quarterly expenses."""
    return trends.ytd_to_quarterly_expenses(LandingZone(spark, data_dir).ledger())
