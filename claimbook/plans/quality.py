"""Data quality jobs for the ledger and the results derived from it."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.operators import (
    accounts,
    ledger_quality,
    profiling,
    reconciliation,
    trends,
)
from claimbook.operators.report import build_expense_report
from claimbook.plans.landed import LandingZone
from claimbook.plans.publishing import publish_report
from claimbook.sources.catalog import Warehouse
from claimbook.workspace import Workspace, checkpointed


def reconcile_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the statistics and reconcile row counts and amounts by stage, from the raw ledger."""
    landed = LandingZone(spark, data_dir)
    groups = checkpointed(reconciliation.claim_groups(landed.ledger()))
    report = checkpointed(
        build_expense_report(reconciliation.placed_totals(groups), landed.entries())
    )
    published = publish_report(
        Warehouse.open(Workspace.open(spark, output_dir), database), report
    )
    return reconciliation.stage_balances(groups, landed.entries(), report, published)


def unreported_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the insurers excluded from the report, with the reason and the excluded amount."""
    landed = LandingZone(spark, data_dir)
    return reconciliation.left_out_insurers(landed.totals(), landed.entries())


def ledger_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source file for missing keys, invalid dates and amounts coerced to zero."""
    return ledger_quality.profile_files(LandingZone(spark, data_dir).ledger())


def claim_filter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which descriptions the keyword filter matches or misses, with their amounts."""
    return ledger_quality.keyword_coverage(LandingZone(spark, data_dir).ledger())


def repeated_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and resubmitted lines inflate each quarterly total."""
    return ledger_quality.measure_duplicate_inflation(
        LandingZone(spark, data_dir).ledger()
    )


def subtotal_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filed subtotals that differ from the sum of their detail accounts."""
    return accounts.find_unbalanced_subtotals(LandingZone(spark, data_dir).ledger())


def missing_filing_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive quarters in which a registered insurer has no claim expenses."""
    landed = LandingZone(spark, data_dir)
    return trends.find_filing_gaps(checkpointed(landed.totals()), landed.registry())


def outlier_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag totals ten times above or below the insurer's median, which can indicate unit errors."""
    return trends.find_median_outliers(LandingZone(spark, data_dir).totals())


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    draws: int = ledger_quality.AUDIT_SAMPLE_SIZE,
) -> DataFrame:
    """Sample totals reproducibly for manual audit, saving their raw lines as ``audit_lines``."""
    lines = ledger_quality.sample_audit_lines(
        LandingZone(spark, data_dir).ledger(), draws
    )
    return ledger_quality.aggregate_audit_totals(
        Workspace.open(spark, output_dir).save("audit_lines", lines)
    )


def approx_quarter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ledger's distinct insurer and account counts per quarter, year and overall."""
    return profiling.estimate_coverage(LandingZone(spark, data_dir).ledger())


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of claim line amounts per quarter."""
    return profiling.estimate_quantiles(LandingZone(spark, data_dir).ledger())


def heavy_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the insurers that each account for at least 0.1% of all ledger lines."""
    return profiling.find_heavy_hitters(LandingZone(spark, data_dir).ledger())
