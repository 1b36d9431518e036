"""Jobs that join quarterly expenses to the registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.functions.periods import PERIOD_COLUMNS
from claimbook.operators import report, snapshots
from claimbook.operators.claims import DEFAULT_RULES, ClaimRules
from claimbook.operators.registry import apply_latest_names
from claimbook.plans.landed import LandingZone
from claimbook.sources import exports
from claimbook.sources.stored import StoredTable
from claimbook.workspace import Workspace, checkpointed


def insurer_expense_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ClaimRules = DEFAULT_RULES,
) -> DataFrame:
    """Report total, mean and standard deviation of quarterly claims per insurer name and state.

    Only registered insurers with a valid tax ID are included. The totals are staged in
    ``consolidated_csv``, and the report is exported as ``report_csv``.
    """
    landed = LandingZone(spark, data_dir, rules)
    workspace = Workspace.open(spark, output_dir)
    totals = exports.export_consolidated(landed.totals(), workspace, ordered=False)
    return exports.export_report(
        report.build_expense_report(totals, landed.entries()), workspace
    )


def latest_quarters_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_quarters: int = report.WINDOW_QUARTERS,
) -> DataFrame:
    """Export the insurer report for the ledger's last ``num_quarters`` as ``report_csv``."""
    landed = LandingZone(spark, data_dir)
    recent_totals = report.filter_latest_quarters(
        checkpointed(landed.totals()), num_quarters
    )
    observations = report.observations(recent_totals, landed.entries())
    summary = report.summarize(
        observations, report.REPORT_KEY, observations=F.count("*")
    )
    return exports.export_report(summary, Workspace.open(spark, output_dir))


def report_with_latest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the insurer report with each company's latest name, so renames do not split totals."""
    landed = LandingZone(spark, data_dir)
    observations = report.observations(
        landed.totals(), apply_latest_names(landed.registry())
    )
    return report.summarize(
        observations, report.REPORT_KEY, registrations=F.count_distinct("reg_ans")
    )


def rolling_report_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_quarters: int = report.WINDOW_QUARTERS,
) -> DataFrame:
    """Backfill the ranked insurer report for the rolling window ending at each past quarter.

    Overwrites and returns only the recomputed partitions of the ``rolling_reports`` table.
    """
    landed = LandingZone(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    totals = checkpointed(landed.totals())
    reports = report.rolling_reports(totals, landed.entries(), num_quarters)
    table = StoredTable(
        workspace, "rolling_reports", reports.schema.toDDL(), PERIOD_COLUMNS
    )
    table.replace_partitions(reports)
    return table.read_quarters_of(totals)


def enrich_quarterly_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ``enriched_csv``: quarterly expenses with each insurer's tax ID, name and state."""
    landed = LandingZone(spark, data_dir)
    enriched = report.enrich(landed.totals(), landed.entries())
    path = Workspace.open(spark, output_dir).path("enriched_csv")
    exports.write_csv(enriched, path)
    return exports.read_csv(spark, path, enriched.schema)


def expenses_with_registry_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each quarterly total to the insurer's tax ID, name and state as of quarter end."""
    landed = LandingZone(spark, data_dir)
    versions = snapshots.build_version_history(landed.table("registry_snapshots"))
    return snapshots.join_versions_as_of(landed.totals(), versions)
