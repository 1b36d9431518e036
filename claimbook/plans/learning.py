"""Machine learning jobs on filing data."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.models import forecast, identities, risk, suspects
from claimbook.operators.limits import assign_statistics_ids
from claimbook.plans.landed import LandingZone
from claimbook.workspace import Workspace, checkpointed


def forecast_quarterly_expenses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2025,
    quarter: int = 4,
) -> DataFrame:
    """Forecast each insurer's claim total for a quarter from earlier quarters.

    Predictions and actuals are saved as ``forecasts``. ``forecast_scores`` compares the model's
    error with a naive baseline that repeats the previous quarter.
    """
    workspace = Workspace.open(spark, output_dir)
    totals = checkpointed(LandingZone(spark, data_dir).totals())
    forecasts = workspace.save(
        "forecasts", forecast.forecast_quarter(totals, year, quarter)
    )
    workspace.save("forecast_scores", forecast.forecast_scores(forecasts))
    return forecasts


def cluster_insurer_risk(
    spark: SparkSession, data_dir: str, num_profiles: int = risk.PROFILES
) -> DataFrame:
    """Cluster insurers into risk profiles by the size and variability of their expenses."""
    return risk.assign_risk_profiles(
        assign_statistics_ids(LandingZone(spark, data_dir).statistics()), num_profiles
    )


def score_suspect_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline for each insurer and rank all filings by anomaly score."""
    return suspects.score_filing_anomalies(LandingZone(spark, data_dir).ledger())


def resolve_insurer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve which registrations and malformed ledger keys refer to the same company over time."""
    landed = LandingZone(spark, data_dir)
    snapshots = landed.table("registry_snapshots")
    return identities.resolve_identities(landed.ledger(), landed.registry(), snapshots)
