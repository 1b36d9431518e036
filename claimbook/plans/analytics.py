"""Jobs that rank insurers and states and analyze expense trends.

Statistics are computed from the landing zone tables. To rank an already published table, use the
``ranking`` command or pass the table to the functions in ``claimbook.operators.rankings``.
"""

from pyspark.sql import DataFrame, SparkSession

from claimbook.operators import accounts, rankings, trends
from claimbook.operators.rankings import RANKING_SIZE
from claimbook.operators.report import observations
from claimbook.plans.landed import LandingZone
from claimbook.sources.exports import write_json
from claimbook.workspace import Workspace, checkpointed

_TIE_BREAK = "load_order"


def top_insurers(
    spark: SparkSession, data_dir: str, count: int = RANKING_SIZE
) -> DataFrame:
    """Rank the insurers with the highest claim expenses."""
    return rankings.largest_insurers(
        LandingZone(spark, data_dir).statistics(), count, _TIE_BREAK
    )


def top_states(
    spark: SparkSession, data_dir: str, count: int = RANKING_SIZE
) -> DataFrame:
    """Rank the states with the highest claim expenses, including their mean and insurer count."""
    return rankings.largest_states(LandingZone(spark, data_dir).statistics(), count)


def top_insurers_per_state(
    spark: SparkSession, data_dir: str, count: int = RANKING_SIZE
) -> DataFrame:
    """Rank the largest insurers in each state, with their share of the state's claim expenses."""
    statistics = checkpointed(LandingZone(spark, data_dir).statistics())
    return rankings.rank_insurers_by_state(statistics, count, _TIE_BREAK)


def volatile_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the insurers whose quarterly expenses vary more than average, most volatile first."""
    statistics = checkpointed(LandingZone(spark, data_dir).statistics())
    return rankings.above_average_deviation(statistics, _TIE_BREAK)


def expense_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dashboard summary (total, mean, top five insurers) and export ``summary_json``."""
    statistics = checkpointed(LandingZone(spark, data_dir).statistics())
    summary = checkpointed(
        rankings.build_dashboard_summary(statistics, tie_break=_TIE_BREAK)
    )
    write_json(summary, Workspace.open(spark, output_dir).path("summary_json"))
    return summary


def state_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up claim expenses by state and period at every dashboard drill-down grain."""
    landing_zone = LandingZone(spark, data_dir)
    return trends.rollup_by_state_and_period(
        observations(landing_zone.totals(), landing_zone.entries())
    )


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market concentration of claim expenses per state and quarter."""
    landing_zone = LandingZone(spark, data_dir)
    return trends.compute_concentration_by_state(
        observations(landing_zone.totals(), landing_zone.entries())
    )


def claims_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each insurer's year-to-date loss ratio (claim expenses divided by premiums)."""
    return accounts.compute_loss_ratios(LandingZone(spark, data_dir).ledger())


def expense_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth for each quarterly total, alongside market growth."""
    return trends.compute_yoy_growth(
        checkpointed(LandingZone(spark, data_dir).totals())
    )


def insurers_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the insurers above the market mean in at least two of the latest three quarters."""
    return trends.find_insurers_above_mean(
        checkpointed(LandingZone(spark, data_dir).totals())
    )
