"""Jobs that inspect the insurer registry and its historical snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.operators import affiliations, limits, registry, snapshots
from claimbook.plans.landed import LandingZone
from claimbook.sources.tables import read_table
from claimbook.workspace import Workspace


def repair_insurer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair names whose UTF-8 bytes were decoded as Latin-1, and trim them for publication."""
    return registry.compare_name_repairs(LandingZone(spark, data_dir).registry())


def validate_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the check digits of every registered tax ID and report each failure reason."""
    tax_ids = (
        LandingZone(spark, data_dir).registry().select("registro_operadora", "cnpj")
    )
    return registry.with_cnpj_check(tax_ids)


def registry_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registry's key and length constraint violations before it is loaded."""
    validated = limits.validate_insurers(LandingZone(spark, data_dir).entries())
    return validated.select(
        F.col("registro_ans").alias("registro_operadora"), F.inline("violations")
    )


def latest_name_per_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name from the most recent registration of each valid tax ID."""
    return registry.get_latest_names(LandingZone(spark, data_dir).registry())


def similar_insurer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate names within a state, which the report counts as different companies."""
    return affiliations.find_similar_names(LandingZone(spark, data_dir).registry())


def insurer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total expenses by business group, linking registrations by shared tax ID roots and names."""
    landed = LandingZone(spark, data_dir)
    return affiliations.find_business_groups(landed.registry(), landed.totals())


def registry_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the insurers added, removed or changed between consecutive registry snapshots."""
    return snapshots.diff_snapshots(read_table(spark, data_dir, "registry_snapshots"))


def registry_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ``registry_history`` table of each insurer's versions and their validity dates."""
    versions = snapshots.build_version_history(
        read_table(spark, data_dir, "registry_snapshots")
    )
    return Workspace.open(spark, output_dir).save("registry_history", versions)
