"""Jobs that read raw ledger and registry files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.operators.claims import DEFAULT_RULES, ClaimRules, consolidate_records
from claimbook.sources import csv_files
from claimbook.sources.exports import export_consolidated
from claimbook.sources.tables import read_table
from claimbook.workspace import Workspace


def read_ledger_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read ledger files with varying column order and quoting into one table of string columns.

    Rejected files and records are saved with their reasons in ``records/status=quarantined``.
    """
    parsed = csv_files.parse_ledger_files(read_table(spark, data_dir, "ledger_files"))
    return _store_records(parsed, Workspace.open(spark, output_dir))


def read_registry_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read registry files, handling padded headers, either key column name and mojibake.

    Rejected files and records are saved with their reasons in ``records/status=quarantined``.
    """
    parsed = csv_files.parse_registry_files(
        read_table(spark, data_dir, "registry_files")
    )
    return _store_records(parsed, Workspace.open(spark, output_dir))


def ledger_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ledger header layout, when it appeared and which columns it is missing."""
    return csv_files.summarize_header_layouts(
        read_table(spark, data_dir, "ledger_files")
    )


def consolidate_ledger_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ClaimRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate raw ledger files into ``consolidated_csv``: claim expenses per insurer and quarter.

    Unreadable files and records are written to ``rejected`` without failing the job.
    """
    workspace = Workspace.open(spark, output_dir)
    parsed = csv_files.parse_ledger_files(read_table(spark, data_dir, "ledger_files"))
    totals, rejected = consolidate_records(parsed, source=["file_path"], rules=rules)
    workspace.save("rejected", rejected)
    return export_consolidated(totals, workspace)


def _store_records(parsed: DataFrame, workspace: Workspace) -> DataFrame:
    """Write all rows partitioned by status, so files are parsed once, and return accepted rows."""
    status = F.when(F.col("problem").isNull(), "accepted").otherwise("quarantined")
    stored = workspace.save("records", parsed.withColumn("status", status), ["status"])
    return stored.filter(F.col("status") == "accepted").drop(
        "status", "problem", "record"
    )
