"""Streaming file ingestion jobs. Outputs are append-only and partitioned by ``batch_no``."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.functions.periods import PERIOD_COLUMNS
from claimbook.operators import file_loads, ingestion
from claimbook.operators.claims import quarterly_totals
from claimbook.scaling.evaluation import ensure_parallelism
from claimbook.sources import csv_files
from claimbook.sources.archives import parse_archives
from claimbook.sources.exports import CONSOLIDATED_SCHEMA
from claimbook.sources.stored import append_only_table
from claimbook.streaming.feed import AVAILABLE_NOW, StreamSource, Pace
from claimbook.workspace import Workspace, checkpointed

_REJECTION_SCHEMA = "problem string, record string"


def stream_ledger_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load the claim lines of each new ledger file exactly once and return the ``load_log``.

    Accepted lines go to ``claim_lines``, partitioned by quarter. Rejected files and records go to
    ``rejected``.
    """
    workspace = Workspace.open(spark, output_dir)
    lines_table = append_only_table(
        workspace,
        "claim_lines",
        f"file_path string, descricao string, {CONSOLIDATED_SCHEMA}",
        *PERIOD_COLUMNS,
    )
    rejected_table = append_only_table(
        workspace, "rejected", f"file_path string, {_REJECTION_SCHEMA}"
    )
    load_log_table = append_only_table(
        workspace,
        "load_log",
        "file_path string, outcome string, records bigint, rejected_records bigint, "
        "kept_lines bigint, valor_despesas decimal(38,2)",
    )

    def write_batch(files_df: DataFrame, batch_no: int) -> None:
        records_df = checkpointed(
            file_loads.mark_kept(csv_files.parse_ledger_files(files_df))
        )
        lines_table.append_batch(records_df.filter("kept"), batch_no)
        rejected_table.append_batch(
            csv_files.get_rejections(records_df, "file_path"), batch_no
        )
        load_log_table.append_batch(
            file_loads.summarize_file_loads(files_df, records_df), batch_no
        )

    StreamSource(workspace, data_dir, "ledger_files", pace).each_batch(write_batch)
    return load_log_table.read().drop("batch_no")


def stream_archive_expenses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Extract newly downloaded archives and append their quarterly totals to ``archive_totals``.

    Unreadable archives and rejected members and records go to ``rejected``.
    """
    workspace = Workspace.open(spark, output_dir)
    totals_table = append_only_table(
        workspace, "archive_totals", f"file_url string, {CONSOLIDATED_SCHEMA}"
    )
    rejected_table = append_only_table(
        workspace,
        "rejected",
        f"file_url string, member_name string, {_REJECTION_SCHEMA}, copies bigint",
    )

    def write_batch(archives_df: DataFrame, batch_no: int) -> None:
        records_df = parse_archives(ensure_parallelism(archives_df, "file_url"))
        member_totals_df, rejected_df = ingestion.member_totals(records_df)
        rejected_table.append_batch(rejected_df, batch_no)
        totals_table.append_batch(
            quarterly_totals(member_totals_df, by=["file_url"]), batch_no
        )

    StreamSource(workspace, data_dir, "filing_archives", pace).each_batch(write_batch)
    return totals_table.read().drop("batch_no")
