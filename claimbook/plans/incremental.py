"""Jobs that incrementally merge new deliveries into stored tables instead of rebuilding them.

Rerun a job with the same ``output_dir`` to ingest newly landed data or resume an interrupted
run. Data that has already been merged is skipped.
"""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.operators import deliveries, snapshots
from claimbook.scaling.joins import Lookup
from claimbook.sources.exports import CONSOLIDATED_SCHEMA
from claimbook.sources.merged import Changes, CommitLog, MergedTable
from claimbook.sources.stored import StoredTable, append_only_table
from claimbook.sources.tables import SCHEMAS, read_table, list_table_files
from claimbook.workspace import Workspace, checkpointed

Transform = Callable[[DataFrame], DataFrame]

DEFAULT_BATCHES = 3


def merge_ledger_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge newly landed files, including late-arriving ones, into ``quarterly_totals``."""
    schema = f"{CONSOLIDATED_SCHEMA}, line_count bigint, last_landed_at timestamp_ntz"
    workspace = Workspace.open(spark, output_dir)
    table = MergedTable(
        workspace, "quarterly_totals", schema, "reg_ans", deliveries.add_totals
    )
    return _merge_new_files(data_dir, table, deliveries.file_totals, batches)


def upsert_restated_filings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert quarterly filings into ``latest_filings`` so restatements replace earlier filings."""
    schema = f"{CONSOLIDATED_SCHEMA}, source_file string, landed_at timestamp_ntz, filings bigint"
    workspace = Workspace.open(spark, output_dir)
    table = MergedTable(
        workspace, "latest_filings", schema, "reg_ans", deliveries.latest_filings
    )

    def summarize_filings(lines: DataFrame) -> DataFrame:
        return deliveries.filing_totals(lines).withColumn("filings", F.lit(1))

    return _merge_new_files(data_dir, table, summarize_filings, batches)


def _merge_new_files(
    data_dir: str, table: MergedTable, summarize: Transform, batches: int
) -> DataFrame:
    """Merge deliveries not yet in ``merged_files``, split into ``batches`` landing-time buckets.

    ``summarize`` aggregates lines per delivery and runs once for all batches. Ledger Parquet
    files read by a completed run are recorded in ``read_inputs`` and skipped on later runs.
    """
    workspace = table.workspace
    input_files = unread_files = list_table_files(
        workspace.spark, data_dir, "ledger_lines"
    )
    if workspace.exists("read_inputs/_SUCCESS"):
        unread_files = input_files.subtract(workspace.load("read_inputs"))
    # Safe to collect: Spark already keeps a scan's file list on the driver.
    if not (paths := [row.path for row in unread_files.collect()]):
        return table.read()
    escaped_paths = (re.sub(r"[*?{}\[\]\\]", r"\\\g<0>", path) for path in paths)
    ledger = workspace.spark.read.schema(SCHEMAS["ledger_lines"]).parquet(
        *escaped_paths
    )

    commit_log = CommitLog(workspace)
    file_log = append_only_table(workspace, "merged_files", "source_file string")
    # The file log is a write-ahead log: entries are valid only once their batch is committed.
    merged_files = file_log.read().filter(F.col("batch_no") < len(commit_log.applied))
    pending_files = deliveries.get_file_landing_times(ledger).join(
        merged_files, "source_file", "left_anti"
    )
    file_buckets = Lookup(
        deliveries.bucket_by_landing_time(pending_files, batches), ["source_file"]
    )
    file_summaries = checkpointed(
        file_buckets.join(summarize(file_buckets.narrow(ledger)))
    )

    def prepare_batch(bucket: int) -> Changes:
        in_bucket = F.col("span") == bucket
        file_log.append_batch(
            file_buckets.table.filter(in_bucket), len(commit_log.applied)
        )
        return {table: file_summaries.filter(in_bucket)}

    for bucket in sorted(file_buckets.table.agg(F.collect_set("span")).first()[0]):
        commit_log.apply(str(len(commit_log.applied)), partial(prepare_batch, bucket))
    workspace.save("read_inputs", input_files)
    return table.read()


def upsert_registry_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert registry snapshots into ``insurers``, oldest first, keeping removed insurers as inactive.

    Rows with a null key are written to ``keyless_rows``.
    """
    workspace = Workspace.open(spark, output_dir)
    registry_snapshots = read_table(spark, data_dir, "registry_snapshots")
    insurers = MergedTable(
        workspace,
        "insurers",
        "registro_ans string, cnpj string, razao_social string, uf string, "
        "first_seen date, last_seen date",
        "registro_ans",
        snapshots.combine_sightings,
    )
    commit_log = CommitLog(workspace)
    snapshot_date = F.col("snapshot_date")
    # Safe to collect: there is only one value per snapshot date.
    available_dates = set(
        registry_snapshots.agg(F.collect_set(snapshot_date.cast("string"))).first()[0]
    )
    pending_dates = sorted(available_dates - commit_log.applied)

    null_key_table = StoredTable(
        workspace, "keyless_rows", registry_snapshots.schema.toDDL(), ["snapshot_date"]
    )
    null_key_table.replace_partitions(
        registry_snapshots.filter(
            F.isnull("registro_operadora") & snapshot_date.isin(pending_dates)
        )
    )

    def prepare_batch(date: str) -> Changes:
        return {
            insurers: snapshots.snapshot_to_upserts(
                registry_snapshots.filter(snapshot_date == F.lit(date).cast("date"))
            )
        }

    for date in pending_dates:
        commit_log.apply(date, partial(prepare_batch, date))
    latest_date = F.lit(max(commit_log.applied, default=None)).cast("date")
    return insurers.read().withColumn("active", F.col("last_seen") == latest_date)
