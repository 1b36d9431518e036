"""Streaming job for incoming registry snapshots."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.operators.registry import with_cnpj_check
from claimbook.operators.snapshots import clean_snapshot_rows, get_latest_entries
from claimbook.sources.merged import Changes, MergedTable
from claimbook.streaming.feed import AVAILABLE_NOW, StreamSource, Pace
from claimbook.workspace import Workspace


def stream_registry_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each insurer's latest registry entry into ``insurers``, handling out-of-order rows."""
    workspace = Workspace.open(spark, output_dir)
    insurers_table = MergedTable(
        workspace,
        "insurers",
        "registro_ans string, cnpj string, razao_social string, uf string, "
        "snapshot_date date, cnpj_valido boolean",
        "registro_ans",
        lambda df: get_latest_entries(df, "cnpj_valido"),
    )

    def compute_changes(batch_df: DataFrame, batch_no: int) -> Changes:
        return {
            insurers_table: with_cnpj_check(
                get_latest_entries(clean_snapshot_rows(batch_df))
            )
        }

    StreamSource(workspace, data_dir, "registry_snapshots", pace).merge(compute_changes)
    return insurers_table.read()
