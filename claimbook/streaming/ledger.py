"""Streaming jobs for incoming ledger lines.

Filings can arrive years late and must still be counted, so no job sets a watermark. Aggregates that
grow with the ledger are stored in merged tables, where each batch adds only the affected keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.functions.money import MONEY_TYPE
from claimbook.functions.periods import PERIOD_COLUMNS
from claimbook.operators import deliveries, report
from claimbook.operators.claims import (
    DEFAULT_RULES,
    INSURER_QUARTER_KEY,
    LINE_DEDUP_KEY,
    consolidate,
    kept_lines,
    quarterly_totals,
)
from claimbook.operators.registry import repair_entries
from claimbook.scaling.joins import Lookup
from claimbook.sources.exports import CONSOLIDATED_SCHEMA
from claimbook.sources.merged import Changes, MergedTable, keep_latest_version
from claimbook.sources.stored import append_only_table
from claimbook.sources.tables import read_table
from claimbook.streaming.feed import AVAILABLE_NOW, StreamSource, Pace
from claimbook.workspace import Workspace, checkpointed


def stream_quarterly_expenses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update ``quarterly_totals`` with claim expenses per insurer and quarter."""
    workspace = Workspace.open(spark, output_dir)
    totals_table = _quarterly_totals_table(workspace)

    def compute_changes(batch_df: DataFrame, batch_no: int) -> Changes:
        return {totals_table: kept_lines(batch_df).withColumn("line_count", F.lit(1))}

    StreamSource(workspace, data_dir, "ledger_lines", pace).merge(compute_changes)
    return totals_table.read()


def stream_distinct_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update ``quarterly_totals``, deduplicating lines against the full history.

    Each unique line is stored in ``distinct_lines``, which is used to detect duplicates.
    """
    workspace = Workspace.open(spark, output_dir)
    totals_table = _quarterly_totals_table(workspace)
    line_schema = (
        "cd_conta string, descricao string, vl_saldo_final string, digest bigint"
    )
    seen_table = append_only_table(
        workspace,
        "distinct_lines",
        f"{CONSOLIDATED_SCHEMA}, {line_schema}",
        *PERIOD_COLUMNS,
    )

    def compute_changes(batch_df: DataFrame, batch_no: int) -> Changes:
        digest = F.xxhash64(*LINE_DEDUP_KEY).alias("digest")
        new_df = kept_lines(batch_df).select(*LINE_DEDUP_KEY, digest).distinct()
        if batch_no:
            # Prefilter the history so that only likely duplicates of this batch are shuffled.
            batch_lookup = Lookup(new_df, ["digest"])
            history_df = seen_table.read_quarters_of(batch_lookup.table).filter(
                F.col("batch_no") < batch_no
            )
            new_df = batch_lookup.table.subtract(
                batch_lookup.narrow(history_df).select(*new_df.columns)
            )
        seen_table.append_batch(
            new_df.withColumn("valor_despesas", DEFAULT_RULES.expense()), batch_no
        )
        appended_df = seen_table.read().filter(F.col("batch_no") == batch_no)
        return {totals_table: appended_df.withColumn("line_count", F.lit(1))}

    StreamSource(workspace, data_dir, "ledger_lines", pace).merge(compute_changes)
    return totals_table.read()


def stream_insurer_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update ``insurer_report``, recomputing only the insurers each batch affects.

    Statistics are computed over quarterly totals, which are maintained in ``quarterly_totals``.
    """
    workspace = Workspace.open(spark, output_dir)
    totals_table = MergedTable(
        workspace, "quarterly_totals", CONSOLIDATED_SCHEMA, "reg_ans", quarterly_totals
    )
    metrics_schema = ", ".join(f"{name} {MONEY_TYPE}" for name in report.REPORT_METRICS)
    report_table = MergedTable(
        workspace,
        "insurer_report",
        f"razao_social string, uf string, {metrics_schema}, version bigint",
        "razao_social",
        keep_latest_version(*report.REPORT_KEY),
    )
    registry_df = repair_entries(read_table(spark, data_dir, "insurer_registry"))
    entries_df = checkpointed(
        report.prepare_report_entries(registry_df).filter(report.is_reportable())
    )

    def compute_changes(batch_df: DataFrame, batch_no: int) -> Changes:
        batch_totals_df = checkpointed(consolidate(batch_df))
        batch_keys = Lookup(batch_totals_df.select("reg_ans").distinct(), ["reg_ans"])
        filers_df = batch_keys.matching(entries_df)
        affected_keys = Lookup(
            filers_df.select(*report.REPORT_KEY).distinct(), report.REPORT_KEY
        )
        # A report row aggregates all registrations with its name and state, in this batch or not.
        affected_df = affected_keys.matching(entries_df)
        history_df = totals_table.read_matching(
            Lookup(affected_df.select("reg_ans").distinct(), ["reg_ans"])
        )
        enriched_df = quarterly_totals(history_df.unionByName(batch_totals_df)).join(
            affected_df, "reg_ans"
        )
        updates_df = report.summarize(enriched_df, report.REPORT_KEY)
        return {
            totals_table: batch_totals_df,
            report_table: updates_df.withColumn("version", F.lit(batch_no)),
        }

    StreamSource(workspace, data_dir, "ledger_lines", pace).merge(compute_changes)
    return report_table.read().drop("version")


def stream_restatement_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``alerts`` for quarters that were refiled with a different claim total.

    All ``filings`` are retained so that an alert can be corrected or retracted when an earlier
    filing, or the rest of a partial one, arrives late.
    """
    workspace = Workspace.open(spark, output_dir)
    filing_schema = f"reg_ans string, ano int, trimestre int, source_file string, valor_despesas {MONEY_TYPE}"
    filings_table = MergedTable(
        workspace,
        "filings",
        f"{filing_schema}, landed_at timestamp_ntz",
        "reg_ans",
        deliveries.add_filing_parts,
    )
    change_schema = f"previous_file string, previous_valor {MONEY_TYPE}, difference {MONEY_TYPE}, version bigint"
    alerts_table = MergedTable(
        workspace,
        "alerts",
        f"{filing_schema}, {change_schema}",
        "reg_ans",
        keep_latest_version(*deliveries.FILING_KEY),
    )
    is_active = F.col("difference") != 0

    def compute_changes(batch_df: DataFrame, batch_no: int) -> Changes:
        new_filings_df = checkpointed(deliveries.filing_totals(batch_df))
        affected_keys = Lookup(
            new_filings_df.select(*INSURER_QUARTER_KEY).distinct(), INSURER_QUARTER_KEY
        )
        merged_df = deliveries.add_filing_parts(
            filings_table.read_matching(affected_keys).unionByName(new_filings_df)
        )
        # Retract all alerts for the affected quarters, then re-emit those that still apply.
        retracted_df = alerts_table.read_matching(affected_keys).filter(is_active)
        retracted_df = retracted_df.withColumns(
            {"difference": F.lit(0), "version": F.lit(2 * batch_no)}
        )
        new_alerts_df = deliveries.find_restatements(merged_df).withColumn(
            "version", F.lit(2 * batch_no + 1)
        )
        return {
            filings_table: new_filings_df,
            alerts_table: retracted_df.unionByName(new_alerts_df),
        }

    StreamSource(workspace, data_dir, "ledger_lines", pace).merge(compute_changes)
    return alerts_table.read().filter(is_active).drop("version")


def stream_late_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track how much of each week's claim expense is for long-closed quarters.

    The ``weekly_arrivals`` output has only one row per week, so it is kept in streaming state.
    """
    source = StreamSource(
        Workspace.open(spark, output_dir), data_dir, "ledger_lines", pace
    )
    return source.keep_aggregate("weekly_arrivals", deliveries.weekly_lateness)


def _quarterly_totals_table(workspace: Workspace) -> MergedTable:
    def merge_totals(partial_totals_df: DataFrame) -> DataFrame:
        return quarterly_totals(
            partial_totals_df, F.sum("line_count").alias("line_count")
        )

    schema = f"{CONSOLIDATED_SCHEMA}, line_count bigint"
    return MergedTable(workspace, "quarterly_totals", schema, "reg_ans", merge_totals)
