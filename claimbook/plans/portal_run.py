"""End-to-end pipeline for every portal, from directory pages to published tables and dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.operators import ingestion, limits
from claimbook.operators.dashboards import build_portal_dashboards
from claimbook.operators.discovery import LATEST_ARCHIVES, locate_registries
from claimbook.operators.report import build_expense_report
from claimbook.plans.ingestion import unpack_latest
from claimbook.plans.landed import LandingZone
from claimbook.plans.publishing import publish_accepted
from claimbook.scaling.evaluation import together
from claimbook.sources import csv_files
from claimbook.sources.archives import parse_stored_blocks
from claimbook.sources.catalog import Warehouse
from claimbook.sources.published import INSURERS, STATISTICS
from claimbook.sources.tables import list_table_files
from claimbook.workspace import Workspace, checkpointed

_INPUTS = ("portals", "listing_pages", "filing_archives", "registry_files")


def portal_to_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the ingest, consolidate, report and publish stages, keeping each portal's data separate.

    Each stage saves its output and is then marked complete for the current input fingerprint. An
    incomplete run resumes if the input files are unchanged; any other run starts from the first
    stage. If ``stage`` is given, only that stage runs, using the previous stage's saved output.
    Returns the output of the last stage executed.
    """
    if stage is not None and stage not in STAGES:
        raise ValueError(f"stage must be one of {', '.join(STAGES)}")
    landed = LandingZone(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    warehouse = Warehouse.open(workspace, database)
    stage_names = list(STAGES)
    files = list_table_files(spark, data_dir, *_INPUTS)
    fingerprint = files.agg(F.hex(F.bit_xor(F.xxhash64(*files.columns)))).first()[0]
    num_completed = _count_completed_stages(workspace, fingerprint)
    if stage and stage_names.index(stage) > num_completed:
        raise ValueError(f"run the stage {stage_names[num_completed]} first")
    for name in [stage] if stage else stage_names[num_completed % len(stage_names) :]:
        _record_progress(workspace, fingerprint, stage_names.index(name))
        output = STAGES[name](landed, warehouse)
        _record_progress(workspace, fingerprint, stage_names.index(name) + 1)
    return output


def serve_portal_dashboards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run all stages and build each portal's dashboard from the insurer and statistics tables."""
    workspace = Workspace.open(spark, output_dir)
    statistics = portal_to_statistics(
        spark, data_dir, workspace.root, database=database
    )
    dashboards = build_portal_dashboards(
        LandingZone(spark, data_dir).table("portals"),
        Warehouse.open(workspace, database).read(INSURERS.per_portal()),
        workspace.load(f"quarantine/{INSURERS.name}"),
        statistics,
    )
    return workspace.save("dashboards", dashboards)


def _count_completed_stages(workspace: Workspace, fingerprint: str) -> int:
    """Count the leading stages that are up to date. Rerunning a stage invalidates later stages."""
    markers = workspace.entries("progress")
    return (
        int(markers[-1].rpartition("-")[2])
        if markers and f"-{fingerprint}-" in markers[-1]
        else 0
    )


def _record_progress(
    workspace: Workspace, fingerprint: str, num_completed: int
) -> None:
    sequence_no = len(workspace.entries("progress"))
    workspace.touch(f"progress/{sequence_no:06}-{fingerprint}-finished-{num_completed}")


def _ingest(landed: LandingZone, warehouse: Warehouse) -> DataFrame:
    members, skipped = unpack_latest(landed, warehouse.workspace, LATEST_ARCHIVES)
    return warehouse.workspace.save_all(raw_members=members, skipped_archives=skipped)[
        0
    ]


def _consolidate(landed: LandingZone, warehouse: Warehouse) -> DataFrame:
    workspace = warehouse.workspace
    records = parse_stored_blocks(workspace.load("member_blocks"))
    member_totals, rejected = ingestion.member_totals(records)
    totals = ingestion.aggregate_portal_totals(
        workspace.load("raw_members"), member_totals
    )
    return workspace.save_all(consolidated=totals, rejected_ledger_files=rejected)[0]


def _report(landed: LandingZone, warehouse: Warehouse) -> DataFrame:
    workspace = warehouse.workspace
    files = landed.table("registry_files")
    registry_urls = locate_registries(
        landed.table("portals"), landed.table("listing_pages")
    )
    registry_urls = checkpointed(registry_urls.withColumnRenamed("csv_url", "file_url"))
    selected_files = ingestion.filter_selected_files(registry_urls, files)
    parsed = checkpointed(csv_files.parse_registry_files(selected_files, scan=files))
    records = csv_files.filter_accepted_records(parsed)

    unmatched_portals = registry_urls.join(
        records.select("file_url").distinct(), "file_url", "left_anti"
    )
    entries, *_ = workspace.save_all(
        registry_entries=records.join(registry_urls, "file_url").drop("outcome"),
        rejected_registry_files=csv_files.get_rejections(parsed, "file_url"),
        portals_without_registry=unmatched_portals.replace(
            "found", "no_records", "outcome"
        ),
    )
    report = build_expense_report(
        workspace.load("consolidated"), entries, by=["portal_id"]
    )
    return workspace.save("report", report)


def _publish(landed: LandingZone, warehouse: Warehouse) -> DataFrame:
    def publish_insurers() -> DataFrame:
        entries = warehouse.workspace.load("registry_entries")
        validated = limits.validate_insurers(entries, by=["portal_id"])
        return publish_accepted(warehouse, INSURERS.per_portal(), validated)

    def publish_statistics() -> DataFrame:
        validated = limits.validate_statistics(warehouse.workspace.load("report"))
        return publish_accepted(warehouse, STATISTICS.per_portal(), validated)

    return together(landed.spark, publish_statistics, publish_insurers)[0]


# Stages in execution order. Each returns the table it saves for the next stage.
STAGES = {
    "ingest": _ingest,
    "consolidate": _consolidate,
    "report": _report,
    "publish": _publish,
}
