"""End-to-end pipeline for one source, from ledger files or ZIP archives to published tables."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.operators.claims import DEFAULT_RULES, ClaimRules, consolidate_records
from claimbook.operators.rankings import build_all_rankings
from claimbook.operators.report import build_expense_report
from claimbook.plans.landed import LandingZone
from claimbook.plans.publishing import publish_registry, publish_report
from claimbook.scaling.evaluation import ensure_parallelism
from claimbook.sources import csv_files, exports, folders
from claimbook.sources.archives import MEMBER_KEY, parse_archives
from claimbook.sources.catalog import Warehouse
from claimbook.workspace import Workspace, checkpointed


def archives_to_rankings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    archive_dir: str | None = None,
    rules: ClaimRules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest all archives, publish the registry and report tables, and return the three rankings.

    Reads ZIP files from ``archive_dir`` if given, otherwise the ``filing_archives`` table. All
    archive members are included, even republished ones; unreadable input goes to ``rejected``.
    """
    landing_zone = LandingZone(spark, data_dir)
    warehouse = Warehouse.open(Workspace.open(spark, output_dir), database)
    if archive_dir:
        archives = folders.read_archives(spark, archive_dir)
    else:
        archives = landing_zone.table("filing_archives")
    return build_all_rankings(
        _publish(
            warehouse, *_compute_archive_totals(archives, rules), landing_zone.entries()
        )
    )


def publish_folder(
    spark: SparkSession,
    raw_dir: str,
    registry_file: str,
    output_dir: str | None = None,
    database: str | None = None,
    rules: ClaimRules = DEFAULT_RULES,
    zipped: bool = False,
) -> Warehouse:
    """Consolidate a directory of ledger files and publish the registry and report tables.

    Ledger files may be of any size. If ``zipped`` is set, they are read from the directory's ZIP
    archives. The consolidated and report CSV exports are written to ``output_dir``.
    """
    workspace = Workspace.open(spark, output_dir)
    raw_registry = folders.read_downloads(spark, registry_file)
    registry = checkpointed(csv_files.parse_registry_files(raw_registry))
    workspace.save("rejected_registry", csv_files.get_rejections(registry, "file_url"))
    registry_entries = csv_files.filter_accepted_records(registry)
    if registry_entries.isEmpty():
        raise ValueError(
            f"{registry_file} holds no registry records; nothing was published"
        )

    if zipped:
        totals, rejected = _compute_archive_totals(
            folders.read_archives(spark, raw_dir), rules
        )
    else:
        ledger = folders.read_csv_folder(spark, raw_dir, csv_files.LEDGER_LAYOUT)
        totals, rejected = consolidate_records(
            ledger, source=["file_path"], rules=rules
        )
    warehouse = Warehouse.open(workspace, database)
    _publish(warehouse, totals, rejected, registry_entries)
    return warehouse


def _compute_archive_totals(
    archives: DataFrame, rules: ClaimRules
) -> tuple[DataFrame, DataFrame]:
    records = parse_archives(ensure_parallelism(archives, "file_url"))
    return consolidate_records(records, source=MEMBER_KEY, rules=rules)


def _publish(
    warehouse: Warehouse,
    totals: DataFrame,
    rejected: DataFrame,
    registry_entries: DataFrame,
) -> DataFrame:
    """Write rejections and CSV exports, publish the registry and report, and return statistics."""
    workspace = warehouse.workspace
    workspace.save("rejected", rejected)
    exports.export_consolidated(totals, workspace)
    report = exports.export_report(
        build_expense_report(totals, registry_entries), workspace
    )
    publish_registry(warehouse, registry_entries)
    return publish_report(warehouse, report)
