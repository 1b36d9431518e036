"""Jobs that extract filing archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.functions.periods import PERIOD_COLUMNS
from claimbook.operators import ingestion
from claimbook.operators.discovery import LATEST_ARCHIVES, select_latest_archives
from claimbook.plans.landed import LandingZone
from claimbook.scaling.evaluation import ensure_parallelism
from claimbook.sources.archives import (
    BLOCK_WRITE_OPTIONS,
    list_members,
    parse_archives,
    unpack,
)
from claimbook.sources.exports import CONSOLIDATED_SCHEMA
from claimbook.sources.raw_folder import with_raw_paths, write_raw_files
from claimbook.sources.stored import append_only_table
from claimbook.sources.tables import read_table
from claimbook.workspace import Workspace, checkpointed

BACKFILL_BATCHES = 3


def expand_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract every downloaded archive, reporting corrupt archives instead of failing.

    Writes the contents to ``members``, keyed by archive and member name, and the reason for each
    failure to ``unreadable_archives``.
    """
    workspace = Workspace.open(spark, output_dir)
    archives = read_table(spark, data_dir, "filing_archives")
    blocks = unpack(ensure_parallelism(archives, "file_url"))
    members = list_members(
        workspace.save("members", blocks, options=BLOCK_WRITE_OPTIONS)
    )
    is_readable = F.col("error").isNull()
    workspace.save(
        "unreadable_archives", members.filter(~is_readable).select("file_url", "error")
    )
    return members.withColumn("readable", is_readable).drop("error")


def ingest_latest_filings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_archives: int = LATEST_ARCHIVES,
) -> DataFrame:
    """Extract each portal's latest ``max_archives`` archives to its raw folder and list the members.

    ``raw_folders`` records each portal's current folder, and ``raw_members`` each member's path.
    Missing or corrupt archives go to ``skipped_archives``, with no fallback to an older archive.
    ``member_counts`` records how many members were extracted and how many relate to claims.
    """
    workspace = Workspace.open(spark, output_dir)
    extracted, skipped = unpack_latest(
        LandingZone(spark, data_dir), workspace, max_archives
    )
    members, *_ = workspace.save_all(
        raw_members=with_raw_paths(extracted),
        skipped_archives=skipped,
        member_counts=ingestion.member_counts(extracted),
    )
    write_raw_files(workspace.load("member_blocks"), members, workspace.path(""))
    workspace.save("raw_folders", members.select("portal_id", "raw_dir").distinct())
    return members.drop("copies", "raw_dir", "raw_path")


def unpack_latest(
    landed: LandingZone, workspace: Workspace, max_archives: int
) -> tuple[DataFrame, DataFrame]:
    """Extract to ``member_blocks`` and return each portal's members and skipped archives."""
    archives = landed.table("filing_archives")
    selected = checkpointed(
        select_latest_archives(landed.listed_archives(), max_archives)
    )
    blocks = unpack(ingestion.prepare_selected_archives(selected, archives))
    members = list_members(
        workspace.save("member_blocks", blocks, options=BLOCK_WRITE_OPTIONS)
    )
    skipped = ingestion.skipped_archives(selected, archives, members)
    return ingestion.deduplicate_archive_members(selected, members), skipped


def ingestion_run_summary(
    spark: SparkSession, data_dir: str, max_archives: int = LATEST_ARCHIVES
) -> DataFrame:
    """Count the archives and members discovered, ingested and skipped for each portal."""
    landed = LandingZone(spark, data_dir)
    archives = landed.table("filing_archives")
    listed = checkpointed(landed.listed_archives())
    selected = select_latest_archives(listed, max_archives)
    metadata = unpack(
        ingestion.prepare_selected_archives(selected, archives), contents=False
    )
    members = checkpointed(list_members(metadata))
    return ingestion.count_ingestion_stages(
        landed.table("portals"),
        listed,
        ingestion.skipped_archives(selected, archives, members),
        ingestion.deduplicate_archive_members(selected, members),
        max_archives,
    )


def backfill_all_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Consolidate every portal's full archive history, deduplicating republished files.

    Archives are parsed into ``member_totals`` in separately committed ``batches``. A rerun with the
    same ``output_dir`` parses only new or changed archives. The result is saved as ``totals``,
    partitioned by quarter. Unreadable data goes to ``rejected`` and missing archives to
    ``absent_archives``.
    """
    landed = LandingZone(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    archives = landed.table("filing_archives")
    listed = checkpointed(
        landed.listed_archives().select("portal_id", "file_url").distinct()
    )
    workspace.save("absent_archives", listed.join(archives, "file_url", "left_anti"))
    member_totals, rejected = _consolidate_archives(
        listed, archives, workspace, batches
    )
    workspace.save("rejected", rejected)
    totals = ingestion.aggregate_portal_totals(
        ingestion.deduplicate_members_by_content(listed, member_totals), member_totals
    )
    return workspace.save("totals", totals, partition_by=PERIOD_COLUMNS)


def _consolidate_archives(
    listed: DataFrame, archives: DataFrame, workspace: Workspace, batches: int
) -> list[DataFrame]:
    """Parse unprocessed archives and return the totals and rejections for all listed archives."""
    member_schema = "file_url string, member_name string"
    version_keys = ["file_url", "digest"]
    output_tables = [
        append_only_table(
            workspace,
            "member_totals",
            f"{member_schema}, sha256 string, {CONSOLIDATED_SCHEMA}",
        ),
        append_only_table(
            workspace,
            "member_problems",
            f"{member_schema}, problem string, record string, copies bigint",
        ),
    ]
    processed = append_only_table(
        workspace, "processed_archives", "file_url string, digest bigint"
    )
    # A batch is committed once its marker file exists; an interrupted batch is rewritten.
    next_batch_no = len(workspace.entries("finished"))
    committed = processed.read().filter(F.col("batch_no") < next_batch_no)
    digests = archives.select("file_url", F.xxhash64("file_bytes").alias("digest"))
    manifest = checkpointed(
        digests.join(listed.select("file_url").distinct(), "file_url")
        .join(committed, version_keys, "left")
        .withColumn(
            "share",
            F.when(F.isnull("batch_no"), F.pmod(F.xxhash64("file_url"), batches)),
        )
    )
    for bucket in sorted(manifest.agg(F.collect_set("share")).first()[0]):
        batch = manifest.filter(F.col("share") == bucket)
        records = parse_archives(ingestion.prepare_selected_archives(batch, archives))
        for table, df in zip(
            [*output_tables, processed], [*ingestion.member_totals(records), batch]
        ):
            table.append_batch(df, next_batch_no)
        workspace.touch(f"finished/{next_batch_no}")
        next_batch_no += 1

    current = (
        processed.read()
        .filter(F.col("batch_no") < next_batch_no)
        .join(manifest, version_keys, "semi")
    )
    join_keys = ["file_url", "batch_no"]
    return [
        table.read().join(current, join_keys, "semi").drop("batch_no")
        for table in output_tables
    ]
