"""Ingest the members of selected archives into each portal's raw folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.links import has_extension
from claimbook.operators.claims import consolidate_records, quarterly_totals
from claimbook.scaling.evaluation import ensure_parallelism
from claimbook.scaling.joins import Lookup
from claimbook.sources.archives import MEMBER_KEY

# A member is relevant to claim expenses if its path matches both a keyword and an extension.
RELEVANT_WORDS = ("despesas", "sinistros", "eventos")
RELEVANT_EXTENSIONS = ("csv", "txt", "xlsx")


def is_relevant(member_name: Column) -> Column:
    """Check whether a member's path suggests claim expenses. Does not affect consolidation."""
    has_keyword = member_name.rlike("(?i)" + "|".join(RELEVANT_WORDS))
    return has_keyword & has_extension(member_name, *RELEVANT_EXTENSIONS)


def filter_selected_files(selected: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return each download listed in ``selected`` once, dropping the rest before any shuffle."""
    return Lookup(selected.select("file_url").distinct(), ["file_url"]).matching(
        downloads
    )


def prepare_selected_archives(selected: DataFrame, archives: DataFrame) -> DataFrame:
    """Apply ``filter_selected_files`` to archives and partition them for parallel extraction."""
    return ensure_parallelism(
        filter_selected_files(selected, archives), "file_url", scan=archives
    )


def skipped_archives(
    selected: DataFrame, archives: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return selected archives that were never downloaded or are unreadable, with the reason."""
    downloaded = archives.select("file_url", F.lit(True).alias("downloaded"))
    unreadable = listing.filter(F.col("error").isNotNull()).select("file_url", "error")
    reason = F.when(F.col("downloaded").isNull(), "Never downloaded").otherwise(
        F.col("error")
    )
    return (
        selected.join(downloaded, "file_url", "left")
        .join(unreadable, "file_url", "left")
        .select("portal_id", "file_url", reason.alias("reason"))
        .dropna(subset="reason")
    )


def deduplicate_archive_members(selected: DataFrame, listing: DataFrame) -> DataFrame:
    """Deduplicate members by portal and name, counting the selected archives containing each.

    Archives are extracted newest first into one folder, so the oldest copy overwrites the others.
    """
    last_written = F.max(F.struct("place", "file_url", "size_bytes", "sha256"))
    return (
        selected.join(listing.filter(F.col("error").isNull()), "file_url")
        .groupBy("portal_id", "member_name")
        .agg(last_written.alias("copy"), F.count("*").alias("copies"))
        .select(
            "portal_id",
            "member_name",
            "copy.file_url",
            "copy.size_bytes",
            "copy.sha256",
            is_relevant(F.col("member_name")).alias("relevant"),
            "copies",
        )
    )


def member_counts(members: DataFrame) -> DataFrame:
    """Count extracted, relevant and overwritten members per portal."""
    copies = F.col("copies")
    return members.groupBy("portal_id").agg(
        F.sum(copies).alias("members_extracted"),
        F.sum(F.when(F.col("relevant"), copies).otherwise(0)).alias("members_relevant"),
        F.sum(copies - 1).alias("members_overwritten"),
    )


def count_ingestion_stages(
    portals: DataFrame,
    archives: DataFrame,
    skipped: DataFrame,
    members: DataFrame,
    max_archives: int,
) -> DataFrame:
    """Count the archives and members processed at each ingestion stage, per portal."""
    archive_counts = archives.groupBy("portal_id").agg(
        F.count("*").alias("archives_listed"),
        F.least(F.count("*"), F.lit(max_archives)).alias("archives_selected"),
    )
    failure_counts = skipped.groupBy("portal_id").agg(
        F.count("*").alias("archives_failed")
    )
    return (
        portals.select("portal_id")
        .join(archive_counts, "portal_id", "left")
        .join(failure_counts, "portal_id", "left")
        .join(member_counts(members), "portal_id", "left")
        .fillna(0)
    )


def member_totals(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return quarterly totals per parsed member, and the rejected archives, members and records."""
    return consolidate_records(records, MEMBER_KEY, by=[*MEMBER_KEY, "sha256"])


def aggregate_portal_totals(
    members: DataFrame, totals_by_member: DataFrame
) -> DataFrame:
    """Sum member totals per portal. ``members`` maps each ``portal_id`` to its included members."""
    joined = members.select("portal_id", *MEMBER_KEY).join(
        totals_by_member, list(MEMBER_KEY)
    )
    return quarterly_totals(joined, by=["portal_id"])


def deduplicate_members_by_content(
    archives: DataFrame, totals_by_member: DataFrame
) -> DataFrame:
    """Deduplicate members by portal and content hash so a republished file is counted once."""
    members = totals_by_member.select(*MEMBER_KEY, "sha256").distinct()
    return (
        archives.join(members, "file_url")
        .groupBy("portal_id", "sha256")
        .agg(F.min(F.struct(*MEMBER_KEY)).alias("member"))
        .select("portal_id", "member.*")
    )
