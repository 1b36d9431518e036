"""Jobs that parse the portals' directory listing pages."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.operators import discovery
from claimbook.plans.landed import LandingZone
from claimbook.sources.tables import read_table
from claimbook.workspace import Workspace


def extract_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and classify the links in all stored listing pages."""
    return discovery.page_links(read_table(spark, data_dir, "listing_pages"))


def resolve_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve links to absolute URLs and flag downloaded targets to help detect dead links."""
    landing_zone = LandingZone(spark, data_dir)
    pages = landing_zone.table("listing_pages")
    downloads = landing_zone.table("filing_archives"), landing_zone.table(
        "registry_files"
    )
    return discovery.mark_downloaded(
        discovery.extract_rebalanced_links(pages), pages, *downloads
    )


def find_registry_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each portal's current registry file: the first CSV link on its registry page."""
    landing_zone = LandingZone(spark, data_dir)
    return discovery.locate_registries(
        landing_zone.table("portals"), landing_zone.table("listing_pages")
    )


def archive_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    latest: int = discovery.LATEST_ARCHIVES,
) -> DataFrame:
    """List each portal's archives, newest first, and flag the ``latest`` ones for download.

    Portals whose start page was never fetched are written to ``missing_start_pages``.
    """
    landing_zone = LandingZone(spark, data_dir)
    missing_start_pages = discovery.portals_without_start_page(
        landing_zone.table("portals"), landing_zone.table("listing_pages")
    )
    Workspace.open(spark, output_dir).save("missing_start_pages", missing_start_pages)
    return discovery.build_manifest(landing_zone.listed_archives(), latest)


def crawl_reachable_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl each portal's pages with no depth limit to find archives missing from the manifest."""
    landing_zone = LandingZone(spark, data_dir)
    return discovery.find_reachable_archives(
        landing_zone.table("portals"), landing_zone.links()
    )
