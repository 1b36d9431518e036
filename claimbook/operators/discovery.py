"""Discover filing archives and registry files from stored portal directory pages."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.links import (
    decode_entities,
    has_extension,
    classify_link,
    raw_hrefs,
    resolve_url,
    strip_fragment,
)
from claimbook.scaling.evaluation import (
    ensure_parallelism,
    with_pushdown_barrier,
    repartition_by_keys,
)
from claimbook.scaling.joins import Lookup, lookup_join
from claimbook.scaling.numbering import number_rows, top_rows_per_group
from claimbook.workspace import checkpointed

LATEST_ARCHIVES = 3
_LONG_PAGE_BYTES = 64 * 1024
_MANIFEST_COLUMNS = (
    "portal_id",
    "place",
    "file_url",
    "file_name",
    "ano",
    "quarter_folder",
)


def page_links(pages: DataFrame) -> DataFrame:
    """Return ``page_url``, ``link_no`` (document order), ``href`` and ``kind`` for each anchor."""
    return _classify_anchors(_extract_anchors(pages))


def extract_rebalanced_links(pages: DataFrame) -> DataFrame:
    """Return ``page_links``, repartitioning links from long pages to avoid downstream skew."""
    is_long = F.octet_length("html") > _LONG_PAGE_BYTES
    short_page_anchors = _extract_anchors(
        ensure_parallelism(pages.filter(~is_long), "page_url")
    )
    return _classify_anchors(
        short_page_anchors.union(
            repartition_by_keys(
                _extract_anchors(pages.filter(is_long)), "page_url", "at"
            )
        )
    )


def _extract_anchors(pages: DataFrame) -> DataFrame:
    return pages.select(
        "page_url", F.posexplode(raw_hrefs(F.col("html"))).alias("at", "href")
    )


def _classify_anchors(anchors: DataFrame) -> DataFrame:
    return with_pushdown_barrier(anchors, href=decode_entities(F.col("href"))).select(
        "page_url",
        (F.col("at") + 1).alias("link_no"),
        "href",
        classify_link(F.col("href")).alias("kind"),
    )


def resolve_links(links: DataFrame) -> DataFrame:
    """Add each link's ``absolute_url`` and ``target`` (the absolute URL without its fragment)."""
    resolved = with_pushdown_barrier(
        links, absolute_url=resolve_url(F.col("page_url"), F.col("href"))
    )
    return resolved.withColumn("target", strip_fragment(F.col("absolute_url")))


def mark_downloaded(
    links: DataFrame, pages: DataFrame, *downloads: DataFrame
) -> DataFrame:
    """Resolve links to absolute URLs and flag those whose target page or file was downloaded."""
    files = [
        df.filter(F.col("file_bytes").isNotNull()).select("file_url")
        for df in downloads
    ]
    fetched_urls = reduce(
        DataFrame.union, files, _fetched_pages(pages, "target")
    ).distinct()
    flagged = lookup_join(
        resolve_links(links),
        fetched_urls.withColumn("downloaded", F.lit(True)),
        ["target"],
        "left",
    )
    return flagged.fillna({"downloaded": False}).select(
        "page_url", "link_no", "href", "absolute_url", "downloaded"
    )


def locate_registries(portals: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the first CSV link on each portal's registry page, or the reason it is missing."""
    hrefs = F.transform(raw_hrefs(F.col("html")), decode_entities)
    first_csv = F.get(F.filter(hrefs, lambda href: has_extension(href, "csv")), 0)
    registry_urls = Lookup(
        portals.select(F.col("registry_url").alias("page_url")), ["page_url"]
    )
    registry_pages = registry_urls.narrow(pages.filter(F.col("html").isNotNull()))
    csv_links = registry_pages.select("page_url", first_csv.alias("href"))
    page_url, href = F.col("page_url"), F.col("href")
    outcome = (
        F.when(page_url.isNull(), "no_page")
        .when(href.isNull(), "no_link")
        .otherwise("found")
    )
    return portals.join(csv_links, F.col("registry_url") == page_url, "left").select(
        "portal_id",
        outcome.alias("outcome"),
        resolve_url(page_url, href).alias("csv_url"),
    )


def portals_without_start_page(portals: DataFrame, pages: DataFrame) -> DataFrame:
    """Return portals whose start page is missing or failed to download."""
    fetched_urls = _fetched_pages(pages, "filings_url")
    return portals.join(fetched_urls, "filings_url", "left_anti").select(
        "portal_id", "filings_url"
    )


def listed_archives(portals: DataFrame, links: DataFrame) -> DataFrame:
    """Return the archives in each portal's year folders, unordered.

    Quarter folders are traversed only if the year folder has no archives of its own. URLs are the
    page URL concatenated with the href, without resolution. Repeated links are not deduplicated.
    """

    def select_links(
        kind: str, page_col: str, href_col: str, link_no_col: str
    ) -> DataFrame:
        matching_links = links.filter(F.col("kind") == kind).select(
            "page_url", "href", "link_no"
        )
        return matching_links.toDF(page_col, href_col, link_no_col)

    years = (
        portals.join(
            select_links("year", "filings_url", "year", "year_link"), "filings_url"
        )
        .withColumn("year_url", F.concat("filings_url", "year"))
        .select("portal_id", "year", "year_link", "year_url")
    )
    direct = select_links("zip", "year_url", "file_name", "file_link")
    nested = (
        select_links("quarter", "year_url", "quarter", "quarter_link")
        .join(direct.select("year_url").distinct(), "year_url", "left_anti")
        .withColumn("quarter_url", F.concat("year_url", "quarter"))
        .join(
            select_links("zip", "quarter_url", "file_name", "file_link"), "quarter_url"
        )
    )
    return years.join(
        direct.unionByName(nested, allowMissingColumns=True), "year_url"
    ).select(
        "portal_id",
        F.concat(F.coalesce("quarter_url", "year_url"), "file_name").alias("file_url"),
        "file_name",
        F.substring("year", 1, 4).cast("int").alias("ano"),
        F.substring("quarter", 1, 1).cast("int").alias("quarter_folder"),
        "year_link",
        "quarter_link",
        "file_link",
    )


def _newest_first_order() -> list[Column | str]:
    """Return sort keys: year desc, then file name desc, or quarter folder desc and link order."""
    direct_name = F.when(F.col("quarter_folder").isNull(), F.col("file_name"))
    return [
        F.desc("ano"),
        "year_link",
        F.desc("quarter_folder"),
        "quarter_link",
        direct_name.desc(),
        "file_link",
    ]


def build_manifest(
    archives: DataFrame, max_archives: int = LATEST_ARCHIVES
) -> DataFrame:
    """Rank each portal's archives newest first and flag the top ``max_archives`` as selected."""
    ranked = number_rows(archives, _newest_first_order(), "place", within=["portal_id"])
    return ranked.withColumn("place", F.col("place").cast("int")).select(
        *_MANIFEST_COLUMNS, (F.col("place") <= max_archives).alias("selected")
    )


def select_latest_archives(
    archives: DataFrame, max_archives: int = LATEST_ARCHIVES
) -> DataFrame:
    """Return only the selected manifest rows, avoiding a full sort."""
    latest_archives = top_rows_per_group(
        archives, ["portal_id"], _newest_first_order(), max_archives
    )
    return latest_archives.select(*_MANIFEST_COLUMNS)


def find_reachable_archives(portals: DataFrame, links: DataFrame) -> DataFrame:
    """Return all archives reachable under each portal's start URL, with their minimum depth."""
    resolved = resolve_links(ensure_parallelism(links, "page_url", "link_no"))
    edges = checkpointed(resolved.select("page_url", "target").distinct())
    is_archive = has_extension(F.col("target"), "zip")
    # Only pages with outgoing links need to be traversed.
    linking_pages = edges.select(F.col("page_url").alias("target")).distinct()
    page_edges = lookup_join(
        edges.filter(~is_archive), linking_pages, ["target"], "left_semi"
    )
    reachable_pages = _find_reachable_pages(portals, checkpointed(page_edges))

    archives = (
        lookup_join(edges.filter(is_archive), reachable_pages, ["page_url"])
        .filter(F.col("target").startswith(F.col("filings_url")))
        .groupBy("portal_id", F.col("target").alias("file_url"))
        .agg((F.min("depth") + 1).alias("depth"))
    )
    manifest_urls = listed_archives(portals, links).select(
        "portal_id", "file_url", F.lit(True).alias("in_manifest")
    )
    flagged = archives.join(manifest_urls.distinct(), ["portal_id", "file_url"], "left")
    return flagged.fillna({"in_manifest": False})


def _find_reachable_pages(portals: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search from all start pages at once until no new pages are found."""
    portal_cols = ["portal_id", "filings_url"]
    target = F.col("target")
    level = portals.select(
        *portal_cols, F.col("filings_url").alias("page_url"), F.lit(0).alias("depth")
    )
    visited = level.limit(0)
    while (frontier := Lookup(level, ["page_url"])).count:
        visited = visited.unionByName(frontier.table)
        level = (
            frontier.join(edges)
            .filter(target.startswith(F.col("filings_url")))
            .select(
                *portal_cols,
                target.alias("page_url"),
                (F.col("depth") + 1).alias("depth"),
            )
            .distinct()
            .join(visited, [*portal_cols, "page_url"], "left_anti")
        )
    return visited


def _fetched_pages(pages: DataFrame, output_col: str) -> DataFrame:
    return pages.filter(F.col("html").isNotNull()).select(
        F.col("page_url").alias(output_col)
    )
