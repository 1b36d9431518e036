"""Tests for link extraction, URL resolution and portal crawling. All pages and URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from claimbook.functions.links import decode_entities, raw_hrefs, resolve_url
from claimbook.plans.discovery import archive_manifest, crawl_reachable_archives
from tests.support import assert_rows_equal, evaluate_column_function

BASE_URL = "https://portal.example/"

ANCHOR_CASES = {
    "<a href='a'><A HREF=\"b\"><a\nhref = c/><a href=''><a href><a name=x>": [
        "a",
        "b",
        "c/",
    ],
    '<a title="x > href=no" href=" y>z "><a data-href="no"><a class=x href="it\'s">': [
        " y>z ",
        "it's",
    ],
    '<area href="no"><link href="no"><abbr href="no"><img alt="<a href=no>">': [],
    "<!-- <a href=no> --><!--><a href=a><!-- <a href=no>": ["a"],
    "<SCRIPT>'<!--<a href=no>'</script ><a href=a><style><a href=no></STYLE><a href=b>": [
        "a",
        "b",
    ],
    "<scripts><a href=a></scripts>1 < 2 <a hreflang=pt href=b href=no><a href='no": [
        "a",
        "b",
    ],
    '<a href="a&amp;b&#38;c&#x26;d&amp;amp;">': ["a&b&c&d&amp;"],
    '<a href="&eacute;&sol;&#128512;&#0;">': ["é/\U0001f600\N{REPLACEMENT CHARACTER}"],
    '<a href="&#128;&#x96;">': ["\N{EURO SIGN}\N{EN DASH}"],
    '<a href="?x&copy=1&nothing;&">': ["?x&copy=1&nothing;&"],
}

# Examples from RFC 3986, section 5.4, resolved against the base URL http://a/b/c/d;p?q
URL_RESOLUTION_CASES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g/../h": "http://a/b/c/h",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http:g",
}


def test_extracts_only_anchor_hrefs_and_decodes_entities_once(spark):
    actual = evaluate_column_function(
        spark,
        lambda html: F.transform(raw_hrefs(html), decode_entities),
        list(ANCHOR_CASES),
    )
    assert dict(zip(ANCHOR_CASES, actual)) == ANCHOR_CASES


def test_very_long_markup_does_not_overflow_the_matcher(spark):
    html = f"<!--{'x' * 10**6}--><a {'b=c ' * 10**5}href=a>{'<p ' * 10**5}"
    assert evaluate_column_function(spark, raw_hrefs, [html]) == [["a"]]


def test_resolve_url_follows_rfc_3986(spark):
    actual = evaluate_column_function(
        spark,
        resolve_url,
        ["http://a/b/c/d;p?q"] * len(URL_RESOLUTION_CASES),
        list(URL_RESOLUTION_CASES),
    )
    assert dict(zip(URL_RESOLUTION_CASES, actual)) == URL_RESOLUTION_CASES


def test_resolve_url_preserves_empty_segments_case_and_escapes(spark):
    actual = evaluate_column_function(
        spark, resolve_url, ["http://A", "http://a/b//c#x"], ["É%2f", "d//../e?"]
    )
    assert actual == ["http://A/É%2f", "http://a/b//d/e?"]


def add_listing_pages(landing, pages: dict[str, list[str]]) -> str:
    landing.add(
        "portals", [(1, BASE_URL, BASE_URL), (2, "https://gone.example/", BASE_URL)]
    )
    html_by_path = {
        path: "".join(f"<a href='{href}'>" for href in links)
        for path, links in pages.items()
    }
    return landing.add(
        "listing_pages",
        [(BASE_URL + path, html) for path, html in html_by_path.items()],
    )


@pytest.mark.parametrize("latest", [3, 1])
def test_manifest_selects_latest_n_files_across_both_directory_layouts(
    spark, landing, output, latest
):
    pages = {
        "": ["2024/", "2025/"],
        "2025/": ["1T2025.zip", "2T2025.ZIP", "3/"],
        "2025/3/": ["c.zip"],
        "2024/": ["3/", "4/"],
        "2024/3/": ["a.zip"],
        "2024/4/": ["b.zip"],
    }
    manifest = sorted(
        archive_manifest(
            spark, add_listing_pages(landing, pages), output, latest
        ).collect()
    )
    assert [row.file_name for row in manifest] == [
        "2T2025.ZIP",
        "1T2025.zip",
        "b.zip",
        "a.zip",
    ]
    assert [row.selected for row in manifest] == [i < latest for i in range(4)]
    assert_rows_equal(
        spark.read.parquet(f"{output}/missing_start_pages"),
        [(2, "https://gone.example/")],
    )


def test_crawl_has_no_depth_limit_and_finds_shortest_path(spark, landing):
    pages = {"d/" * depth: ["d/", "../", "/"] for depth in range(24)}
    pages["d/" * 24] = ["deep.zip"]
    pages[""].append("d/d/d/")
    archives_df = crawl_reachable_archives(spark, add_listing_pages(landing, pages))
    assert_rows_equal(archives_df, [(1, f"{BASE_URL}{'d/' * 24}deep.zip", 23, False)])
