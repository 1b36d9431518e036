"""Extract, decode, classify and resolve links in HTML directory listings."""

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTES = rf"(?:[^>=]++|=\s*+{_VALUE})*+"
_BEFORE_HREF = rf"(?:[\s/]++|(?!href[\s/=>])[^\s/>][^\s/=>]*+(?:\s*+=\s*+{_VALUE})?+)*+"
_HREF = r"""href\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
# Consume comments, scripts, styles and other tags whole so that anchors inside them are ignored.
_MARKUP = "(?is)<(?:{})".format(
    "|".join(
        [
            r"!--(?:-?>|.*?(?:--!?>|\z))",
            rf"(script|style)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?=[\s/>])|\z)",
            rf"a(?=[\s/]){_BEFORE_HREF}{_HREF}{_ATTRIBUTES}>",
            rf"[a-z]{_ATTRIBUTES}",
        ]
    )
)
_HREF_GROUP = 2

_ENTITY_OR_TEXT = r"&#[0-9]++;?|&#[xX]\p{XDigit}++;?|&\p{Alnum}++[;=]?|&|[^&]++"
_NAMED_ENTITIES = json.dumps({f"&{name}": text for name, text in html5.items()})
# HTML decodes numeric references 128 to 159 as Windows-1252, not as control characters.
_CONTROLS = "".join(map(chr, range(128, 160)))
_WINDOWS_1252 = "".join(unescape(f"&#{ord(control)};") for control in _CONTROLS)

# RFC 3986, appendix B. Each component keeps its delimiter, so a missing one is an empty string.
_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*:"
_URL_PARTS = rf"(?s)\A({_SCHEME})?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
_SIMPLE_DIRECTORY_URL = rf"\A{_SCHEME}//(?:[^./?#][^/?#]*+/)++\z"


def raw_hrefs(html: Column) -> Column:
    """Extract every non-empty anchor ``href`` in document order, without decoding entities."""
    return F.array_remove(F.regexp_extract_all(html, F.lit(_MARKUP), _HREF_GROUP), "")


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in an attribute value, in a single pass."""
    tokens = F.regexp_extract_all(text, F.lit(_ENTITY_OR_TEXT), 0)
    decoded = F.array_join(F.transform(tokens, _decode_entity), "")
    return F.when(text.contains("&"), decoded).otherwise(text)


def _decode_entity(piece: Column) -> Column:
    hex_digits = F.regexp_extract(piece, r"\A&#[xX]0*(\p{XDigit}{1,6});?\z", 1)
    dec_digits = F.regexp_extract(piece, r"\A&#(\d+)", 1)
    code_point = (
        F.when(hex_digits != "", F.conv(hex_digits, 16, 10))
        .otherwise(dec_digits)
        .try_cast("int")
    )
    character = F.when(
        code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF),
        F.decode(
            F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0"))),
            "UTF-32",
        ),
    ).otherwise("\N{REPLACEMENT CHARACTER}")
    named_value = F.try_element_at(
        F.from_json(F.lit(_NAMED_ENTITIES), "map<string,string>"), piece
    )
    return (
        F.when(piece.startswith("&#"), F.translate(character, _CONTROLS, _WINDOWS_1252))
        .when(piece.startswith("&"), F.coalesce(named_value, piece))
        .otherwise(piece)
    )


def has_extension(path: Column, *extensions: str) -> Column:
    """Check whether ``path`` ends in one of the extensions, ignoring case."""
    return path.rlike(rf"(?i)\.(?:{'|'.join(extensions)})\z")


def classify_link(href: Column) -> Column:
    """Classify a link as a ``year``/``quarter`` directory, ``zip``/``csv`` file or ``other``."""
    return (
        F.when(href.rlike(r"\A\d{4}/\z"), "year")
        .when(href.rlike(r"\A[1-4]/\z"), "quarter")
        .when(has_extension(href, "zip"), "zip")
        .when(has_extension(href, "csv"), "csv")
        .otherwise("other")
    )


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` per RFC 3986. URLs with a scheme are returned unchanged."""
    scheme, base_host, base_path, _, _ = _split_url(base)
    _, host, path, query, fragment = _split_url(href)
    base_dir = F.when((base_path == "") & (base_host != ""), "/").otherwise(
        F.regexp_extract(base_path, r"(?s)\A.*/", 0)
    )
    merged_path = F.when(href.startswith("/"), path).otherwise(F.concat(base_dir, path))
    authority = F.when(href.startswith("//"), host).otherwise(base_host)
    # Fast path: most links point to an entry in the listed directory and need no URL parsing.
    is_simple_relative = base.rlike(_SIMPLE_DIRECTORY_URL) & ~href.rlike(r"\A[./]|/\.")
    return (
        F.when(href.rlike(rf"\A{_SCHEME}"), href)
        .when(href.startswith("#"), F.concat(strip_fragment(base), href))
        .when(
            href.startswith("?"), F.concat(F.regexp_extract(base, r"\A[^?#]*", 0), href)
        )
        .when(is_simple_relative, F.concat(base, href))
        .otherwise(
            F.concat(
                scheme, authority, _remove_dot_segments(merged_path), query, fragment
            )
        )
    )


def strip_fragment(url: Column) -> Column:
    return F.substring_index(url, "#", 1)


def _split_url(url: Column) -> list[Column]:
    return [F.regexp_extract(url, _URL_PARTS, group) for group in range(1, 6)]


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment.isin("/.", "."), acc)
            .when(segment.isin("/..", ".."), F.regexp_extract(acc, r"(?s)\A(.*)/", 1))
            .otherwise(F.concat(acc, segment))
        )

    # A path ending in a dot segment refers to a directory, so it needs a trailing slash.
    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(F.split(terminated_path, "(?=/)"), F.lit(""), apply_segment)
