"""Expressions for search terms, interpreted as the SQL LIKE pattern ``%term%``.

``%`` matches any sequence of characters, ``_`` matches one, and a backslash escapes the next
character. A term ending in an unpaired backslash therefore escapes the trailing ``%``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_substring_search(term: Column) -> Column:
    """Check whether the term is a plain substring with no wildcards or escapes."""
    return ~term.rlike(r"[%_\\]")


def min_match_length(term: Column) -> Column:
    """Return the minimum text length that matches a wildcard-only term; null for other terms.

    An empty term returns -1, since it also matches insurers that have no text at all.
    """
    return F.when(term == "", -1).when(
        ~term.rlike("[^%_]"), F.length(F.replace(term, F.lit("%")))
    )


def term_to_regex(term: Column) -> Column:
    """Convert the term to a regular expression.

    Each segment after a ``%`` is an atomic group. This prevents the catastrophic backtracking
    that Spark's built-in ``like`` can hit on terms with many wildcards.
    """

    def token_to_regex(token: Column) -> Column:
        literal = F.concat(
            F.lit(r"\x{"), F.hex(F.ascii(F.substring(token, -1, 1))), F.lit("}")
        )
        return (
            F.when(token.startswith("%"), ")(?>.*?")
            .when(token == "_", ".")
            .otherwise(literal)
        )

    tokens = F.regexp_extract_all(_to_like_pattern(term), F.lit(r"(?s)%+|\\?."), 0)
    body = F.array_join(F.transform(tokens, token_to_regex), "")
    return F.concat(F.lit(r"(?s)\A(?>"), body, F.lit(r"\z)"))


def extract_literal_segments(term: Column) -> Column:
    """Extract and unescape the literals between wildcards. Every match contains all of them."""
    segments = F.regexp_extract_all(
        _to_like_pattern(term), F.lit(r"(?s)(?:\\.|[^%_\\])++"), 0
    )
    return F.transform(
        segments, lambda segment: F.regexp_replace(segment, r"(?s)\\(.)", "$1")
    )


def _to_like_pattern(term: Column) -> Column:
    return F.concat(F.lit("%"), term, F.lit("%"))
