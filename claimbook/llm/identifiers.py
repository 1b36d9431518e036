"""Finding personal identifiers in text, and replacing spans of it, in built-in expressions.

Offsets are code points from 0, with the end exclusive. The patterns never backtrack over long runs,
so that any text is searched in linear time and without deep recursion.
"""

import codecs
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimbook.llm.expressions import let, prefix_scan

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def check(digits: Column) -> Column:
        def weighed(at: Column) -> Column:
            product = (F.ascii(F.substring(digits, -at, 1)) - ord("0")) * (2 - at % 2)
            return F.when(product > 9, product - 9).otherwise(product)

        places = F.sequence(F.lit(1), F.length(digits))
        total = F.aggregate(places, F.lit(0), lambda so_far, at: so_far + weighed(at))
        return F.length(digits).between(14, 19) & (total % 10 == 0)

    return let(_digits(value), check)


@dataclass(frozen=True)
class IdentifierType:
    """A kind of protected entity.

    Matches of ``pattern`` that are not ``valid`` are dropped. Those with an equal ``canonical``
    form are one entity. Texts without a match of the cheaper ``hint`` are not searched.
    """

    kind: str
    pattern: str
    hint: str = ""
    valid: Callable[[Column], Column] = F.isnotnull
    canonical: Callable[[Column], Column] = F.lower


IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    IdentifierType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]",
        valid=lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    IdentifierType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint="[0-9]",
        valid=_passes_luhn,
        canonical=_digits,
    ),
    IdentifierType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        valid=lambda value: F.length(_digits(value)).between(10, 15),
        canonical=_digits,
    ),
)


def find_matches(text: Column, pattern: str) -> Column:
    """The ``start``, ``end`` and ``value`` of the leftmost matches, which must not be empty."""

    def place(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        steps = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            prefix_scan(steps, operator.add),
            values,
            lambda end, value: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), place)


def find_mentions(text: Column, identifiers: Sequence[IdentifierType]) -> Column:
    """The ``start``, ``rank`` of the kind, ``end``, ``kind`` and hashed ``entity``, in that order.

    Mentions of one kind never overlap, but those of different kinds may.
    """

    def of_kind(rank: int, identifier: IdentifierType) -> Column:
        matches = find_matches(text, identifier.pattern)
        mentions = F.transform(
            F.filter(matches, lambda match: identifier.valid(match["value"])),
            lambda match: F.struct(
                match["start"].alias("start"),
                F.lit(rank).alias("rank"),
                match["end"].alias("end"),
                F.lit(identifier.kind).alias("kind"),
                F.xxhash64(F.lit(rank), identifier.canonical(match["value"])).alias(
                    "entity"
                ),
            ),
        )
        return F.when(text.rlike(identifier.hint), mentions)

    found = (of_kind(rank, identifier) for rank, identifier in enumerate(identifiers))
    return F.sort_array(F.flatten(F.array_compact(F.array(*found))))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Put ``replacement(span, length)`` for what each of the sorted ``spans`` newly covers."""

    def rebuild(wide: Column, reached: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            content = F.substring(wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), content), "UTF-32")

        def up_to_end(span: Column, at: Column) -> Column:
            done = F.coalesce(F.get(reached, at - 1), F.lit(0))
            start = F.greatest(done, span["start"])
            replaced = F.concat(
                part(done, start), replacement(span, span["end"] - start)
            )
            return F.when(span["end"] > done, replaced)

        head = F.array_join(F.transform(spans, up_to_end), "")
        return F.concat(head, part(F.element_at(reached, -1), F.length(text)))

    # In a fixed-width encoding a part is found at once, without counting from the text's start.
    rebuilt = let(
        F.encode(text, "UTF-32"),
        lambda wide: let(
            prefix_scan(spans["end"], F.greatest), lambda ends: rebuild(wide, ends)
        ),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)
