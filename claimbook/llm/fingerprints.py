"""Compact document fingerprints by one-permutation MinHash, in built-in expressions only.

Shingles are hashed once and binned (Li, Owen and Zhang, 2012). Empty bins borrow from others by
optimal densification (Shrivastava, 2017), and only the low bits of each minimum are stored (Li and
König, 2010). Nothing is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.corpus import WORD_PATTERN, to_keyed_docs, null_to_empty, unnest_row
from claimbook.llm.expressions import let

_DIRECT_PROBES = 12


@dataclass(frozen=True)
class Fingerprinter:
    """Makes and compares fingerprints of ``bins`` times ``bits`` bits; both are powers of two."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if self.bins.bit_count() != 1 or self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError(
                "bins and bits must be powers of two, with at most 32 bits"
            )
        if self.bins * self.bits < 64 or self.shingle_words < 1:
            raise ValueError(
                "a fingerprint takes at least 64 bits, and a shingle one word"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """The bits of a text's lower-cased word shingles, packed into an array of longs.

        A text with fewer words than a shingle is one shingle. A null, empty or blank text gives
        the empty array.
        """
        words = F.regexp_extract_all(
            F.lower(null_to_empty(text)), F.lit(WORD_PATTERN), 0
        )

        def from_words(hashes: Column) -> Column:
            packed = let(let(self._minima(hashes), self._densified), self._packed)
            return F.when(F.size(hashes) > 0, packed).otherwise(
                F.array().cast("array<bigint>")
            )

        return let(F.transform(words, lambda word: F.xxhash64(word)), from_words)

    def similarity(self, one: Column | str, other: Column | str) -> Column:
        """The Jaccard estimate from 0 to 1, corrected for bits that agree by chance.

        Two empty fingerprints give 1, an empty one and another 0, and a null one null.
        """
        lowest_bits = sum(1 << at for at in range(0, 64, self.bits))

        def differing(a: Column, b: Column) -> Column:
            folded, span = a.bitwiseXOR(b), 1
            while span < self.bits:
                folded = folded.bitwiseOR(F.shiftrightunsigned(folded, span))
                span = span * 2
            return F.bit_count(
                folded if self.bits == 1 else folded.bitwiseAND(lowest_bits)
            )

        unequal = F.aggregate(
            F.zip_with(one, other, differing), F.lit(0), lambda a, b: a + b
        )
        estimate = 1 - unequal / (self.bins * (1 - 0.5**self.bits))
        return F.when(
            F.isnotnull(one) & F.isnotnull(other), F.greatest(estimate, F.lit(0.0))
        )

    def _bin(self, shingle: Column) -> Column:
        return (
            F.shiftright(shingle, 65 - self.bins.bit_length()).cast("int")
            + self.bins // 2
        )

    def _minima(self, words: Column) -> Column:
        """The least hash of each bin that has any. High bits name the bin, so sorting groups it."""
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        )
        shingles = F.transform(
            starts,
            lambda at: F.xxhash64(
                *(F.get(words, at + step) for step in range(self.shingle_words))
            ),
        )
        return let(
            F.sort_array(shingles),
            lambda ordered: F.filter(
                ordered,
                lambda value, at: ~self._bin(value).eqNullSafe(
                    self._bin(F.get(ordered, at - 1))
                ),
            ),
        )

    def _densified(self, minima: Column) -> Column:
        """A value for every bin: its own, or that of the first filled bin it probes.

        A bin's probes depend on nothing but its number. After a few direct ones they go on in a
        hashed order of all bins, so that even a text of one shingle ends in bounded time.
        """

        def borrowed(slots: Column, number: Column) -> Column:
            probes = (
                F.get(slots, F.hash(number, F.lit(attempt)).bitwiseAND(self.bins - 1))
                for attempt in range(_DIRECT_PROBES)
            )
            ranked = F.transform(
                minima,
                lambda value: F.struct(
                    F.xxhash64(number, self._bin(value)).alias("turn"),
                    value.alias("value"),
                ),
            )
            # Hashing again keeps the chance agreements of bins with one donor independent.
            return F.xxhash64(number, F.coalesce(*probes, F.array_min(ranked)["value"]))

        def gap(start: Column, end: Column) -> Column:
            return F.array_repeat(F.lit(None).cast("long"), end - start)

        def up_to(value: Column, at: Column) -> Column:
            start = F.coalesce(self._bin(F.get(minima, at - 1)) + 1, F.lit(0))
            return F.array_append(gap(start, self._bin(value)), value)

        placed = let(
            F.flatten(F.transform(minima, up_to)),
            lambda head: F.concat(head, gap(F.size(head), F.lit(self.bins))),
        )
        return let(
            placed,
            lambda slots: F.transform(
                slots, lambda own, number: F.coalesce(own, borrowed(slots, number))
            ),
        )

    def _packed(self, values: Column) -> Column:
        per_long = 64 // self.bits
        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(per_long)),
            lambda start: F.aggregate(
                F.slice(values, start, per_long),
                F.lit(0).cast("long"),
                lambda packed, value: F.shiftleft(packed, self.bits).bitwiseOR(
                    value.bitwiseAND(2**self.bits - 1)
                ),
            ),
        )


def as_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as lower-case hexadecimal text."""
    digits = F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0"))
    return F.lower(F.array_join(digits, ""))


def fingerprint_documents(
    docs: DataFrame, scheme: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add each text's ``fingerprint``, which depends on that whole text alone.

    Equal texts and repeated rows get equal fingerprints, and a null, empty or blank text the empty
    one. IDs play no part, and an empty table gives an empty one.
    """
    return unnest_row(to_keyed_docs(docs), fingerprint=scheme.fingerprint("text"))
