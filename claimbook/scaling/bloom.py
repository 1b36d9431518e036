"""A DataFrame-based Bloom filter for discarding rows before they are parsed or shuffled.

All bits for a key are in one 64-bit word (Putze, Sanders and Singler, WEA 2007), so the filter is a
small table of words and a membership test is a single broadcast join.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 5
# Caps the broadcast size. The false positive rate is 1% at 20 million keys and 33% at 100 million.
_MAX_WORDS = 2**22


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the ``count`` rows of ``keys``, using all columns as a composite key."""

    keys: DataFrame
    count: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        word_index, bitmask = self._place()
        words = self.keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
        might_contain = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(bitmask) == bitmask
        )
        bitset = F.broadcast(words)
        return df.join(bitset, might_contain, "left_semi"), df.join(
            bitset, might_contain, "left_anti"
        )

    def _place(self) -> tuple[Column, Column]:
        num_words = min(_MAX_WORDS, self.count // _KEYS_PER_WORD + 1)
        num_probes = max(1, min(5, 44 * num_words // max(1, self.count)))
        # Equal values of different types hash differently, so cast both sides to the key schema.
        key_columns = [
            F.col(field.name).try_cast(field.dataType) for field in self.keys.schema
        ]
        key_hash = F.hash(*key_columns)
        bits = (
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), F.shiftright(key_hash, 6 * probe)
            )
            for probe in range(num_probes)
        )
        return F.pmod(F.xxhash64(*key_columns), F.lit(num_words)), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )
