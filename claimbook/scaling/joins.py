"""Skew-aware lookup joins.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
That excludes the most common case here: joining per-key aggregates back to their source rows.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.scaling.bloom import BloomFilter
from claimbook.scaling.evaluation import get_conf_bytes, get_shuffle_partitions
from claimbook.workspace import checkpointed

_FIELD_OVERHEAD_BYTES = 8


class Lookup:
    """The side of a join with few rows per key, checkpointed and with its size estimated.

    It is broadcast if it fits ``spark.sql.autoBroadcastJoinThreshold``. Otherwise a shuffle join is
    used, with each hot key of the other side salted in proportion to its row count.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]):
        self.table = checkpointed(lookup_df)
        self.keys = list(keys)
        row_text = F.concat_ws(
            "", *(F.col(name).cast("string") for name in lookup_df.columns)
        )
        self.count, text_bytes = self.table.agg(
            F.count("*"), F.sum(F.octet_length(row_text))
        ).first()
        estimated_bytes = (text_bytes or 0) + self.count * len(
            lookup_df.columns
        ) * _FIELD_OVERHEAD_BYTES
        threshold = get_conf_bytes(
            lookup_df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
        )
        self.fits_broadcast = estimated_bytes <= threshold

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle.

        Uses a Bloom filter of bounded size if the table is too large to broadcast.
        """
        if self.fits_broadcast:
            return self.join(df, "left_semi"), self.join(df, "left_anti")
        return BloomFilter(self.table.select(*self.keys), self.count).split(df)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` to drop nearly all unmatched rows before a shuffle or expensive step."""
        return self.split(df)[0]

    def matching(self, df: DataFrame) -> DataFrame:
        """Return exactly the matching rows. Intended for highly selective semi joins."""
        return self.join(df if self.fits_broadcast else self.narrow(df), "left_semi")

    def join(
        self, df: DataFrame, how: str = "inner", counts: DataFrame | None = None
    ) -> DataFrame:
        """Join the table to ``df``: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        ``counts`` optionally supplies the row ``count`` per key, which saves a pass over ``df``.
        """
        if self.fits_broadcast:
            return df.join(F.broadcast(self.table), self.keys, how)

        if counts is None:
            counts = df.dropna(subset=self.keys).groupBy(*self.keys).count()
        hot_keys_df = F.broadcast(self._hot_keys(counts))
        num_salts = F.coalesce("_salts", F.lit(1))
        row_hash = self._scatter(df)
        # Rows with a null join key never match, so they can be spread across all partitions.
        has_null_key = F.greatest(F.lit(False), *(F.isnull(key) for key in self.keys))
        salted_df = df.join(hot_keys_df, self.keys, "left").withColumn(
            "_salt",
            F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, num_salts)),
        )
        replicated_df = self.table.join(hot_keys_df, self.keys, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        joined_df = salted_df.drop("_salts").join(
            replicated_df.drop("_salts"), [*self.keys, "_salt"], how
        )
        return joined_df.drop("_salt")

    def _hot_keys(self, counts: DataFrame) -> DataFrame:
        """Return keys with more rows than an average partition; there are fewer than partitions."""
        total_rows = counts.agg(F.sum("count")).scalar()
        partitions_needed = F.try_divide(
            F.col("count") * get_shuffle_partitions(counts.sparkSession), total_rows
        )
        salt_counts_df = counts.select(
            *self.keys, F.ceil(partitions_needed).cast("int").alias("_salts")
        )
        return salt_counts_df.filter(F.col("_salts") > 1)

    def _scatter(self, df: DataFrame) -> Column:
        """Return a hash for salting that varies within a key and is stable across task retries.

        The source partition ID separates identical rows, and the non-key columns separate rows in
        one partition. Nested and binary columns are excluded as expensive or impossible to hash.
        """
        hashable_cols = (
            name
            for name, dtype in df.dtypes
            if name not in self.keys
            and not re.match("array|map|struct|binary|variant", dtype)
        )
        return F.hash(F.spark_partition_id(), *hashable_cols)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df``, which has few rows per key, to ``df``, which may have hot keys."""
    return Lookup(lookup_df, keys).join(df, how)
