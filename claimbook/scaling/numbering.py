"""Distributed row numbering and ranking that avoid moving a table or group to one partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.scaling.joins import lookup_join
from claimbook.workspace import checkpointed

SortOrder = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order: SortOrder, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers by ``order``, restarting per non-null ``within`` group.

    After a global sort, each row's index within its partition is offset by the sizes of the
    preceding partitions, so only one count per partition is collected to the driver.
    """
    numbered_df = checkpointed(
        df.orderBy(*within, *order).withColumn(
            output_col, F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    numbered_df = numbered_df.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    )
    if not within:
        return numbered_df
    grouped_df = _with_group_min(numbered_df, output_col, within, "_group_start")
    return grouped_df.withColumn(
        output_col, F.col(output_col) - F.col("_group_start") + 1
    ).drop("_group_start")


def rank_descending(
    df: DataFrame,
    score_col: str,
    output_col: str,
    within: Sequence[str],
    tiebreakers: SortOrder,
) -> DataFrame:
    """Rank rows within each group by ``score_col`` descending; ties share a rank and leave gaps.

    ``tiebreakers`` only distinguishes tied rows, so that a large tie can be sorted by several tasks.
    """
    numbered_df = number_rows(df, [F.desc(score_col), *tiebreakers], "_row", within)
    return _with_group_min(numbered_df, "_row", [*within, score_col], output_col).drop(
        "_row"
    )


def top_rows(
    df: DataFrame, order: SortOrder, limit: int, output_col: str = "place"
) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, numbered from 1."""
    # A top-k query produces a single sorted partition, so row IDs are consecutive from zero.
    row_number = (F.monotonically_increasing_id() + 1).cast("int")
    return df.orderBy(*order).limit(limit).withColumn(output_col, row_number)


def top_rows_per_group(
    df: DataFrame,
    within: Sequence[str],
    order: SortOrder,
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark applies a small ``limit`` to each group before the shuffle, so skew is not a problem.
    """
    group_limit_threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit <= int(group_limit_threshold):
        row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
        numbered_df = df.withColumn(output_col, row_number)
    else:
        numbered_df = number_rows(df, order, output_col, within)
    return numbered_df.filter(F.col(output_col) <= limit).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def _with_group_min(
    df: DataFrame, value_col: str, keys: Sequence[str], output_col: str
) -> DataFrame:
    return lookup_join(
        df, df.groupBy(*keys).agg(F.min(value_col).alias(output_col)), keys
    )
