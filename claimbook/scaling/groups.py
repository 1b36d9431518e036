"""Run multiple aggregations within each group using a single shuffle.

Each aggregation on different keys shuffles all rows, unless they are already partitioned by columns
common to all those keys. Pre-partitioning works for all groups except those too large to share a task.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from claimbook.scaling.evaluation import get_shuffle_partitions

# Size tasks by row count, since rows take many times more space in an aggregation than in a shuffle.
ROWS_PER_TASK = 400_000
_MIN_GROUPS_PER_TASK = 20
_SLICES_PER_TASK = 4 * _MIN_GROUPS_PER_TASK

Transform = Callable[[DataFrame], DataFrame]


class Groups:
    """Skew-aware grouping by ``keys``, with groups counted once and classified as small or large.

    Only the key hashes of large groups are collected to the driver, fewer than twenty per task.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
    ):
        self.keys = list(keys)
        self._table = df
        self._rows_per_task = rows_per_task
        total_rows, self._large_rows, self._large = self._count(df, F.xxhash64(*keys))
        self._tasks = self._tasks_for(total_rows)

    def apply(
        self,
        df: DataFrame,
        transform: Transform,
        large_transform: Transform | None = None,
    ) -> DataFrame:
        """Apply ``transform``, which must never mix groups, to rows derived from the source table.

        Small groups are repartitioned by key first, so aggregations and windows whose keys include
        the group keys need no further shuffle. Large groups are distributed by the transform's own
        shuffles, or processed by ``large_transform``, which must produce the same rows.
        """
        if not self._large:
            return transform(df.repartition(self._tasks, *self.keys))
        small_groups = df.filter(~self._is_large()).repartition(self._tasks, *self.keys)
        return transform(small_groups).unionByName(
            (large_transform or transform)(df.filter(self._is_large()))
        )

    def spread(
        self, df: DataFrame, column: str, combine: Transform, is_repeated: Column
    ) -> DataFrame:
        """Repartition large groups by their keys and ``column``, sizing partitions by row count.

        Pre-aggregating all rows would hold every distinct value of a scan in memory. Only rows that
        would cause skew are pre-aggregated with ``combine``: those matching ``is_repeated``, and
        those with frequent values, which are detected by counting rows per hash bucket.
        """
        num_partitions = self._tasks_for(self._large_rows)
        bucket = F.pmod(
            F.xxhash64(*self.keys, column), F.lit(num_partitions * _SLICES_PER_TASK)
        )
        *_, skewed_buckets = self._count(self._table.filter(self._is_large()), bucket)
        is_skewed = is_repeated | bucket.isin(skewed_buckets)
        preaggregated = df.filter(~is_skewed).unionByName(combine(df.filter(is_skewed)))
        return preaggregated.repartition(num_partitions, *self.keys, column)

    def _count(self, df: DataFrame, group_key: Column) -> Row:
        """Return the total row count, the row count in large groups, and those groups' keys."""
        group_sizes = df.groupBy(group_key.alias("group")).count()
        size = F.col("count")
        is_large = size * _MIN_GROUPS_PER_TASK > self._rows_per_task
        return group_sizes.agg(
            F.zeroifnull(F.sum(size)),
            F.zeroifnull(F.sum(F.when(is_large, size))),
            F.collect_list(F.when(is_large, F.col("group"))),
        ).first()

    def _is_large(self) -> Column:
        return F.xxhash64(*self.keys).isin(self._large)

    def _tasks_for(self, num_rows: int) -> int:
        return max(
            get_shuffle_partitions(self._table.sparkSession),
            math.ceil(num_rows / self._rows_per_task),
        )
