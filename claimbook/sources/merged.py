"""Keyed merge-on-read tables with incremental, exactly-once batch writes.

Each batch writes one new part per table, then a commit marker in the workspace's commit log. The
commit count determines which parts are active, so an uncommitted part from an interrupted run is
never read and is overwritten on retry. Reads merge the active parts. A workspace supports only one
writing job at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimbook.scaling.joins import Lookup
from claimbook.sources.stored import empty_table
from claimbook.workspace import Workspace

CombineFn = Callable[[DataFrame], DataFrame]

_COMPACTION_FACTOR = 8
_NUM_BUCKETS = 1024


@dataclass(frozen=True, eq=False)
class MergedTable:
    """A table that merges its changes with ``combine``, which must be associative and commutative.

    Compaction is tiered: every 8th batch compacts the previous seven parts into its own, every 64th
    also includes the previous seven compacted parts, and so on. Read and write amplification
    therefore grow only logarithmically. Rows are sorted by a hash bucket of ``key``, so looking up
    a few keys skips most of each file.
    """

    workspace: Workspace
    name: str
    schema: str
    key: str
    combine: CombineFn

    def read(self) -> DataFrame:
        return self._combined(self._stored())

    def read_matching(self, keys: Lookup) -> DataFrame:
        """Read and shuffle only the rows matching ``keys``, whose columns must include ``key``."""
        buckets = keys.table.agg(F.collect_set(self._bucket())).first()[0]
        stored_df = self._stored().filter(F.col("bucket").isin(buckets))
        return self._combined(keys.matching(stored_df))

    def write(self, changes_df: DataFrame, num_commits: int) -> None:
        """Write the next batch's part, which becomes visible once ``CommitLog`` commits it."""
        old_parts = self._parts(num_commits)
        new_parts = self._parts(num_commits + 1)
        df = changes_df.select(*self._columns())
        if parts_to_compact := [part for part in old_parts if part not in new_parts]:
            df = df.union(self._stored(parts_to_compact).select(*self._columns()))
        merged_df = self.combine(df).to(StructType.fromDDL(self.schema))
        sorted_df = merged_df.withColumn("bucket", self._bucket()).sortWithinPartitions(
            "bucket"
        )
        self.workspace.save(new_parts[-1], sorted_df)

    def _parts(self, num_commits: int | None = None) -> list[str]:
        """List active parts, oldest first. Each base-8 digit of the commit count sizes a level."""
        num_commits = (
            len(self.workspace.entries("journal"))
            if num_commits is None
            else num_commits
        )
        parts, level = [], 0
        while num_commits:
            num_commits, num_parts = divmod(num_commits, _COMPACTION_FACTOR)
            parts[:0] = [
                f"{self.name}/level_{level}_part_{slot}" for slot in range(num_parts)
            ]
            level += 1
        return parts

    def _stored(self, parts: Sequence[str] | None = None) -> DataFrame:
        spark = self.workspace.spark
        schema = f"{self.schema}, bucket int"
        paths = [self.workspace.path(part) for part in parts or self._parts()]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(spark, schema)
        )

    def _combined(self, stored_df: DataFrame) -> DataFrame:
        df = stored_df.select(*self._columns())
        return self.combine(df).select(*df.columns) if len(self._parts()) > 1 else df

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(_NUM_BUCKETS)).cast("int")


def keep_latest_version(*key_cols: str) -> CombineFn:
    """Return a combine function for upserts that keeps the highest ``version`` row per key."""

    def combine(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*key_cols, "version")]
        latest_df = df.groupBy(*key_cols).agg(
            F.max(F.struct("version", *value_cols)).alias("latest")
        )
        return latest_df.select(*key_cols, "latest.*")

    return combine


Changes = Mapping[MergedTable, DataFrame]


class CommitLog:
    """Tracks the IDs of the batches committed to a workspace's tables."""

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self.applied = set(workspace.entries("journal"))

    def apply(self, batch_id: str, compute_changes: Callable[[], Changes]) -> None:
        """Write and commit a batch unless already committed. Its changes must cover every table."""
        if batch_id in self.applied:
            return
        for table, df in compute_changes().items():
            table.write(df, len(self.applied))
        self._workspace.touch(f"journal/{batch_id}")
        self.applied.add(batch_id)
