"""Helpers for streaming an input table and processing its micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimbook.sources.merged import Changes, CommitLog
from claimbook.sources.stored import StoredTable
from claimbook.sources.tables import stream_table
from claimbook.workspace import Workspace


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings.

    Without ``poll``, a job processes all available data and exits, which suits scheduled runs. With
    an interval such as ``"5 minutes"``, it keeps running on a processing-time trigger.
    """

    batch_bytes: int = 256 * 1024**3
    poll: str | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class StreamSource:
    """An input table read as a stream that resumes from the workspace's checkpoint."""

    workspace: Workspace
    data_dir: str
    table: str
    pace: Pace

    def each_batch(self, write_batch: Callable[[DataFrame, int], None]) -> None:
        """Call ``write_batch`` with each micro-batch and its batch number.

        An interrupted batch is replayed on restart, so ``write_batch`` must be idempotent.
        """
        self._run(self._rows(), "append", write_batch)

    def merge(self, compute_changes: Callable[[DataFrame, int], Changes]) -> None:
        """Merge each micro-batch's changes into the workspace's tables exactly once."""
        commit_log = CommitLog(self.workspace)

        def write_batch(batch_df: DataFrame, batch_no: int) -> None:
            commit_log.apply(str(batch_no), lambda: compute_changes(batch_df, batch_no))

        self.each_batch(write_batch)

    def keep_aggregate(
        self, name: str, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Write a small stateful aggregation to a table in complete mode and return its rows."""
        agg_df = aggregate(self._rows())
        table = StoredTable(self.workspace, name, agg_df.schema.toDDL())
        self._run(
            agg_df,
            "complete",
            lambda batch_df, _: table.replace(batch_df.hint("rebalance")),
        )
        return table.read()

    def _rows(self) -> DataFrame:
        return stream_table(
            self.workspace.spark, self.data_dir, self.table, self.pace.batch_bytes
        )

    def _run(
        self, df: DataFrame, mode: str, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        trigger = (
            {"processingTime": self.pace.poll}
            if self.pace.poll
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode).foreachBatch(write_batch).trigger(**trigger)
        )
        query = writer.option(
            "checkpointLocation", self.workspace.path("checkpoint")
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
