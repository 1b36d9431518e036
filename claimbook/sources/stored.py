"""Plain Parquet tables that support partition overwrites and batch appends."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimbook.functions.periods import quarter_index
from claimbook.workspace import Workspace


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A Parquet table in a workspace. Reads return an empty DataFrame until the first write."""

    workspace: Workspace
    name: str
    schema: str
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        return self.workspace.exists(self.name)

    def read(self) -> DataFrame:
        spark = self.workspace.spark
        schema = StructType.fromDDL(self.schema)
        if self.exists():
            stored_df = spark.read.schema(schema).parquet(
                self.workspace.path(self.name)
            )
            return stored_df.select(*schema.names)
        return empty_table(spark, self.schema)

    def read_quarters_of(self, df: DataFrame) -> DataFrame:
        """Read the quarters present in ``df``, pruning all other partitions."""
        if not self.exists():
            return self.read()
        # Safe to collect: the number of calendar quarters is bounded.
        quarters = df.agg(F.collect_set(quarter_index())).first()[0]
        return self.read().filter(quarter_index().isin(quarters))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(df, "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if unpartitioned."""
        self._write(df, "dynamic")

    def append_batch(self, df: DataFrame, batch_no: int) -> None:
        """Append to a table partitioned by ``batch_no``; a retry overwrites the earlier attempt."""
        self.replace_partitions(df.withColumn("batch_no", F.lit(batch_no)))

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.select(*StructType.fromDDL(self.schema).names).write.mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", overwrite_mode)
        writer.partitionBy(*self.partition_by).parquet(self.workspace.path(self.name))


def append_only_table(
    workspace: Workspace, name: str, schema: str, *partition_by: str
) -> StoredTable:
    """Define an append-only table, to be written with ``append_batch``."""
    return StoredTable(
        workspace, name, f"{schema}, batch_no bigint", [*partition_by, "batch_no"]
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_cols = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(1).select(*null_cols).limit(0)
