"""Storage for job outputs and intermediate results.

Both are written to storage shared by all executors, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimbook.scaling.evaluation import together

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Small row groups, with size checks from the first row, keep tables with very wide rows splittable.
_INTERMEDIATE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a single machine may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="claimbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it can be reused without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class Workspace:
    """A directory on any Hadoop file system that holds one job's named outputs."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str | None = None) -> "Workspace":
        """Open ``output_dir``, defaulting to a new subdirectory of the checkpoint directory."""
        root = output_dir or f"{get_checkpoint_dir(spark)}/claimbook/{uuid.uuid4().hex}"
        return cls(spark, str(root).rstrip("/"))

    def path(self, name: str) -> str:
        """Return an entry's fully qualified path, including the file system scheme."""
        file_system, path = self._locate(name)
        return file_system.makeQualified(path).toString()

    def exists(self, name: str) -> bool:
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def is_file(self, name: str) -> bool:
        file_system, path = self._locate(name)
        return file_system.isFile(path)

    def entries(self, name: str) -> list[str]:
        """Return the sorted names in a subdirectory, or an empty list if it does not exist."""
        file_system, path = self._locate(name)
        statuses = file_system.listStatus(path) if file_system.exists(path) else []
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self, name: str) -> None:
        file_system, path = self._locate(name)
        file_system.mkdirs(path)

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        file_system, path = self._locate(name)
        file_system.create(path).close()

    def save(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Write ``df`` as a Parquet table in overwrite mode and read it back."""
        path = self.path(name)
        writer = df.write.options(**(options or {}))
        writer.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def save_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Call ``save`` concurrently for each named DataFrame."""
        return together(
            self.spark, *(partial(self.save, *item) for item in tables.items())
        )

    def save_rows(self, name: str, rows: Sequence[tuple], schema: str) -> DataFrame:
        """Save a small table of run metadata, such as the outcome of each load."""
        spark_schema = StructType.fromDDL(schema)
        records = [dict(zip(spark_schema.names, row)) for row in rows]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
        return self.save(name, self.spark.createDataFrame(arrow_table, spark_schema))

    def load(self, name: str) -> DataFrame:
        """Read an unpartitioned table saved by an earlier step or run."""
        return self.spark.read.parquet(self.path(name))

    def _locate(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class Scratch:
    """Stores intermediate tables in a new subdirectory of the checkpoint directory.

    As a context manager, it deletes that subdirectory on exit, so the tables cannot be read later.
    """

    def __init__(self, spark: SparkSession):
        self._folder = Workspace.open(spark)
        self._tables = 0

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        file_system, scratch_dir = self._folder._locate("")
        file_system.delete(scratch_dir, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as compressed Parquet and clean up the shuffle files used to compute it."""
        self._tables += 1
        with _override_conf(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            return self._folder.save(
                f"table_{self._tables}", df, options=_INTERMEDIATE_WRITE_OPTIONS
            )


def materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Prefer to ``checkpointed`` for column pruning on wide rows."""
    return Scratch(df.sparkSession).store(df)


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value != value:
            spark.conf.set(name, original_value)
