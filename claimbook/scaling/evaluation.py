"""Utilities for controlling the re-evaluation and parallelism of expensive per-row operations."""

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES = 16 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 1024


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Spark pushes a filter below a projection by inlining the column's expression once per reference.
    It does not push that filter below a generator, so exploding a one-element array prevents this.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, F.inline(F.array(values)))


def together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to use cores that would otherwise be idle.

    Waits for all steps to finish before raising any exception.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    """Return a Spark size setting, such as ``10MB``, in bytes."""
    setting = spark.conf.get(conf_key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` at full parallelism, since even small rows can be costly to process."""
    spark = df.sparkSession
    return df.repartition(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism), *keys
    )


def ensure_parallelism(
    df: DataFrame, *keys: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` if it, or its source ``scan``, has too few partitions for the cores.

    This only helps small inputs. Use ``repartition_by_keys`` to repartition regardless of size.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return df.repartition(num_cores, *keys) if num_partitions < 2 * num_cores else df


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Map each row to zero or more rows, emitted in Arrow batches of bounded size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        buffer, buffer_bytes = [], 0
        for result in (result for row in input_rows for result in func(row)):
            buffer.append(result)
            buffer_bytes += sum(
                len(value)
                for value in result.values()
                if isinstance(value, (bytes, str))
            )
            if buffer_bytes + len(buffer) * _ROW_OVERHEAD_BYTES >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, spark_schema)
