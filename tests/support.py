"""Helpers for building small input tables and comparing results. All rows are synthetic."""

import io
import random
import threading
import warnings
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimbook.session import build_session
from claimbook.sources.tables import SCHEMAS, read_table

# Force large-table query plans: disable auto-broadcast joins and shuffle partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def start_session(warehouse_dir: Path) -> SparkSession:
    session = build_session(
        "claimbook-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.sql.warehouse.dir": str(warehouse_dir),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # The recovery tests lose shuffle output far more often than a cluster would.
            "spark.stage.maxConsecutiveAttempts": "100",
            # The tests run many tiny jobs, so startup and code generation dominate the runtime.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def evaluate_column_function(spark: SparkSession, function, *columns: list) -> list:
    """Apply a column function to lists of strings, using the same codegen path as real data."""
    names = [f"text_{i}" for i in range(len(columns))]
    schema = ", ".join(["at int", *(f"{name} string" for name in names)])
    df = create_df(
        spark, schema, [(i, *values) for i, values in enumerate(zip(*columns))]
    )
    df = df.repartition(1)
    results = df.select("at", function(*(df[name] for name in names))).collect()
    return [value for _, value in sorted(results, key=lambda row: row[0])]


class Landing:
    """An input data directory. Each ``add`` call appends one Parquet file to a table."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    def add(self, table: str, rows: Iterable[tuple] | pa.Table) -> str:
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = (
            rows
            if isinstance(rows, pa.Table)
            else create_arrow_table(SCHEMAS[table], rows)
        )
        # Spark ignores hidden files: write one and rename it so streams never read a partial file.
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
        temp_path = part_path.with_name(f".{part_path.name}")
        pq.write_table(arrow_table, temp_path)
        temp_path.rename(part_path)
        return self.path


def line(
    reg_ans="000001",
    day="2025-01-01",
    amount="10,00",
    account="411",
    description="EVENTOS",
    file="a.csv",
    landed="2025-05-01",
) -> tuple:
    """Build a ``ledger_lines`` row."""
    return (
        reg_ans,
        day,
        account,
        description,
        amount,
        file,
        datetime.fromisoformat(landed),
    )


def generate_quarterly_ledger(n_insurers: int) -> list[tuple]:
    """Generate two years of filings with random claim balances for three account levels."""
    rng = random.Random(11)
    groups = [f"41{group}" for group in range(6)]
    accounts = [
        "41",
        *groups,
        *(f"{group}{plan:02}" for group in groups for plan in range(4)),
    ]
    return [
        line(
            f"{key:06}",
            f"{year}-{month:02}-01",
            f"{rng.lognormvariate(10, 1):.2f}",
            account,
        )
        for year, month in product((2024, 2025), (1, 4, 7, 10))
        for key, account in product(range(n_insurers), accounts)
    ]


def tax_id(company: int, branch: int = 1) -> str:
    """Return a synthetic tax ID (CNPJ) with valid check digits."""
    digits = f"{company:08}{branch:04}"
    for _ in range(2):
        remainder = (
            sum(int(digit) * (2 + i % 8) for i, digit in enumerate(reversed(digits)))
            % 11
        )
        digits += str(11 - remainder) if remainder > 1 else "0"
    return digits


def entry(
    key="000001", name="ALFA", uf="SP", cnpj=tax_id(1), registration_date="2020-01-01"
) -> tuple:
    """Build an ``insurer_registry`` row."""
    return key, cnpj, name, uf, registration_date


def misread(text: str) -> str:
    """Turn a synthetic name into mojibake by decoding its UTF-8 bytes as Latin-1."""
    return text.encode().decode("latin-1")


def create_zip(
    *members: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def read_table_rows(data_dir, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def run_sql(data_dir, sql: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL over ``data_dir`` and return (columns, rows). Missing tables read as empty."""
    with duckdb.connect() as conn:
        for table, schema in SCHEMAS.items():
            path = Path(data_dir) / f"{table}.parquet"
            arrow_table = (
                pq.read_table(path) if path.exists() else create_arrow_table(schema, [])
            )
            conn.register(table, arrow_table)
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def comparable(value):
    """Make a Spark or DuckDB value hashable, rounding doubles to 11 significant digits."""
    if isinstance(value, Mapping):
        return comparable(tuple(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value


def assert_rows_equal(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that the rows match, ignoring order but counting duplicates."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_counts = Counter(map(comparable, rows))
    expected_counts = Counter(map(comparable, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus {extra[:3]}, missing {missing[:3]}"


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _measure_task_metric(
    spark: SparkSession, name: str, build_df: Callable[[], DataFrame]
) -> int:
    metrics_system = spark.sparkContext._jsc.sc().env().metricsSystem()
    executor_metrics = (
        metrics_system.getSourcesByName("executor").head().metricRegistry()
    )
    baseline = executor_metrics.counter(name).getCount()
    build_df().collect()
    return executor_metrics.counter(name).getCount() - baseline


def measure_shuffle_bytes(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> int:
    """Return the shuffle bytes a local session writes to build and collect a DataFrame."""
    return _measure_task_metric(spark, "shuffleBytesWritten", build_df)


def count_scanned_rows(spark: SparkSession, build_df: Callable[[], DataFrame]) -> int:
    """Return the number of input rows a local session reads to build and collect a DataFrame."""
    return _measure_task_metric(spark, "recordsRead", build_df)


def measure_ledger_shuffle_ratio(spark: SparkSession, job, data_dir: str) -> float:
    """Return a job's shuffle bytes relative to one full shuffle of the ledger."""
    ledger = read_table(spark, data_dir, "ledger_lines")
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: ledger.repartition(*ledger.columns)
    )
    return measure_shuffle_bytes(spark, lambda: job(spark, data_dir)) / baseline_bytes


@contextmanager
def losing_shuffle_output(spark: SparkSession):
    """Force stage retries by repeatedly simulating loss of the worker holding all shuffle output.

    The interval between failures grows exponentially, so a job of any length eventually finishes.
    """
    sc = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    host = sc.env().blockManager().blockManagerId().host()

    def inject_worker_failures() -> None:
        interval = 0.1
        while not stop_event.wait(interval):
            sc.dagScheduler().workerRemoved("worker", host, "lost for a test")
            interval *= 1.1

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_failures)
        try:
            yield
        finally:
            stop_event.set()
    future.result()


def assert_same_rows_after_stage_retries(
    spark: SparkSession, job, data_dir: Path
) -> None:
    """Assert that a job returns the same rows when its stages are retried."""
    expected = job(spark, str(data_dir)).collect()
    with losing_shuffle_output(spark):
        actual = job(spark, str(data_dir)).collect()
    assert expected
    assert_rows_equal(actual, expected)
