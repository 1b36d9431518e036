"""Readers for the input tables, each a ``<name>.parquet`` file or directory under ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.workspace import Workspace

_REGISTRY_SCHEMA = (
    "registro_operadora string, cnpj string, razao_social string, uf string"
)
_DOWNLOAD_SCHEMA = "file_url string, file_bytes binary"

SCHEMAS = {
    "ledger_lines": (
        "reg_ans string, data_ref string, cd_conta string, descricao string, "
        "vl_saldo_final string, source_file string, landed_at timestamp_ntz"
    ),
    "ledger_files": "file_path string, file_bytes binary, landed_at timestamp_ntz",
    "insurer_registry": f"{_REGISTRY_SCHEMA}, data_registro string",
    "registry_snapshots": f"{_REGISTRY_SCHEMA}, snapshot_date date",
    "registry_files": _DOWNLOAD_SCHEMA,
    "portals": "portal_id bigint, filings_url string, registry_url string",
    "listing_pages": "page_url string, html string",
    "filing_archives": _DOWNLOAD_SCHEMA,
    "api_requests": (
        "request_id bigint, requested_at timestamp_ntz, route string, busca string, "
        "page_no int, page_size int, cnpj string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Read an input table as a file stream, with about ``batch_bytes`` per micro-batch."""
    basename = f"{name}.parquet"
    # The file stream source rejects a single file path, but accepts a glob matching only that file.
    pattern = (
        f"{{{basename}}}"
        if Workspace(spark, str(data_dir)).is_file(basename)
        else basename
    )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(f"{data_dir}/{pattern}")


def list_table_files(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of each file in the given tables."""
    paths = [f"{data_dir}/{name}.parquet" for name in names]
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )
