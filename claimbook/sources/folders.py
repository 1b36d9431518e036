"""Read raw files directly from a folder, for users who do not land them in tables first.

CSV files of any size are read in byte ranges, even if quoted fields contain line breaks. The first
pass scans each range from every possible initial quote state. Chaining those results per file gives
the true record boundaries, and the second pass parses between them. Executors read through
``pyarrow.fs``, which supports shared mounts, HDFS and object stores.
"""

import re
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.functions import delimited
from claimbook.scaling.evaluation import (
    get_conf_bytes,
    repartition_by_keys,
    flat_map_rows,
)
from claimbook.sources.csv_files import ENDS_INSIDE_QUOTES, Layout, parse_blocks
from claimbook.sources.record_cuts import (
    BLOCK_BYTES,
    ENDLESS_HEADER,
    FIELD_START,
    FILE_START,
    IN_QUOTES,
    CONTINUATION_STATES,
    split_into_blocks,
    read_file_header,
    scan_chunk,
)
from claimbook.workspace import Workspace

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HEADER_SCHEMA = "file_path string, header binary, problem string"
_SCAN_SCHEMA = "state: binary, cut: bigint, after: binary"

FileOpener = Callable[[str], pa.NativeFile]


def read_downloads(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read binary files in the format of ``filing_archives`` and ``registry_files``."""
    files_df = spark.read.load(path, "binaryFile", pathGlobFilter=pattern)
    return files_df.select(
        F.col("path").alias("file_url"), F.col("content").alias("file_bytes")
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's top-level ZIP files. Each must be under 2 GB."""
    return read_downloads(spark, folder, "*.[zZ][iI][pP]")


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a ``pyarrow.fs`` file system and path."""
    return FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", uri), safe="/:@"))


def read_csv_folder(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """Parse a folder's top-level ``.csv`` files with ``parse_blocks``, including ``file_path``.

    The split size is ``spark.sql.files.maxPartitionBytes``; it does not affect the result.
    """
    file_system, root = resolve_arrow_path(Workspace(spark, folder).path(""))
    file_infos = file_system.get_file_info(FileSelector(root))
    csv_infos = [
        info for info in file_infos if info.is_file and info.base_name.endswith(".csv")
    ]
    files_table = pa.table(
        [[info.base_name for info in csv_infos], [info.size for info in csv_infos]],
        schema=pa.schema({"file_path": pa.string(), "size": pa.int64()}),
    )

    def open_file(name: str) -> pa.NativeFile:
        return file_system.open_input_file(f"{root}/{name}")

    # The first range must be large enough for a complete byte-order mark.
    split_bytes = max(4, get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes"))
    start_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes)
    )
    ranges_df = (
        spark.createDataFrame(files_table)
        .withColumn("start", F.explode(start_offsets))
        .withColumn("end", F.least(F.col("start") + split_bytes, "size"))
    )
    scanned_df = flat_map_rows(
        repartition_by_keys(ranges_df, "file_path", "start"),
        lambda split: [_scan_range(open_file, split)],
        f"start bigint, end bigint, {_HEADER_SCHEMA}, body_start bigint, scans array<struct<{_SCAN_SCHEMA}>>",
    )
    by_file_df = scanned_df.groupBy("file_path").agg(
        F.collect_list(F.struct("*")).alias("parts")
    )
    aligned_df = flat_map_rows(
        by_file_df,
        _align_to_record_boundaries,
        f"{_HEADER_SCHEMA}, start bigint, end bigint, block_no int",
    )
    blocks_df = flat_map_rows(
        repartition_by_keys(aligned_df, "file_path", "start"),
        lambda split: _read_range(open_file, split),
        f"{_HEADER_SCHEMA}, block_no int, body binary",
    )
    decoded_cols = {
        name: delimited.decode_latin_1(F.col(name)) for name in ("header", "body")
    }
    return parse_blocks(blocks_df.withColumns(decoded_cols), layout)


def _read_chunks(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    return (
        file.read_at(min(BLOCK_BYTES, end - offset), offset)
        for offset in range(start, end, BLOCK_BYTES)
    )


def _scan_range(open_file: FileOpener, split: dict) -> dict:
    """Find the range's last record boundary and final state for each possible initial state."""
    initial_states = CONTINUATION_STATES if split["start"] else [FILE_START]
    scans = [{"state": state, "cut": 0, "after": state} for state in initial_states]
    offset = split["start"]
    with open_file(split["file_path"]) as file:
        if offset == 0:
            _, split["header"], split["body_start"] = read_file_header(file, 4096)
        for chunk in _read_chunks(file, offset, split["end"]):
            results = {
                state: scan_chunk(state, chunk) for state in {s["after"] for s in scans}
            }
            for scan in scans:
                boundary, scan["after"] = results[scan["after"]]
                scan["cut"] = offset + boundary if boundary else scan["cut"]
            offset += len(chunk)
    return {**split, "scans": scans}


def _align_to_record_boundaries(file: dict) -> Iterator[dict]:
    """Yield record-aligned ranges after the header, or one empty range for a rejected file."""
    splits = sorted(file["parts"], key=lambda split: split["start"])
    state, first_split, boundaries = FILE_START, splits[0], []
    for split in splits:
        (scan,) = (scan for scan in split["scans"] if scan["state"] == state)
        state = scan["after"]
        if scan["cut"] > first_split["body_start"] and split is not splits[-1]:
            boundaries.append(scan["cut"])
    if state == IN_QUOTES or first_split["header"] is None:
        problem = ENDS_INSIDE_QUOTES if state == IN_QUOTES else ENDLESS_HEADER
        yield {
            **first_split,
            "header": b"",
            "problem": problem,
            "end": 0,
            "block_no": 0,
        }
        return
    for block_no, (start, end) in enumerate(
        pairwise([first_split["body_start"], *boundaries, splits[-1]["end"]])
    ):
        yield {**first_split, "start": start, "end": end, "block_no": block_no}


def _read_range(open_file: FileOpener, split: dict) -> Iterator[dict]:
    """Yield record-aligned blocks. Only a file's first is block 0, which reports file errors."""
    buffer, block_no = [], split["block_no"]
    with open_file(split["file_path"]) as file:
        for block, ends_record in split_into_blocks(
            _read_chunks(file, split["start"], split["end"]), FIELD_START
        ):
            buffer.append(block)
            if ends_record:
                yield {
                    **split,
                    "block_no": block_no,
                    "body": b"".join([b"\n", *buffer]),
                }
                buffer, block_no = [], block_no + 1
    if buffer:
        raise OSError(f"{split['file_path']} changed while it was being read")
