"""Extract ZIP archives from a binary column inside Spark tasks.

Members are streamed as blocks of bounded size, regardless of content. Blocks end on record
boundaries where possible, so that a large member can be parsed in parallel.
"""

import hashlib
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.functions import delimited
from claimbook.scaling.evaluation import (
    ensure_parallelism,
    repartition_by_keys,
    flat_map_rows,
)
from claimbook.sources.csv_files import (
    ENDS_INSIDE_QUOTES,
    LEDGER_LAYOUT,
    is_ledger_path,
    parse_blocks,
)
from claimbook.sources.record_cuts import (
    BLOCK_BYTES,
    ENDLESS_HEADER,
    FILE_START,
    split_into_blocks,
    read_file_header,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Parquet write options for blocks. A reader loads thousands of rows from a row group at a time,
# which would be gigabytes of decompressed text with the default row group size.
BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.max": 100,
}
# Buffer limit while validating an archive; members that do not fit are decompressed again.
_MAX_BUFFERED_BYTES = 32 * 1024 * 1024

MEMBER_KEY = ("file_url", "member_name")
# ``first_block`` is where a block's first record starts: ``block_no``, unless it spans blocks.
_BLOCK_SCHEMA = (
    "file_url string, member_name string, size_bytes bigint, sha256 string, error string, "
    "header string, problem string, block_no int, first_block int, content binary"
)

# Exceptions that ``zipfile`` raises on corrupt, encrypted or unsupported input.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unpack(
    archives_df: DataFrame, contents: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Extract archives (``file_url``, ``file_bytes``) into one row per block of each member.

    A member's content is its blocks in ``block_no`` order. If ``contents`` is false, each member has
    one metadata-only row. An unreadable archive yields one row with ``error`` set and no members.
    """
    return _unpack(archives_df, lambda _: contents, block_bytes)


def list_members(blocks_df: DataFrame) -> DataFrame:
    """Return one metadata row per member or unreadable archive."""
    return blocks_df.filter(F.col("block_no") == 0).select(
        *MEMBER_KEY, "size_bytes", "sha256", "error"
    )


def parse_archives(archives_df: DataFrame) -> DataFrame:
    """Parse the archives' ledger members into records, in the format of ``parse_blocks``.

    Blocks from archives with a large member are repartitioned; other archives are parsed by the task
    that extracts them. Sizes come from the central directory, so only one branch extracts each archive.
    """
    small_df, large_df = (
        _unpack(archives_df, _is_ledger, BLOCK_BYTES, is_large)
        for is_large in (False, True)
    )
    return parse_blocks(
        _to_text_blocks(_filter_ledger_blocks(small_df)).union(
            extract_ledger_blocks(large_df)
        ),
        LEDGER_LAYOUT,
    )


def parse_stored_blocks(blocks_df: DataFrame) -> DataFrame:
    """Parse the stored output of ``unpack`` into the same records as ``parse_archives``."""
    is_large = F.zeroifnull("size_bytes") > BLOCK_BYTES
    small_df = ensure_parallelism(
        _filter_ledger_blocks(blocks_df).filter(~is_large), *MEMBER_KEY
    )
    large_df = extract_ledger_blocks(
        blocks_df.filter(F.col("size_bytes") > BLOCK_BYTES)
    )
    return parse_blocks(_to_text_blocks(small_df).union(large_df), LEDGER_LAYOUT)


def extract_ledger_blocks(blocks_df: DataFrame) -> DataFrame:
    """Return ledger members as record-aligned text blocks, repartitioned for parallel parsing."""
    group_cols = [*MEMBER_KEY, "first_block", "sha256", "error", "header", "problem"]
    sorted_chunks = F.sort_array(F.collect_list(F.struct("block_no", "content")))[
        "content"
    ]
    reassembled_df = (
        repartition_by_keys(
            _filter_ledger_blocks(blocks_df), *MEMBER_KEY, "first_block"
        )
        .groupBy(*group_cols)
        .agg(
            F.array_join(sorted_chunks.cast("array<string>"), "")
            .cast("binary")
            .alias("content")
        )
    )
    return _to_text_blocks(reassembled_df)


def _filter_ledger_blocks(blocks_df: DataFrame) -> DataFrame:
    return blocks_df.filter(
        is_ledger_path(F.col("member_name")) | F.col("error").isNotNull()
    )


def _to_text_blocks(blocks_df: DataFrame) -> DataFrame:
    """Decode binary blocks to text, reporting unreadable archives in ``problem``."""
    text = delimited.decode_latin_1(F.col("content"))
    return blocks_df.select(
        *MEMBER_KEY,
        "sha256",
        "header",
        F.coalesce(F.concat(F.lit("unreadable_archive: "), "error"), "problem").alias(
            "problem"
        ),
        F.col("first_block").alias("block_no"),
        F.when(F.col("first_block") == 0, delimited.strip_header(text))
        .otherwise(F.concat(F.lit("\n"), text))
        .alias("body"),
    )


def _is_ledger(name: str) -> bool:
    return name.endswith(".csv") and "/" not in name


def _unpack(
    archives_df: DataFrame,
    should_extract: Callable[[str], bool],
    block_bytes: int,
    is_large: bool | None = None,
) -> DataFrame:
    """Extract members matching ``should_extract``, optionally from only large or small archives."""

    def extract_rows(archive: dict) -> Iterator[dict]:
        zip_bytes = archive["file_bytes"]
        default_position = {"block_no": 0, "first_block": 0}
        if is_large is None or is_large == _has_large_ledger(zip_bytes):
            for row in _iter_archive_rows(zip_bytes, should_extract, block_bytes):
                yield {"file_url": archive["file_url"], **default_position, **row}

    return flat_map_rows(
        archives_df.select("file_url", "file_bytes"), extract_rows, _BLOCK_SCHEMA
    )


def _has_large_ledger(zip_bytes: bytes | None) -> bool:
    try:
        entries = _open_archive(zip_bytes).infolist()
    except _CORRUPT_ARCHIVE_ERRORS:
        return False
    return any(
        entry.file_size > BLOCK_BYTES and _is_ledger(entry.filename)
        for entry in entries
    )


def _iter_archive_rows(
    zip_bytes: bytes | None, should_extract: Callable[[str], bool], block_bytes: int
) -> Iterator[dict]:
    """Validate every entry before yielding rows, since one bad checksum invalidates the archive."""
    members, free_bytes = {}, _MAX_BUFFERED_BYTES
    try:
        archive = _open_archive(zip_bytes)
        for entry in archive.infolist():
            if not entry.filename.endswith("/"):
                get_blocks = partial(_iter_member_blocks, archive, entry, block_bytes)
                if should_extract(entry.filename) and entry.file_size <= free_bytes:
                    get_blocks, free_bytes = (
                        list(get_blocks()).copy,
                        free_bytes - entry.file_size,
                    )
                members[entry.filename] = (
                    _compute_member_metadata(get_blocks()),
                    get_blocks,
                )
    except _CORRUPT_ARCHIVE_ERRORS as exc:
        yield {"member_name": "", "error": str(exc) or type(exc).__name__}
        return
    for name, (metadata, get_blocks) in members.items():
        first_block = 0
        for block_no, (_, content, ends_record) in enumerate(
            get_blocks() if should_extract(name) else [(None,) * 3]
        ):
            position = {"block_no": block_no, "first_block": first_block}
            yield {"member_name": name, **metadata, **position, "content": content}
            # The blocks of a rejected member are never reassembled.
            if ends_record or metadata["problem"]:
                first_block = block_no + 1


def _open_archive(zip_bytes: bytes | None) -> zipfile.ZipFile:
    if zip_bytes is None:
        raise zipfile.BadZipFile("The download failed")
    archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
    # In a truncated archive, the last remaining central directory may belong to a nested archive.
    offsets = (entry.header_offset for entry in archive.infolist())
    if zip_bytes.startswith(b"PK\x03\x04") and 0 not in offsets:
        raise zipfile.BadZipFile("The archive is cut short")
    return archive


def _compute_member_metadata(blocks: Iterator[tuple]) -> dict:
    digest, size_bytes = hashlib.sha256(), 0
    for header, content, ends_record in blocks:
        digest.update(content)
        size_bytes += len(content)
    problem = ENDLESS_HEADER if header is None else None
    return {
        "size_bytes": size_bytes,
        "sha256": digest.hexdigest(),
        "header": (header or b"").decode("latin-1"),
        "problem": problem if ends_record else ENDS_INSIDE_QUOTES,
    }


def _iter_member_blocks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, block_bytes: int
) -> Iterator[tuple]:
    """Yield the member's header with each block and whether that ends on a record boundary."""
    with archive.open(entry) as stream:
        chunks = iter(partial(stream.read, block_bytes), b"")
        if _is_ledger(entry.filename):
            first_chunk, header, _ = read_file_header(stream, block_bytes)
            yield from (
                (header, *block)
                for block in split_into_blocks(chain([first_chunk], chunks), FILE_START)
            )
        else:
            yield from (
                (b"", chunk, True)
                for chunk in chain([stream.read(block_bytes)], chunks)
            )
