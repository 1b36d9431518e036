"""Extract archive members to files, with one raw directory per portal.

Each directory is named after a hash of its members, so it never holds stale files from an earlier
selection. Executors write via ``pyarrow.fs``, which supports shared mounts, HDFS and object stores.
"""

import posixpath
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.sources.archives import MEMBER_KEY
from claimbook.sources.folders import resolve_arrow_path

_UNSAFE_CHARACTER = r"[\x00-\x1f\\:]"
_MAX_SEGMENT_BYTES = 255


def with_raw_paths(members_df: DataFrame) -> DataFrame:
    """Add each portal's ``raw_dir`` and each member's ``raw_path`` under it."""
    name = F.col("member_name")
    segments = F.split("member_name", "/")
    members_hash = F.lower(F.hex(F.bit_xor(F.xxhash64(name, "sha256"))))
    raw_dirs_df = members_df.groupBy("portal_id").agg(
        F.concat_ws("/", F.lit("raw"), "portal_id", members_hash).alias("raw_dir")
    )
    parent_dirs = F.transform(
        F.sequence(F.lit(1), F.size(segments) - 1),
        lambda depth: F.array_join(F.slice(segments, 1, depth), "/"),
    )
    subdirs_df = members_df.filter(name.contains("/")).select(
        "portal_id",
        F.explode(parent_dirs).alias("member_name"),
        F.lit(True).alias("taken"),
    )
    path = F.concat_ws("/", "raw_dir", sanitize_path(name, F.isnotnull("taken")))
    return (
        members_df.join(subdirs_df.distinct(), ["portal_id", "member_name"], "left")
        .join(raw_dirs_df, "portal_id")
        .select(*members_df.columns, "raw_dir", path.alias("raw_path"))
    )


def sanitize_path(member_name: Column, collides_with_dir: Column) -> Column:
    """Convert an archive member name to a relative path that is safe from path traversal.

    Segments that are unsafe, too long or collide with a directory get a hash suffix before the
    extension, as do segments that already appear to have one. Other segments are unchanged.
    """
    segments = F.split(member_name, "/")

    def sanitize_segment(segment: Column, index: Column) -> Column:
        is_file = index == F.size(segments) - 1
        needs_rename = (
            segment.isin("", ".", "..")
            | segment.rlike(rf"{_UNSAFE_CHARACTER}|~[0-9a-f]{{16}}")
            | (F.octet_length(segment) > _MAX_SEGMENT_BYTES)
            | (is_file & collides_with_dir)
        )
        renamed = F.format_string(
            "%s~%.16s%s",
            F.left(F.regexp_replace(segment, _UNSAFE_CHARACTER, "_"), F.lit(40)),
            F.sha2(F.concat(is_file.cast("string"), segment), 256),
            F.regexp_extract(segment, r"\.\w{1,8}\z", 0),
        )
        return F.when(needs_rename, renamed).otherwise(segment)

    return F.array_join(F.transform(segments, sanitize_segment), "/")


def write_raw_files(blocks_df: DataFrame, members_df: DataFrame, root: str) -> int:
    """Write each member's blocks to its ``raw_path`` under ``root`` and return the file count.

    Writes are idempotent: task retries and reruns write the same bytes to the same paths.
    """
    file_system, root_path = resolve_arrow_path(root)

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        file_count = 0
        for raw_path, blocks in groupby(rows, itemgetter("raw_path")):
            path = f"{root_path}/{raw_path}"
            file_system.create_dir(posixpath.dirname(path))
            with file_system.open_output_stream(path, compression=None) as file:
                for block in blocks:
                    file.write(block["content"])
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    # A single shuffle both co-locates each member's blocks and partitions them for the join.
    sorted_df = (
        blocks_df.select(*MEMBER_KEY, "block_no", "content")
        .repartition(*MEMBER_KEY)
        .join(members_df.select(*MEMBER_KEY, "raw_path"), list(MEMBER_KEY))
        .sortWithinPartitions("raw_path", "block_no")
        .select("raw_path", "content")
    )
    return (
        sorted_df.mapInArrow(write_files, "files bigint").agg(F.sum("files")).first()[0]
        or 0
    )
