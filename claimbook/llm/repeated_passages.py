"""Exact substring deduplication using suffix sorting and longest previous factors.

No global suffix sort is needed. Suffixes with the same first ``length`` bytes share an anchor, so
each anchor's suffixes can be sorted independently:

1. The first pass shuffles only anchors. A suffix with a unique anchor cannot have a match.
2. The text covered by the remaining suffixes is split into pieces, one per run of suffixes with
   the same anchor. Pieces are deduplicated, keeping the first occurrence. Skewed anchors with too
   many distinct pieces are split using longer anchors, up to the full window.
3. Each anchor's suffixes are sorted by their bytes, and the longest-previous-factor array separates
   first occurrences from duplicates. Hashes are only used for partitioning; matching compares bytes.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.llm.arrays import (
    make_blockwise_udf,
    bounded_slices,
    from_byte_buffer,
    run_start_mask,
    distinct,
    to_list_array,
    segment_offsets,
    segment_ids,
    ranges,
    to_byte_buffer,
    iter_text_blocks,
)
from claimbook.llm.corpus import DOC_KEY, join_sparse_results, to_keyed_docs, unnest_row
from claimbook.llm.expressions import let
from claimbook.llm.suffixes import (
    find_anchor_runs,
    merge_intervals,
    longest_previous_factors,
    subtract_intervals,
)
from claimbook.scaling.evaluation import with_pushdown_barrier
from claimbook.scaling.joins import Lookup
from claimbook.workspace import Scratch

_POSITION_SCHEMA = "doc bigint, variant bigint, start bigint"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_SUFFIXES_PER_SORT = 2**13
_CUT_BLOCK_BYTES = 2**18


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 200,
    keep_first: bool = True,
    pieces_per_anchor: int = 256,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    With ``keep_first``, the first occurrence of each such substring, ordered by ID and then offset,
    is preserved. Matches may overlap within a document but never cross document boundaries.
    ``pieces_per_anchor`` limits the size of each sort group and does not affect the result.

    Adds ``removed_spans`` (maximal UTF-8 byte ranges, end exclusive), ``n_removed``, the remaining
    ``kept_bytes``, and ``kept_text``, which also drops partial characters at span boundaries.

    Null text is treated as empty, texts shorter than ``length`` bytes are unchanged, and long texts
    are not truncated. Null IDs sort last, and ties on ID are broken by a hash of the text. Duplicate
    rows match each other and get identical results, so with ``keep_first`` they all count as the
    first occurrence. Empty input returns an empty DataFrame.
    """
    if length < 1 or pieces_per_anchor < 1:
        raise ValueError("length and pieces_per_anchor must be positive")
    anchor_sizes = sorted({max(1, length * 2 // 5), length - length // 12, length})
    texts = to_keyed_docs(docs).drop("row")
    with Scratch(docs.sparkSession) as scratch:
        candidates = Lookup(
            _find_candidate_windows(texts, length, anchor_sizes[0]), DOC_KEY
        )
        segments = scratch.store(
            _extract_candidate_segments(
                candidates.narrow(texts), candidates.table, length
            )
        )
        pieces = _build_distinct_pieces(
            segments, length, anchor_sizes, pieces_per_anchor, scratch
        )
        first_occurrences = scratch.store(_find_first_occurrences(pieces, length))
        annotated = join_sparse_results(
            docs,
            _find_spans_to_remove(
                candidates.table, first_occurrences, length, keep_first
            ),
        )

    spans = F.coalesce("row.removed_spans", F.array().cast(_SPANS_TYPE))
    kept_parts = _text_outside_spans(F.col("text"), spans)
    valid_parts = F.transform(
        kept_parts,
        lambda part: F.btrim(F.make_valid_utf8(part), F.lit(_REPLACEMENT_CHAR)),
    )
    return unnest_row(
        to_keyed_docs(annotated),
        removed_spans=spans,
        n_removed=F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        kept_bytes=F.array_join(kept_parts, "").cast("binary"),
        kept_text=F.when(F.size(spans) > 0, F.array_join(valid_parts, "")).otherwise(
            F.col("text")
        ),
    )


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the substrings outside the byte ranges in ``spans``. They may not be valid UTF-8."""

    def extract_parts(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["start"], F.length(data).cast("long"))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return let(text.cast("binary"), extract_parts)


def _place(
    block: pa.RecordBatch | pa.Table, row_indices: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: block[name].to_numpy()[row_indices] for name in DOC_KEY}


def _edges_to_span_lists(edges: list[np.ndarray]) -> pa.Array:
    flat_edges = np.concatenate(edges)
    spans = pa.StructArray.from_arrays(
        [flat_edges[0::2], flat_edges[1::2]], ["start", "end"]
    )
    return to_list_array(spans, np.array([len(row_edges) // 2 for row_edges in edges]))


def _iter_struct_fields(struct_lists: pa.Array) -> Iterator[list[np.ndarray]]:
    """Yield one NumPy array per field for each list of structs."""
    columns = [
        field.to_numpy(zero_copy_only=False)
        for field in struct_lists.flatten().flatten()
    ]
    offsets = segment_offsets(pc.list_value_length(struct_lists).to_numpy()).tolist()
    return (
        [column[start:end] for column in columns]
        for start, end in zip(offsets, offsets[1:])
    )


def _find_candidate_windows(
    texts: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return each document's ``windows`` with a non-unique anchor, as spans of start offsets."""

    def extract_anchor_runs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            runs = find_anchor_runs(
                *to_byte_buffer(block["text"]), length, anchor_bytes
            )
            representatives, anchor_idx = distinct(runs.anchor)
            salted = np.ones(len(anchor_idx), bool)
            salted[representatives] = False
            yield pa.record_batch(
                {
                    **_place(block, runs.text),
                    "start": runs.start,
                    "end": runs.start + runs.count,
                    "anchor": runs.anchor,
                    "known": runs.periodic | (np.bincount(anchor_idx)[anchor_idx] > 1),
                    "salted": salted,
                }
            )

    def merge_runs(rows: pa.Array) -> pa.Array:
        return _edges_to_span_lists(
            [
                merge_intervals(starts, ends)
                for starts, ends in _iter_struct_fields(rows)
            ]
        )

    runs = texts.mapInArrow(
        extract_anchor_runs,
        f"{_POSITION_SCHEMA}, end bigint, anchor bigint, known boolean, salted boolean",
    )
    # Runs that share an anchor within a block are already flagged. Partition one representative by
    # anchor and salt the rest, so a common passage does not create a hot key.
    partition_key = F.when(F.col("salted"), F.xxhash64(*DOC_KEY, "start")).otherwise(
        F.col("anchor")
    )
    keyed_runs = runs.select(
        *DOC_KEY, "start", "end", "known", partition_key.alias("route")
    )
    candidate_runs = keyed_runs.withColumn(
        "met", F.count("*").over(Window.partitionBy("route"))
    ).filter(F.col("known") | (F.col("met") > 1))
    runs_by_doc = candidate_runs.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("runs")
    )
    return runs_by_doc.select(
        *DOC_KEY, make_blockwise_udf(merge_runs, _SPANS_TYPE)("runs").alias("windows")
    )


def _extract_candidate_segments(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Extract the bytes covered by each span of candidate windows."""

    def slice_segments(data: Column) -> Column:
        return F.transform(
            "windows",
            lambda span: F.struct(
                span["start"].alias("start"),
                F.substring(
                    data, span["start"] + 1, span["end"] - span["start"] + length - 1
                ).alias("bytes"),
            ),
        )

    segments = F.inline(let(F.col("text").cast("binary"), slice_segments))
    return texts.join(candidates, DOC_KEY).select(
        *DOC_KEY, segments, F.lit(False).alias("copied")
    )


def _build_distinct_pieces(
    segments: DataFrame,
    length: int,
    anchor_sizes: list[int],
    max_pieces: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the first occurrence of each distinct piece, with at most ``max_pieces`` per anchor.

    ``copied`` flags pieces with a later duplicate. Identical windows get the same anchor.
    """
    piece_dfs = []
    for anchor_bytes in anchor_sizes:
        pieces = scratch.store(
            _split_by_anchor(segments, length, anchor_bytes)
            .groupBy("anchor", "bytes")
            .agg(
                F.min(F.struct(*DOC_KEY, "start")).alias("first"),
                (F.bool_or("copied") | (F.count("*") > 1)).alias("copied"),
            )
            .select("first.*", "bytes", "copied", "anchor")
        )
        counts = pieces.groupBy("anchor").count()
        skewed_anchors = Lookup(
            counts.filter(F.col("count") > max_pieces).select("anchor"), ["anchor"]
        )
        if not skewed_anchors.count or anchor_bytes == length:
            piece_dfs.append(pieces)
            break
        piece_dfs.append(skewed_anchors.join(pieces, "left_anti"))
        segments = skewed_anchors.join(pieces, "left_semi").drop("anchor")
    return reduce(DataFrame.unionByName, piece_dfs)


def _split_by_anchor(segments: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    # Longer anchors produce more overlap between pieces, so use smaller input blocks.
    block_bytes = max(1, _CUT_BLOCK_BYTES * (length - anchor_bytes + 1) // length)

    def split_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, "bytes", block_bytes):
            data, offsets = to_byte_buffer(block["bytes"])
            runs = find_anchor_runs(data, offsets, length, anchor_bytes)
            sizes = runs.count + length - 1
            for chunk in bounded_slices(sizes, 4 * _CUT_BLOCK_BYTES):
                row_indices = runs.text[chunk]
                start = runs.start[chunk]
                piece_bytes = data[ranges(offsets[row_indices] + start, sizes[chunk])]
                yield pa.record_batch(
                    {
                        **_place(block, row_indices),
                        "start": block["start"].to_numpy()[row_indices] + start,
                        "bytes": from_byte_buffer(
                            piece_bytes, segment_offsets(sizes[chunk])
                        ).cast(pa.binary()),
                        "copied": block["copied"].take(row_indices),
                        "anchor": runs.anchor[chunk],
                    }
                )

    return segments.mapInArrow(
        split_segments,
        f"{_POSITION_SCHEMA}, bytes binary, copied boolean, anchor bigint",
    )


def _find_first_occurrences(pieces: DataFrame, length: int) -> DataFrame:
    """Return spans of windows with no earlier match; ``copied`` flags those with a later match."""

    def factorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(batches, length):
            batch = batch.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
            data, offsets = to_byte_buffer(batch["bytes"])
            window_counts = np.diff(offsets) - length + 1
            piece_idx = segment_ids(window_counts)
            window_offsets = ranges(0, window_counts)
            match_lengths, match_idx = longest_previous_factors(
                data, offsets[piece_idx] + window_offsets, length
            )

            is_duplicate = match_lengths == length
            has_later_match = batch["copied"].to_numpy(zero_copy_only=False)[piece_idx]
            has_later_match[match_idx[is_duplicate]] = True
            run_starts = np.flatnonzero(
                run_start_mask(piece_idx)
                | run_start_mask(is_duplicate)
                | run_start_mask(has_later_match)
            )
            run_lengths = np.diff(run_starts, append=len(piece_idx))[
                ~is_duplicate[run_starts]
            ]
            run_starts = run_starts[~is_duplicate[run_starts]]
            start = (
                batch["start"].to_numpy()[piece_idx[run_starts]]
                + window_offsets[run_starts]
            )
            spans = {
                "start": start,
                "end": start + run_lengths,
                "copied": has_later_match[run_starts],
            }
            yield pa.record_batch({**_place(batch, piece_idx[run_starts]), **spans})

    by_anchor = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(
        factorize, f"{_POSITION_SCHEMA}, end bigint, copied boolean"
    )


def _rebatch_by_anchor(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted pieces into small batches, keeping each anchor in a single batch."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        anchor_starts = np.flatnonzero(run_start_mask(combined["anchor"].to_numpy()))
        suffix_offsets = segment_offsets(
            pc.binary_length(combined["bytes"]).to_numpy() - length + 1
        )
        for chunk in bounded_slices(
            np.diff(suffix_offsets[anchor_starts]), _SUFFIXES_PER_SORT
        ):
            yield combined[anchor_starts[chunk.start] : anchor_starts[chunk.stop]]
        pending = combined[anchor_starts[-1] :]
    if pending is not None:
        yield pending


def _find_spans_to_remove(
    candidates: DataFrame, first_occurrences: DataFrame, length: int, keep_first: bool
) -> DataFrame:
    """Return the byte spans to remove. All candidate windows except first occurrences are duplicates."""

    def to_byte_spans(windows: np.ndarray) -> np.ndarray:
        return merge_intervals(windows[0::2], windows[1::2] + length - 1)

    def resolve_spans(rows: pa.Array) -> pa.Array:
        removed_spans = []
        for start, end, is_first, has_later_match in _iter_struct_fields(rows):
            keep_mask = is_first if keep_first else is_first & ~has_later_match
            windows = subtract_intervals(
                merge_intervals(start, end),
                merge_intervals(start[keep_mask], end[keep_mask]),
            )
            spans = to_byte_spans(windows)
            if keep_first:
                spans = subtract_intervals(
                    spans,
                    to_byte_spans(
                        merge_intervals(start[has_later_match], end[has_later_match])
                    ),
                )
            removed_spans.append(spans)
        return _edges_to_span_lists(removed_spans)

    candidate_spans = candidates.select(*DOC_KEY, F.inline("windows")).withColumns(
        {"first": F.lit(False), "copied": F.lit(False)}
    )
    spans_by_doc = (
        candidate_spans.unionByName(first_occurrences.withColumn("first", F.lit(True)))
        .groupBy(*DOC_KEY)
        .agg(F.collect_list(F.struct("start", "end", "first", "copied")).alias("marks"))
    )
    resolved = with_pushdown_barrier(
        spans_by_doc,
        removed_spans=make_blockwise_udf(resolve_spans, _SPANS_TYPE)("marks"),
    )
    return resolved.filter(F.size("removed_spans") > 0).drop("marks")
