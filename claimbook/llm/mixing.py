"""Weighted source mixing on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled once per epoch, and the resulting word stream is split into
fixed-size blocks. Slot ``i`` of the mix gets the golden-ratio point ``i / phi mod 1``, which the
cumulative source weights map to a source; that source's n-th slot is assigned its n-th block. This
keeps source proportions close to their weights in every contiguous range, not just overall.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    null_safe_group_key,
    to_keyed_docs,
    unnest_row,
)
from claimbook.scaling.joins import Lookup, lookup_join
from claimbook.scaling.numbering import number_rows
from claimbook.workspace import checkpointed, materialized

_POINTS_PER_CELL = 256
_STRIDES_TRIED = 64


@dataclass(frozen=True)
class MixPlan:
    """The per-document allocation and block schedule of a mix.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size`` in words, the source's
    ``source_size`` and ``target``, and ``taken``, the number of words sampled across all epochs.

    ``schedule`` has one row per document segment in a block: ``n_words`` words of ``doc_id``,
    starting at ``first_word``, are placed at ``offset`` in ``slot`` during ``epoch``. All indices
    are zero-based.
    """

    documents: DataFrame
    schedule: DataFrame


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights from ``pattern`` round-robin to sources in code-point order, nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weight_index = F.pmod(F.col("place") - 1, F.lit(len(pattern))).cast("int")
    return sources.select(
        "source",
        F.lit([float(weight) for weight in pattern])[weight_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the corpus word count, allocated by ``weights``.

    ``weights`` has ``source`` and ``weight`` columns. Each source's target is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the other sources by weight.
    Targets are rounded to the nearest word, so a source's last block may be partial.

    A null source is treated like any other. Sources without a positive weight contribute nothing,
    and multiple weights for a source are summed. A null or empty text has size 0 and is never
    scheduled; a long text spans several blocks. Duplicate rows count as separate documents. The
    plan depends on ``seed`` but not on row order, and empty input produces an empty plan.
    """
    if total_share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "total_share must not be negative; max_epochs and block_words start at 1"
        )
    doc_sizes = materialized(
        to_keyed_docs(docs).select(
            *DOC_KEY,
            "row.doc_id",
            "row.source",
            null_safe_group_key(F.col("row.source").cast("string")).alias("origin"),
            F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("unit"),
        )
    )
    quotas = Lookup(
        _compute_source_quotas(
            doc_sizes, weights, total_share, max_epochs, block_words
        ),
        ["origin"],
    )
    docs_with_quotas = quotas.join(doc_sizes, counts=quotas.table)
    segments = _split_into_blocks(docs_with_quotas, block_words, seed)
    schedule = materialized(
        segments.join(_assign_blocks_to_slots(quotas.table), "block").drop("block")
    )
    sampled_counts = schedule.groupBy("unit").agg(F.sum("n_words").alias("taken"))
    documents = docs_with_quotas.join(sampled_counts, "unit", "left").fillna(
        {"taken": 0}
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target", "taken"),
        schedule,
    )


def apply_mix(docs: DataFrame, plan: MixPlan, whole: bool = False) -> DataFrame:
    """Return one row of ``docs`` per occurrence in ``plan``, ordered by start position.

    The document at which a source reaches its target is truncated there. With ``whole`` it is kept
    in full or dropped instead, whichever is closer to the target; ties keep it. If several rows
    share an ID, text and source, the other columns come from an arbitrary one of them.
    """
    source_key = null_safe_group_key(F.col("source").cast("string")).alias("origin")
    samples = plan.schedule.groupBy(*DOC_KEY, source_key, "unit", "epoch", "size").agg(
        F.min(F.struct("slot", "offset")).alias("start"),
        F.sum("n_words").alias("taken"),
    )
    if whole:
        samples = samples.filter(2 * F.col("taken") >= F.col("size")).withColumn(
            "taken", F.col("size")
        )
    keyed_docs = (
        to_keyed_docs(docs)
        .select(*DOC_KEY, "row", "row.source")
        .select(*DOC_KEY, source_key, "row")
    )
    joined = keyed_docs.dropDuplicates([*DOC_KEY, "origin"]).join(
        samples, [*DOC_KEY, "origin"]
    )
    truncated_text = F.regexp_substr(
        "row.text", F.format_string(r"^(?:\s*+\S++){%d}+", "taken")
    )
    text = F.when(F.col("taken") < F.col("size"), truncated_text).otherwise(
        F.col("row.text")
    )
    return unnest_row(joined.orderBy("start.slot", "start.offset"), text=text)


def golden_ratio_stride(n_slots: int) -> int:
    """Return a stride near ``n_slots / phi`` that is coprime with ``n_slots``.

    Its multiples visit each point exactly once, so every source gets exactly its block count. Among
    nearby strides, the one with the smallest continued-fraction terms spreads them most evenly.
    """

    def score_stride(stride: int) -> tuple[int, int]:
        term_sum, a, b = 0, n_slots, stride
        while b:
            term_sum, a, b = term_sum + a // b, b, a % b
        return term_sum, abs(stride - ideal_stride)

    ideal_stride = round(n_slots * (math.sqrt(5) - 1) / 2)
    candidates = range(
        max(1, ideal_stride - _STRIDES_TRIED), ideal_stride + _STRIDES_TRIED
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, n_slots) == 1),
        key=score_stride,
    )


def _compute_source_quotas(
    doc_sizes: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's ``target``, integer ``words`` and ``blocks``, and ``first_block``."""
    source_key = null_safe_group_key(F.col("source").cast("string")).alias("origin")
    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(source_key)
        .agg(F.sum("weight").alias("weight"))
    )
    sources = checkpointed(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("count"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)))
    )
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")

    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap < words_per_weight * weight
        n_capped, n_sources, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.count("*"),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight,
            (total_share * total_words - capped_words) / uncapped_weight,
        )
        prev_n_capped = n_capped

    quotas = (
        sources.withColumn(
            "target", F.least(cap.cast("double"), words_per_weight * weight)
        )
        .withColumn("words", F.round("target").cast("long"))
        .withColumn(
            "blocks",
            _integer_divide(F.col("words") + block_words - 1, F.lit(block_words)),
        )
        .withColumn("mix", F.lit(0))
    )
    with_offsets = _add_start_offsets(
        quotas, ["mix"], F.lit(n_sources), "blocks", [F.col("origin")]
    )
    return with_offsets.withColumnRenamed("start", "first_block").drop("mix", "weight")


def _assign_blocks_to_slots(quotas: DataFrame) -> DataFrame:
    """Map each ``slot`` to a ``block``; each source has a contiguous range of block numbers."""
    total_blocks = quotas.agg(F.sum("blocks")).first()[0] or 0
    product = F.col("id").cast("decimal(19)") * golden_ratio_stride(total_blocks)
    point = F.col("point")
    cell_size = F.lit(_POINTS_PER_CELL)
    points = quotas.sparkSession.range(total_blocks).select(
        F.col("id").alias("slot"),
        (product % max(total_blocks, 1)).cast("long").alias("point"),
    )
    first_block = F.col("first_block")
    last_block = F.col("first_block") + F.col("blocks") - 1
    intervals = quotas.filter(F.col("blocks") > 0).select(
        "first_block",
        "blocks",
        F.explode(
            F.sequence(
                _integer_divide(first_block, cell_size),
                _integer_divide(last_block, cell_size),
            )
        ).alias("cell"),
    )
    candidates = lookup_join(
        points.withColumn("cell", _integer_divide(point, cell_size)),
        intervals,
        ["cell"],
    )
    source_slots = candidates.filter(point.between(first_block, last_block)).select(
        "first_block", "slot"
    )
    ranked = number_rows(source_slots, ["first_block", "slot"], "rank")
    return ranked.select("slot", (F.col("rank") - 1).alias("block"))


def _split_into_blocks(
    docs_with_quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source per epoch, truncate it at its target, and split it into blocks."""
    size = F.col("size")
    target_words = F.col("words")
    source_size = F.col("source_size")
    epochs = F.sequence(
        F.lit(0), _integer_divide(target_words - 1, source_size).cast("int")
    )
    doc_epochs = docs_with_quotas.filter((size > 0) & (target_words > 0)).withColumn(
        "epoch", F.explode(epochs)
    )
    order = [F.xxhash64(F.lit(seed), "epoch", *DOC_KEY), *DOC_KEY, "unit"]
    with_offsets = _add_start_offsets(
        doc_epochs, ["origin", "epoch"], F.col("count"), "size", order
    )

    doc_start = F.col("start") + F.col("epoch") * source_size
    block_size = F.lit(block_words)
    doc_end = F.least(doc_start + size, target_words)
    block_indices = F.sequence(
        _integer_divide(doc_start, block_size), _integer_divide(doc_end - 1, block_size)
    )
    block_start = F.col("nth") * block_words
    segment_start = F.greatest(doc_start, block_start)
    return (
        with_offsets.filter(doc_start < target_words)
        .withColumn("nth", F.explode(block_indices))
        .select(
            (F.col("first_block") + F.col("nth")).alias("block"),
            (segment_start - block_start).alias("offset"),
            "source",
            "doc_id",
            "epoch",
            (segment_start - doc_start).alias("first_word"),
            (F.least(doc_end, block_start + block_words) - segment_start).alias(
                "n_words"
            ),
            "size",
            *DOC_KEY,
            "unit",
        )
    )


def _add_start_offsets(
    df: DataFrame,
    group_keys: list[str],
    group_size: Column,
    size_col: str,
    order: list[Column | str],
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size_col`` within each group, in hash order.

    Each group is hashed into ``sqrt(group_size)`` buckets. This limits every window partition to
    about that many rows, whether it holds a bucket's rows or a group's bucket totals.
    """
    bucketed = df.withColumn(
        "lane", F.pmod(F.xxhash64(order[0]), F.ceil(F.sqrt(group_size)))
    )
    bucket_keys = [*group_keys, "lane"]

    def sum_preceding(partition_by: list[str], order_by: list[Column | str]) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum(size_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(size_col)

    bucket_totals = bucketed.groupBy(*bucket_keys).agg(F.sum(size_col).alias(size_col))
    bucket_offsets = bucket_totals.select(
        *bucket_keys, sum_preceding(group_keys, ["lane"]).alias("start")
    )
    joined = bucketed.join(bucket_offsets, bucket_keys)
    return joined.withColumn(
        "start", F.col("start") + sum_preceding(bucket_keys, order)
    ).drop("lane")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
