"""Similarity self-join that finds all text pairs within edit distance 2 without a cross join.

Align two such texts and split the alignment into equal blocks. The edits affect at most two blocks,
so masking those leaves the same text on both sides. Each text is indexed under one signature for
every pair of blocks and every way its two edits could be insertions in that text.

Company names share long common phrases, so masking the distinctive word can produce a signature
shared by many names. Such a hot bucket is not paired directly: its two blocks are subdivided and
the texts reindexed, down to single characters. No pair is missed, and the work per text is not
quadratic in its length, as it would be if every deletion were enumerated.

A text has over a hundred signatures, nearly all unique, so they are screened before a shuffle.
Any two blocks leave the prefix, middle or suffix of a text intact, and texts that match on that
part form a family. All texts with a given signature are in one family, so the task holding it can
compute the signatures, drop the unique ones and pair the buckets that are not hot, all locally.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimbook.functions.money import integer_divide
from claimbook.scaling.evaluation import ensure_parallelism
from claimbook.scaling.groups import Groups
from claimbook.scaling.joins import Lookup
from claimbook.workspace import checkpointed

MAX_EDITS = 2
HOT_BUCKET_THRESHOLD = 16
_SPLIT_FACTOR = 8
_SCREENING_SPLIT_FACTOR = 2
# Each family member expands to about a dozen signatures, which its task must sort.
_MEMBERS_PER_TASK = 25_000
# A row's first block comes from the half-open range [from_1, to_1), its second from [from_2, to_2).
_RANGE_COLUMNS = ("from_1", "to_1", "from_2", "to_2")


def find_similar_pairs(
    texts_df: DataFrame,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
    sought: Column | None = None,
) -> DataFrame:
    """Find pairs of distinct ``text`` values in the same ``scope`` within edit distance 2.

    Returns ``scope``, ``text_a``, ``text_b`` and ``distance``, each pair once in either order. If
    ``sought`` is given, each pair must include a query text: one from a row matching that condition.
    """
    is_query = (
        F.bool_or(F.lit(True) if sought is None else sought)
        .eqNullSafe(True)
        .alias("sought")
    )
    # The lowest bit of the ID flags query texts.
    text_id = (2 * F.monotonically_increasing_id() + F.col("sought").cast("int")).alias(
        "id"
    )
    indexed_df = checkpointed(
        texts_df.groupBy("scope", "text").agg(is_query).select("scope", "text", text_id)
    )
    ranges_df = _initial_block_ranges(ensure_parallelism(indexed_df, "id"))
    if sought is None:
        pairs_df, signatures_df = _screen_candidates(ranges_df, hot_bucket_threshold)
        candidate_dfs = [pairs_df]
    else:
        candidate_dfs = []
        signatures_df = _compute_signatures(ranges_df)

    while True:
        if sought is not None:
            query_signatures_df = _compute_signatures(
                ranges_df.filter(_is_query_text("id"))
            ).select("signature")
            signatures_df = Lookup(query_signatures_df, ["signature"]).narrow(
                signatures_df
            )
        shared_df = _filter_shared_signatures(signatures_df)
        needs_split = (F.col("holders") > hot_bucket_threshold) & F.col("divisible")
        candidate_dfs.append(_generate_candidate_pairs(shared_df.filter(~needs_split)))
        if shared_df.filter(needs_split).isEmpty():
            break
        ranges_df = _refine_block_ranges(
            shared_df.filter(needs_split).join(indexed_df, "id"), _SPLIT_FACTOR
        )
        signatures_df = _compute_signatures(ranges_df)

    distance = F.levenshtein("text_a", "text_b", MAX_EDITS)
    return (
        reduce(DataFrame.union, candidate_dfs)
        .distinct()
        .join(indexed_df.toDF("scope", "text_a", "id_a"), "id_a")
        .join(indexed_df.select("text", "id").toDF("text_b", "id_b"), "id_b")
        .select("scope", "text_a", "text_b", distance.alias("distance"))
        .filter(F.col("distance") >= 0)
    )


def _initial_block_ranges(texts_df: DataFrame) -> DataFrame:
    """Expand each text into the block ranges that leave its suffix, middle or prefix intact."""
    prefix_end = math.ceil(_SPLIT_FACTOR / 3)
    suffix_start = _SPLIT_FACTOR - prefix_end
    ranges = [
        [0, suffix_start, 0, suffix_start],
        [0, prefix_end, suffix_start, _SPLIT_FACTOR],
        [prefix_end, _SPLIT_FACTOR, suffix_start, _SPLIT_FACTOR],
    ]
    insertion_flag = F.explode(F.lit([0, 1]))
    return (
        texts_df.withColumn("ranges", F.explode(F.lit(ranges)))
        .withColumn("extra_1", insertion_flag)
        .withColumn("extra_2", insertion_flag)
        .withColumns(
            {name: F.col("ranges")[i] for i, name in enumerate(_RANGE_COLUMNS)}
        )
        .withColumn("blocks", F.lit(_SPLIT_FACTOR).cast("bigint"))
    )


def _refine_block_ranges(signatures_df: DataFrame, split_factor: int) -> DataFrame:
    """Subdivide each of a row's two masked blocks into a range of ``split_factor`` blocks."""
    ranges = {
        name: boundary * split_factor
        for name, boundary in zip(_RANGE_COLUMNS, _block_boundaries())
    }
    return signatures_df.withColumns(
        {**ranges, "blocks": F.col("blocks") * split_factor}
    )


def _block_boundaries() -> list[Column]:
    block_1 = F.col("block_1")
    block_2 = F.col("block_2")
    return [block_1, block_1 + 1, block_2, block_2 + 1]


def _with_position_count(df: DataFrame) -> DataFrame:
    """Add ``places``: one position per aligned character, plus one for a trailing insertion."""
    return df.withColumn(
        "places", F.length("text") - F.col("extra_1") - F.col("extra_2") + 1
    )


def _block_start(block: Column) -> Column:
    return integer_divide(block * F.col("places"), F.col("blocks")).cast("int")


def _hash_remainder(boundaries: Sequence[Column]) -> Column:
    """Hash the text that remains after masking two block ranges."""
    text = F.col("text")
    extra_1 = F.col("extra_1")
    extra_2 = F.col("extra_2")
    from_1, to_1, from_2, to_2 = map(_block_start, boundaries)
    remainder = [
        F.substring(text, 1, from_1),
        F.substring(text, to_1 + extra_1 + 1, from_2 - to_1),
        F.substr(text, to_2 + extra_1 + extra_2 + 1),
    ]
    return F.xxhash64("scope", "places", "blocks", *boundaries, *remainder)


def _compute_signatures(ranges_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute a signature for each pair of blocks that can be masked within a row's ranges."""
    block_1 = F.col("block_1")
    block_2 = F.col("block_2")
    extra_1 = F.col("extra_1")
    extra_2 = F.col("extra_2")
    from_1, to_1, from_2, to_2 = (F.col(name).cast("bigint") for name in _RANGE_COLUMNS)
    is_divisible = F.col("places") > F.col("blocks")

    def get_masked_char(block: Column, insertion_offset: Column) -> Column:
        char = F.substring("text", _block_start(block) + insertion_offset + 1, 1)
        return F.when(~is_divisible & (block_1 < block_2), char).otherwise("")

    return (
        _with_position_count(ranges_df)
        .withColumn("block_1", F.explode(F.sequence(from_1, to_1 - 1)))
        .filter(_block_start(block_1) < _block_start(block_1 + 1))
        .withColumn("block_2", F.explode(F.sequence(from_2, to_2 - 1)))
        .filter(
            (block_1 <= block_2) & (_block_start(block_2) < _block_start(block_2 + 1))
        )
        .select(
            _hash_remainder(_block_boundaries()).alias("signature"),
            is_divisible.alias("divisible"),
            "blocks",
            "id",
            extra_1,
            extra_2,
            block_1,
            block_2,
            get_masked_char(block_1, extra_1).alias("letter_1"),
            get_masked_char(block_2, extra_1 + extra_2).alias("letter_2"),
            *passthrough_cols,
        )
    )


def _screen_candidates(
    ranges_df: DataFrame, hot_bucket_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs found within families, and the signatures still to be paired.

    The latter come from hot buckets and from families too large for a single task.
    """
    family_window = Window.partitionBy("family")
    signature_window = Window.partitionBy("signature", "family")
    candidate_ids = F.col("partners")

    def screen_families(members_df: DataFrame) -> DataFrame:
        multi_text_df = _filter_multi_text_groups(members_df, family_window)
        shared_df = _filter_multi_text_groups(
            _compute_signatures(multi_text_df, "family", "scope", "text"),
            signature_window,
        )
        return checkpointed(
            _compute_signatures(
                _refine_block_ranges(shared_df, _SCREENING_SPLIT_FACTOR), "family"
            )
            .withColumn("partners", F.collect_set("id").over(signature_window))
            .filter(F.size(candidate_ids) > 1)
            .withColumn(
                "partners",
                F.when(F.size(candidate_ids) <= hot_bucket_threshold, candidate_ids),
            )
            .drop("family")
        )

    def skip_screening(members_df: DataFrame) -> DataFrame:
        return _compute_signatures(members_df).withColumn("partners", F.lit(None))

    family_key = _hash_remainder([F.col(name) for name in _RANGE_COLUMNS])
    members_df = _with_position_count(ranges_df).withColumn("family", family_key)
    signatures_df = Groups(members_df, ["family"], _MEMBERS_PER_TASK).apply(
        members_df, screen_families, skip_screening
    )
    pairs_df = signatures_df.filter(candidate_ids.isNotNull()).select(
        F.col("id").alias("id_a"), F.explode(candidate_ids).alias("id_b")
    )
    return pairs_df.filter("id_a < id_b"), signatures_df.filter(
        candidate_ids.isNull()
    ).drop("partners")


def _filter_multi_text_groups(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Keep rows whose ``window`` partition contains more than one distinct text."""
    has_multiple_texts = F.min("id").over(window) < F.max("id").over(window)
    return (
        df.withColumn("several", has_multiple_texts).filter("several").drop("several")
    )


def _filter_shared_signatures(signatures_df: DataFrame) -> DataFrame:
    """Keep signatures that a query text shares with another text, adding each one's row count."""
    is_shared = (F.min("id") < F.max("id")) & F.bool_or(_is_query_text("id"))
    counts_df = signatures_df.groupBy("signature").agg(
        F.count("*").alias("count"), is_shared.alias("shared")
    )
    lookup = Lookup(counts_df.filter("shared").drop("shared"), ["signature"])
    shared_df = lookup.join(lookup.narrow(signatures_df), counts=lookup.table)
    return checkpointed(shared_df.withColumnRenamed("count", "holders"))


def _generate_candidate_pairs(signatures_df: DataFrame) -> DataFrame:
    """Pair texts that share a signature and agree on both edit operations.

    An edit is either a substitution, or an insertion in exactly one text before a character common
    to both. Once blocks are single characters, this leaves few false positives.
    """

    def build_join_side(id_col: str, other_id_col: str) -> DataFrame:
        side_df = signatures_df.withColumnRenamed("id", id_col)
        for edit in (1, 2):
            insertion, deletion = (
                F.concat(F.lit(side), f"letter_{edit}")
                for side in (id_col, other_id_col)
            )
            possible_edits = F.when(
                F.col(f"extra_{edit}") == 1, F.array(insertion)
            ).otherwise(F.array(deletion, F.lit("replaced")))
            side_df = side_df.withColumn(f"edit_{edit}", F.explode(possible_edits))
        return side_df.select(id_col, "signature", "edit_1", "edit_2")

    pairs_df = build_join_side("id_a", "id_b").join(
        build_join_side("id_b", "id_a"), ["signature", "edit_1", "edit_2"]
    )
    query_pairs_df = pairs_df.filter("id_a < id_b").filter(
        _is_query_text("id_a") | _is_query_text("id_b")
    )
    return query_pairs_df.select("id_a", "id_b")


def _is_query_text(id_col: str) -> Column:
    return F.col(id_col) % 2 == 1
