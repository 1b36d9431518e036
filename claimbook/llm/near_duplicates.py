"""Near-duplicate document grouping with bottom-k MinHash sketches (Broder, 1997).

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Prune sets whose sketches have too many unshared values. The rest are *candidates*.
3. Add each candidate to the posting lists of its rarest sketch values (prefix filtering), using
   enough values that any two sketches with the overlap the estimate requires share a list.
4. Compare each list's members with its most representative member, the *hub*. This connects a
   large cluster of near duplicates at a cost linear in its size.
5. Compare members outside the hub's group with the rest of their lists, so no link is missed.
   Exact counts of shared shingles prune most of these members beforehand; each remaining one costs
   as many comparisons as its lists have entries.

Candidate pairs are never materialized as rows. Candidates are numbered so that similar ones are
adjacent, and 64 consecutive numbers form a *chunk*. Each task compares one *tile*: the members of
two chunks selected by a pair of bitmasks.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.llm.arrays import make_blockwise_udf, to_list_array
from claimbook.llm.corpus import DOC_KEY, join_results, to_keyed_docs, unnest_row
from claimbook.llm.sketches import SimilarityConfig
from claimbook.scaling.components import connected_components
from claimbook.scaling.evaluation import with_pushdown_barrier
from claimbook.scaling.joins import Lookup, lookup_join
from claimbook.scaling.numbering import number_rows
from claimbook.workspace import Scratch, materialized

_CHUNK_BITS = 6


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum ID) and ``kept``.

    ``kept`` marks the representative document whose ID labels the group. A null, empty or blank
    text has no shingles and forms its own group; long texts are not truncated. Null IDs sort last,
    and ties between equal IDs are broken by a hash of the text. Duplicate rows get identical
    results, and empty input produces empty output.
    """
    groups = _compute_duplicate_groups(docs, similarity)
    return join_results(docs, groups.drop("rows"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` group, even if that row has exact duplicates."""
    groups = _compute_duplicate_groups(docs, similarity)
    duplicates = groups.filter(~F.col("kept") | (F.col("rows") > 1)).select(
        *DOC_KEY, "kept"
    )
    lookup = Lookup(duplicates, DOC_KEY)
    possible_duplicates, unique_docs = lookup.split(to_keyed_docs(docs).drop("text"))
    deduplicated = possible_duplicates.dropDuplicates(DOC_KEY).join(
        duplicates.filter(~F.col("kept")), DOC_KEY, "left_anti"
    )
    return unnest_row(unique_docs.unionByName(deduplicated))


def _compute_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per document with its grouping results and its input row count, ``rows``."""
    with Scratch(docs.sparkSession) as scratch:
        with Scratch(docs.sparkSession) as sketch_scratch:
            sketches = sketch_scratch.store(_compute_sketches(docs, similarity))
            doc_counts = scratch.store(
                sketches.groupBy(*DOC_KEY, "doc_id", "size", "digest").count()
            )
            distinct_sets = scratch.store(_deduplicate_sets(sketches))
            candidates = scratch.store(
                _find_candidate_sets(sketches, distinct_sets, similarity)
            )
        shingles = scratch.store(_compute_shingle_sets(docs, candidates, similarity))
        postings = _build_inverted_index(shingles, similarity, scratch)

        singletons = shingles.withColumn("group", F.col("slot"))
        hub_links = scratch.store(
            _verify_candidate_pairs(_build_hub_tiles(postings), singletons, similarity)
        )
        groups = scratch.store(
            _merge_groups(singletons.select("slot", "group"), hub_links)
        )
        remaining_links = scratch.store(
            _find_remaining_links(postings, groups, shingles, similarity, scratch)
        )
        members = scratch.store(
            candidates.join(_merge_groups(groups, remaining_links), "slot")
        )

        doc_ref = F.struct(*DOC_KEY, "doc_id")
        representatives = members.groupBy("group").agg(F.min(doc_ref).alias("leader"))
        set_representatives = lookup_join(
            members.select("digest", "slot", "group"), representatives, ["group"]
        )
        shared_sets = (
            distinct_sets.join(set_representatives, "digest", "left")
            .filter(F.isnotnull("leader") | (F.col("count") > 1))
            .select("digest", F.coalesce("leader", doc_ref).alias("leader"))
        )
        representative = F.coalesce("leader", doc_ref)
        return materialized(
            lookup_join(doc_counts, shared_sets, ["digest"], "left").select(
                *DOC_KEY,
                F.col("count").alias("rows"),
                F.col("size").alias("n_shingles"),
                representative["doc_id"].alias("component_id"),
                (representative == doc_ref).alias("kept"),
            )
        )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_block(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity.shingle_sets(texts)
        columns = {
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "sketch": _sets_to_list_array(
                [hashes[: similarity.sketch_size] for hashes in shingle_sets]
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    sketch_udf = make_blockwise_udf(
        sketch_block, "size bigint, digest binary, sketch array<bigint>"
    )
    texts = to_keyed_docs(docs).select(*DOC_KEY, "row.doc_id", "text")
    return with_pushdown_barrier(texts, found=sketch_udf("text")).select(
        *DOC_KEY,
        "doc_id",
        "found.*",
        F.get("found.sketch", 0).alias("least"),
        F.monotonically_increasing_id().alias("set_id"),
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct non-empty shingle set with its first document and row ``count``."""
    first_doc = F.min(F.struct(*DOC_KEY, "doc_id", "set_id", "size", "least")).alias(
        "first"
    )
    by_digest = sketches.filter(F.col("size") > 0).groupBy("digest")
    return by_digest.agg(first_doc, F.count("*").alias("count")).select(
        "digest", "first.*", "count"
    )


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(sets), np.array([len(values) for values in sets])
    )


def _max_sketch_misses(similarity: SimilarityConfig) -> Column:
    """Return how many of a set's sketch values can be missing from a near duplicate's sketch."""
    size, (numerator, denominator) = F.col("size"), similarity.ratio
    both_fit_in_sketch = size * denominator <= similarity.sketch_size * numerator
    exact_bound = F.floor(size * (denominator - numerator) / denominator)
    return F.when(both_fit_in_sketch, exact_bound).otherwise(
        similarity.tolerated_misses
    )


def _count_unshared_values(df: DataFrame, id_col: str, array_col: str) -> DataFrame:
    """Count, per ``id_col``, the values in ``array_col`` that occur in no other row, as ``own``."""
    exploded = df.select(id_col, F.explode(array_col).alias("value"))
    value_counts = exploded.groupBy("value").agg(
        F.min(id_col).alias(id_col), F.count("*").alias("holders")
    )
    return (
        value_counts.filter(F.col("holders") == 1)
        .groupBy(id_col)
        .agg(F.count("*").alias("own"))
    )


def _find_candidate_sets(
    sketches: DataFrame, distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sets that may have a near duplicate, each with a sequential ``slot`` number."""
    duplicates = Lookup(
        sketches.select("set_id").join(distinct_sets, "set_id", "left_anti"), ["set_id"]
    )
    possible_duplicates, non_duplicates = duplicates.split(
        sketches.select("set_id", "sketch")
    )
    deduplicated = non_duplicates.unionByName(
        duplicates.join(possible_duplicates, "left_anti")
    )
    with_unshared_counts = distinct_sets.join(
        _count_unshared_values(deduplicated, "set_id", "sketch"), "set_id", "left"
    )
    candidates = with_unshared_counts.filter(
        F.coalesce("own", F.lit(0)) <= _max_sketch_misses(similarity)
    )
    numbered = number_rows(candidates, ["least", "size", *DOC_KEY], "slot")
    return numbered.select("slot", "digest", *DOC_KEY, "doc_id")


def _compute_shingle_sets(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    lookup = Lookup(candidates.select(*DOC_KEY, "slot"), DOC_KEY)
    texts = (
        lookup.narrow(to_keyed_docs(docs).drop("row"))
        .dropDuplicates(DOC_KEY)
        .join(lookup.table, DOC_KEY)
    )
    shingle_udf = make_blockwise_udf(
        lambda block: _sets_to_list_array(similarity.shingle_sets(block)),
        "array<bigint>",
    )
    return texts.select("slot", shingle_udf("text").alias("shingles"))


def _build_inverted_index(
    shingles: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Build posting lists: each row has a sketch ``value``, its ``hub`` and a non-hub ``slot``.

    A set's intersection with another cannot exceed the number of shingles it shares with any other
    candidate. This gives an upper bound on the size of its near duplicates, stored as ``reach``.
    """
    size = F.col("size")
    n_shared = F.col("shared")
    max_match_size = F.col("reach")
    numerator, denominator = similarity.ratio
    entries = scratch.store(
        shingles.select(
            "slot",
            F.size("shingles").cast("long").alias("size"),
            F.slice("shingles", 1, similarity.sketch_size).alias("sketch"),
        )
        .join(_count_unshared_values(shingles, "slot", "shingles"), "slot", "left")
        .withColumn("shared", size - F.coalesce("own", F.lit(0)))
        .filter(similarity.reached(n_shared, size, n_shared))
        .withColumn(
            "reach", F.floor(n_shared * (numerator + denominator) / numerator) - size
        )
        .select("slot", "size", "reach", F.explode("sketch").alias("value"))
    )
    value_counts = Lookup(
        entries.groupBy("value").count().filter(F.col("count") > 1), ["value"]
    )
    rarity_window = Window.partitionBy("slot").orderBy(
        F.asc_nulls_first("count"), "value"
    )
    postings = scratch.store(
        value_counts.join(entries, "left", counts=value_counts.table)
        .withColumn("rarity", F.row_number().over(rarity_window))
        .filter(
            (F.col("rarity") <= _max_sketch_misses(similarity) + 1)
            & F.isnotnull("count")
        )
        .select("value", "slot", "size", "reach")
    )
    hub_sort_key = F.struct((-max_match_size / size).alias("oddness"), "size", "slot")
    hubs = Lookup(
        postings.groupBy("value")
        .agg(
            F.min(hub_sort_key)["slot"].alias("hub"),
            F.count("*").alias("count"),
            F.min(size).alias("least_size"),
            F.max(max_match_size).alias("most_reach"),
        )
        .filter(F.col("count") > 1),
        ["value"],
    )
    within_size_bounds = (max_match_size >= F.col("least_size")) & (
        size <= F.col("most_reach")
    )
    members = hubs.join(postings, counts=hubs.table).filter(
        F.col("slot") != F.col("hub")
    )
    return scratch.store(
        members.filter(within_size_bounds).drop("least_size", "most_reach")
    )


def _chunk_id(slot_col: str) -> Column:
    return F.shiftright(slot_col, _CHUNK_BITS)


def _slot_bitmask(slot_col: str) -> Column:
    bit_index = F.col(slot_col).bitwiseAND(2**_CHUNK_BITS - 1).cast("int")
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index))


def _build_hub_tiles(postings: DataFrame) -> DataFrame:
    """Build tiles that compare each hub with the other members of its posting lists."""
    return postings.groupBy(
        _chunk_id("hub").alias("chunk"), _chunk_id("slot").alias("other_chunk")
    ).agg(_slot_bitmask("hub").alias("mask"), _slot_bitmask("slot").alias("other_mask"))


def _find_remaining_links(
    postings: DataFrame,
    groups: DataFrame,
    shingles: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Find links for the posting list members that are still ``outside`` their hub's group."""
    hub_groups = groups.select(
        F.col("slot").alias("hub"), F.col("group").alias("hub_group")
    )
    members = scratch.store(
        lookup_join(postings.filter(F.col("count") > 2), hub_groups, ["hub"])
        .join(groups, "slot")
        .withColumn("outside", F.col("group") != F.col("hub_group"))
    )
    # Renumber unmatched members into adjacent slots. Otherwise, a few scattered across a large
    # cluster would create a tile for every pair of its chunks.
    slot_mapping = number_rows(
        members.filter("outside").select("slot").distinct(), ["slot"], "place"
    )

    def remap_slots(df: DataFrame) -> DataFrame:
        new_slot = F.coalesce(-F.col("place"), "slot")
        return (
            df.join(slot_mapping, "slot", "left")
            .withColumn("slot", new_slot)
            .drop("place")
        )

    tiles = _build_unmatched_tiles(remap_slots(members), similarity, scratch)
    return _verify_candidate_pairs(
        tiles, remap_slots(shingles.join(groups, "slot")), similarity
    )


def _build_unmatched_tiles(
    members: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Build tiles that compare members outside the hub's group with the rest of their lists."""
    entries = scratch.store(
        members.groupBy("value", _chunk_id("slot").alias("chunk"), "outside").agg(
            _slot_bitmask("slot").alias("mask"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            F.when(F.min("group") == F.max("group"), F.min("group")).alias(
                "sole_group"
            ),
        )
    )
    unmatched = entries.filter("outside").select("value", F.struct("*").alias("probe"))
    probe = F.col("probe")
    return (
        lookup_join(entries, unmatched, ["value"])
        .filter(~F.col("outside") | (probe["chunk"] <= F.col("chunk")))
        .filter(F.coalesce(probe["sole_group"] != F.col("sole_group"), F.lit(True)))
        .filter((probe["reach"] >= F.col("size")) & (F.col("reach") >= probe["size"]))
        .groupBy(probe["chunk"].alias("probe_chunk"), "chunk")
        .agg(F.bit_or(probe["mask"]), F.bit_or("mask"))
        .toDF("chunk", "other_chunk", "mask", "other_mask")
    )


def _verify_candidate_pairs(
    tiles: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified links between groups. A tile has at most 128 sets and yields fewer links."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingle_sets = [hashes.values.to_numpy() for hashes in tile["shingles"]]
        is_probe = tile["probing"].to_numpy()
        links = similarity.spanning_links(
            shingle_sets,
            tile["group"].to_pylist(),
            np.flatnonzero(is_probe),
            np.flatnonzero(~is_probe),
        )
        return pa.table(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["node", "other"]
        )

    def expand_bitmask(chunk_col: str, mask_col: str, is_probe: bool) -> Column:
        bit_indices = F.sequence(F.lit(0), F.lit(2**_CHUNK_BITS - 1))
        return F.transform(
            F.filter(bit_indices, lambda bit_index: F.getbit(mask_col, bit_index) == 1),
            lambda bit_index: F.struct(
                (F.shiftleft(chunk_col, _CHUNK_BITS) + bit_index).alias("slot"),
                F.lit(is_probe).alias("probing"),
            ),
        )

    tile_slots = F.concat(
        expand_bitmask("chunk", "mask", True),
        expand_bitmask("other_chunk", "other_mask", False),
    )
    members = tiles.select("chunk", "other_chunk", F.inline(tile_slots)).join(
        shingles, "slot"
    )
    return members.groupBy("chunk", "other_chunk").applyInArrow(
        verify_tile, "node bigint, other bigint"
    )


def _merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge linked groups by assigning them the label of their connected component."""
    labels = connected_components(links).toDF("group", "merged")
    merged = lookup_join(groups, labels, ["group"], "left")
    return merged.select("slot", F.coalesce("merged", "group").alias("group"))
