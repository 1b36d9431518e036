"""Compare joins, numbering, components and matching with brute force on skewed keys and long chains."""

import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from claimbook.operators.affiliations import find_similar_names
from claimbook.operators.term_matching import count_matches
from claimbook.scaling.components import connected_components
from claimbook.scaling.groups import Groups
from claimbook.scaling.joins import Lookup
from claimbook.scaling.near_matches import find_similar_pairs
from claimbook.scaling.numbering import number_rows, rank_descending, top_rows_per_group
from claimbook.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    entry,
    create_df,
    session_settings,
    measure_shuffle_bytes,
)


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows: a third share one key, a third have a null key, and the rest are unique."""
    bucket = F.col("id") % 3
    return spark.range(0, 9_000, 1, 30).select(
        F.when(bucket == 0, 0).when(bucket == 1, F.col("id")).alias("key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, skewed, how):
    lookup_df = create_df(
        spark, "key bigint, value string", [(0, "a"), (0, "b"), (4, "c"), (None, "d")]
    )
    lookup = Lookup(lookup_df, ["key"])
    assert not lookup.fits_broadcast
    assert_rows_equal(
        lookup.join(skewed, how), skewed.join(lookup_df, "key", how).collect()
    )


def test_salted_join_distributes_hot_and_null_keys(spark, without_broadcasts, skewed):
    lookup = Lookup(create_df(spark, "key bigint, value string", [(0, "a")]), ["key"])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        rows = (
            lookup.join(skewed, "left")
            .select(F.spark_partition_id(), "value")
            .collect()
        )
    assert max(Counter(partition_id for partition_id, _ in rows).values()) < 1_500


def test_salted_join_distributes_hot_key_from_single_partition(
    spark, without_broadcasts
):
    df = spark.range(0, 16_000, 1, 1).withColumn("key", F.col("id") * 0)
    lookup_df = create_df(spark, "key bigint, value string", [(0, "a")])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        rows = (
            Lookup(lookup_df, ["key"])
            .join(df)
            .select("*", F.spark_partition_id())
            .collect()
        )
    assert max(Counter(row[-1] for row in rows).values()) < 5_000
    assert_rows_equal([row[:-1] for row in rows], df.join(lookup_df, "key").collect())


@pytest.mark.parametrize("hot_key", [-1, None])
def test_only_large_groups_are_split_across_partitions(
    spark, without_broadcasts, hot_key
):
    key = F.when(F.col("id") < 3_000, F.col("id") % 100).otherwise(hot_key)
    df = spark.range(0, 6_000, 1, 4).select(
        key.alias("key"), (F.col("id") % 29).alias("item")
    )

    def count_items(input_df):
        return (
            input_df.groupBy("key", "item")
            .count()
            .withColumn("task", F.spark_partition_id())
        )

    actual = Groups(df, ["key"], rows_per_task=1_000).apply(df, count_items).collect()
    assert_rows_equal(
        [row[:-1] for row in actual], count_items(df).drop("task").collect()
    )
    tasks_per_key = Counter(key for key, _ in {(row.key, row.task) for row in actual})
    assert tasks_per_key == {**dict.fromkeys(range(100), 1), hot_key: 3}
    assert len({row.task for row in actual}) == 6


def test_spread_preaggregates_only_skewed_items_in_large_group(spark):
    item = F.when(F.col("id") < 6_000, F.col("id")).alias("item")
    df = spark.range(0, 12_000, 1, 4).select(
        F.lit(1).alias("key"), item, F.lit(1).alias("n")
    )

    def sum_by_item(input_df):
        return input_df.groupBy("key", "item").agg(
            F.sum("n").alias("n"), F.lit(True).alias("summed")
        )

    groups = Groups(df, ["key"], rows_per_task=1_000)
    result_df = groups.spread(
        df.withColumn("summed", F.lit(False)), "item", sum_by_item, F.lit(False)
    )
    actual = result_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [(None, 6_000), *((i, 1) for i in range(6_000))]
    assert_rows_equal([(row.item, row.n) for row in actual], expected)
    assert sum(row.summed for row in actual) < 50
    partition_sizes = Counter(row.task for row in actual)
    assert len(partition_sizes) == 12 and max(partition_sizes.values()) < 1_000


def test_lookup_prefilters_without_shuffle_above_broadcast_threshold(
    spark, without_broadcasts
):
    lookup = Lookup(spark.range(0, 100_000, 50).select(F.col("id").cast("int")), ["id"])
    candidates_df, unmatched_df = lookup.split(spark.range(0, 100_000, 1, 7))
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert set(range(0, 100_000, 50)) <= candidate_ids and len(candidate_ids) < 4_000
    assert (
        unmatched_df.count() == 100_000 - len(candidate_ids)
        and candidates_df.rdd.getNumPartitions() == 7
    )


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(spark):
    lookup_df = create_df(spark, "key string", [("x" * 600,), ("y" * 600,)])
    for threshold, expected in (("2k", True), ("1KB", False), ("1300", True)):
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert Lookup(lookup_df, ["key"]).fits_broadcast == expected


def test_row_numbers_and_ranks_continue_across_partitions(spark, without_broadcasts):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc"), rng.choice([0, 0, rng.randrange(50)]), i)
        for i in range(900)
    ]
    df = create_df(spark, "team string, score int, id int", rows)

    def count_preceding(row, sort_key) -> int:
        return sum(
            other[0] == row[0] and sort_key(other) < sort_key(row) for other in rows
        )

    assert_rows_equal(
        number_rows(df, df.columns, "place"),
        [(*row, row_number) for row_number, row in enumerate(sorted(rows), 1)],
    )
    numbered_rows = [(*row, 1 + count_preceding(row, tuple)) for row in rows]
    assert_rows_equal(
        number_rows(df, ["score", "id"], "place", ["team"]), numbered_rows
    )
    assert_rows_equal(
        top_rows_per_group(df, ["team"], ["score", "id"], 5_000), numbered_rows
    )
    assert_rows_equal(
        rank_descending(df, "score", "place", ["team"], ["id"]).select(
            *df.columns, "place"
        ),
        [(*row, 1 + count_preceding(row, lambda other: -other[1])) for row in rows],
    )


def test_connected_components_handles_long_chains_and_hubs_across_batches(
    spark, without_broadcasts
):
    rng = random.Random(4)
    chain = [f"chain {i}" for i in rng.sample(range(600), 600)]
    edges = [*zip(chain, chain[1:]), *((f"star {i}", "star hub") for i in range(300))]
    edges += [("pair a", "pair b"), ("pair b", "pair a"), ("pair a", "pair a")]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        labels = connected_components(
            create_df(spark, "node string, other string", edges)
        ).collect()
    assert sorted(Counter(component for _, component in labels).values()) == [
        2,
        301,
        600,
    ]
    assert all(node.split()[0] == component.split()[0] for node, component in labels)


def normalize_pair_order(pairs_df):
    return pairs_df.select(
        F.least("text_a", "text_b"), F.greatest("text_a", "text_b"), "distance"
    )


def mutate_text(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(1, 4)):
        position = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
        inserted = rng.choice(["", "a", "b", "\U0001f600"])
        text = text[:position] + inserted + text[position + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("crowd_size", [1, 16])
def test_finds_all_pairs_within_edit_distance_two(spark, crowd_size):
    rng = random.Random(crowd_size)
    seeds = [
        "".join(rng.choices("abc ", k=length))
        for length in (0, 1, 3, 7, 8, 9, 20, 63, 64, 90)
    ]
    texts = {*seeds, *(mutate_text(rng, seed) for seed in seeds for _ in range(14))}
    rows = [*(("one", text) for text in texts), ("other", seeds[3])]
    pairs_df = find_similar_pairs(
        create_df(spark, "scope string, text string", rows), crowd_size
    )
    assert_rows_equal(normalize_pair_order(pairs_df), brute_force.near_pairs(texts))


def test_finds_all_similar_names_differing_only_in_digits(spark):
    texts = [f"cooperativa {number} de trabalho" for number in range(0, 1_200, 7)]
    pairs_df = find_similar_pairs(
        create_df(spark, "scope string, text string", [("SP", text) for text in texts])
    )
    assert_rows_equal(normalize_pair_order(pairs_df), brute_force.near_pairs(texts))


def test_unrelated_names_do_not_shuffle_all_their_signatures(spark, without_broadcasts):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefghijklmnop", k=30)) for _ in range(2_000)]
    df = create_df(spark, "scope string, text string", [("SP", text) for text in texts])
    baseline_bytes = measure_shuffle_bytes(spark, lambda: df.repartition("text"))
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: find_similar_pairs(df))
        < 30 * baseline_bytes
    )


@pytest.mark.parametrize("crowd_size", [2, 16])
def test_finds_similar_pairs_in_small_and_large_candidate_groups(
    spark, without_broadcasts, monkeypatch, crowd_size
):
    monkeypatch.setattr("claimbook.scaling.near_matches._MEMBERS_PER_TASK", 400)
    rng = random.Random(crowd_size)
    seeds = ["".join(rng.choices("abc ", k=length)) for length in (*range(19), 33, 130)]
    texts = {*seeds, *(mutate_text(rng, seed) for seed in seeds for _ in range(6))}
    texts |= {f"cooperativa {number} de trabalho" for number in range(0, 400, 7)}
    df = create_df(spark, "scope string, text string", [("SP", text) for text in texts])
    assert_rows_equal(
        normalize_pair_order(find_similar_pairs(df, crowd_size)),
        brute_force.near_pairs(texts),
    )


def test_null_empty_and_duplicate_names_add_no_similar_pairs(spark):
    # These names are synthetic.
    names = [None, "", " ", "A", "\u0301", "ALFA SAUDE", "Alfa Saúde ", "ALFA SAUD"]
    entries = [entry(name=name, uf=uf) for name in names for uf in ("SP", "SP", None)]
    registry_df = create_df(
        spark, SCHEMAS["insurer_registry"], [*entries, entry(name="B", uf="RJ")]
    )
    expected = [
        ("SP", "A", "\u0301", 1),
        ("SP", "ALFA SAUD", "ALFA SAUDE", 1),
        ("SP", "ALFA SAUD", "Alfa Saúde", 1),
        ("SP", "ALFA SAUDE", "Alfa Saúde", 0),
    ]
    assert_rows_equal(find_similar_names(registry_df), expected)
    assert_rows_equal(find_similar_names(registry_df.limit(0)), [])


def matches_like_pattern(term: str, text: str | None) -> bool:
    tokens = re.findall(r"\\?.", f"%{term}%", re.DOTALL)
    regex = "".join(
        {"%": ".*", "_": "."}.get(token) or re.escape(token[-1]) for token in tokens
    )
    return text is not None and re.fullmatch(regex, text, re.DOTALL) is not None


def test_filtered_search_returns_only_pairs_containing_a_query_text(
    spark, without_broadcasts
):
    rng = random.Random(8)
    texts = {
        "plano " + "".join(rng.choices("abc", k=rng.randint(4, 7))) for _ in range(150)
    }
    df = create_df(spark, "scope string, text string", [("SP", text) for text in texts])
    actual = find_similar_pairs(df, sought=F.col("text").endswith("cc")).collect()
    expected = [
        row
        for row in brute_force.near_pairs(texts)
        if "cc" in (row[0][-2:], row[1][-2:])
    ]
    assert_rows_equal([(*sorted(row[1:3]), row.distance) for row in actual], expected)


def test_term_matches_equal_brute_force_results(spark):
    rng = random.Random(6)

    def random_text(length_bound: int) -> str:
        return "".join(
            rng.choices("aaabbb%_\\\n.\U0001f600", k=rng.randrange(1, length_bound))
        )

    insurers = [
        (str(i), rng.choice([None, random_text(30)]), random_text(8))
        for i in range(120)
    ]
    terms = {random_text(7) for _ in range(300)} | {
        name[2:] for _, name, _ in insurers if name
    } - {""}
    matches_df = count_matches(
        create_df(spark, "term string", zip(terms)),
        create_df(spark, "registro_ans string, name string, tax_id string", insurers),
        by=["registro_ans", "name", "tax_id"],
    )
    expected = [
        (term, *insurer, 1)
        for term, insurer in product(terms, insurers)
        if matches_like_pattern(term, insurer[1])
        or matches_like_pattern(term, insurer[2])
    ]
    assert_rows_equal(matches_df, expected)


def test_term_with_many_wildcards_avoids_catastrophic_backtracking(spark):
    terms_df = create_df(spark, "term string", [("a%" * 60 + "b",), ("a%" * 60,)])
    insurers_df = create_df(
        spark,
        "registro_ans string, name string, tax_id string",
        [("1", "b" + "a" * 254, None)],
    )
    assert_rows_equal(
        count_matches(terms_df, insurers_df).select("term"), [("a%" * 60,)]
    )


def test_very_long_terms_do_not_overflow_the_matcher(spark):
    terms = ["%" * 50_000, "_" * 50_000, "a%" * 20_000, "a" * 5_000]
    insurers = [("1", "a" * 255, None)]
    matches_df = count_matches(
        create_df(spark, "term string", zip(terms)),
        create_df(spark, "registro_ans string, name string, tax_id string", insurers),
    )
    assert_rows_equal(matches_df.select("term"), [(terms[0],)])
