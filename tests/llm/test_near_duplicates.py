import random
from itertools import combinations

import pytest

from claimbook.llm import queries
from claimbook.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from claimbook.llm.sketches import SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    make_corpus,
    make_document,
    documents,
    replace_random_words,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_rows_equal, read_table_rows


def brute_force_groups(rows, shingle_size: int, threshold_pct: int) -> list[tuple]:
    """Compare all pairs and return each row's ID, shingle count and minimum ID in its component."""
    shingle_sets = []
    for _, text, *_ in rows:
        words = split_words(text, lower=True)
        starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
        shingle_sets.append(
            {hash(tuple(words[start : start + shingle_size])) for start in starts}
        )
    groups = [{index} for index in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        sizes = sorted([len(left), len(right)])
        if (
            left
            and groups[i] is not groups[j]
            and 100 * sizes[0] >= threshold_pct * sizes[1]
        ):
            if 100 * len(left & right) >= threshold_pct * len(left | right):
                merged = groups[i] | groups[j]
                for member in merged:
                    groups[member] = merged
    ids = [row[0] for row in rows]
    component_ids = [
        min({ids[member] for member in group} - {None}, default=None)
        for group in groups
    ]
    return list(zip(ids, map(len, shingle_sets), component_ids))


def make_adversarial_texts() -> list[str]:
    """Build near-threshold clusters, a transitive chain and texts that are mostly boilerplate."""
    rng = random.Random(3)
    base = generate_text(1, 300)
    omitted_base = generate_text(2, 220)
    boilerplate = generate_text(3, 150)
    chain_words = generate_text(4, 900).split()
    return [
        base,
        *[base.upper()] * 70,
        *(replace_random_words(base, seed, rng.randint(1, 12)) for seed in range(140)),
        *(
            replace_random_words(omitted_base, seed, rng.randint(2, 5))
            for seed in range(200, 280)
        ),
        *(
            f"{boilerplate} {generate_text(seed, rng.randint(5, 40))}"
            for seed in range(300, 390)
        ),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 700, 14)),
        *(
            generate_text(seed, rng.randint(1, 14), vocabulary=2)
            for seed in range(400, 520)
        ),
    ]


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, without_broadcasts, width, percent):
    texts = make_adversarial_texts()
    random.Random(0).shuffle(texts)
    rows = documents(texts) + EDGE_CASE_DOCUMENTS
    docs_df = with_colliding_columns(make_corpus(spark, rows), "kept")
    result_df = group_near_duplicates(docs_df, SimilarityConfig(width, percent / 100))
    actual = result_df.collect()
    assert_colliding_columns_preserved(result_df, actual)
    groups = [(row.doc_id, row.n_shingles, row.component_id) for row in actual]
    assert_rows_equal(groups, brute_force_groups(rows, width, percent))
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


def test_deduplicates_pair_exactly_at_threshold(spark):
    words = generate_text(1, 20, 10**6).split()
    other_words = generate_text(2, 20, 10**6).split()
    texts = [words, words[:16], other_words, other_words[:15]]
    rows = documents([*map(" ".join, texts), None, ""])
    rows += [rows[0], make_document(None, rows[2][1])]
    deduplicated_df = drop_near_duplicates(
        make_corpus(spark, rows), SimilarityConfig(shingle_words=1)
    )
    assert_rows_equal(deduplicated_df, [rows[i] for i in (0, 2, 3, 4, 5)])


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_corpus(spark, [])).collect() == []


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.3, sketch_size=16)


def test_near_duplicate_groups_query_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    groups = brute_force_groups(read_table_rows(data_dir, "documents"), 3, 85)
    expected = [(*group, group[0] == group[2]) for group in groups]
    assert_rows_equal(queries.near_duplicate_groups(spark, data_dir), expected)
