import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from claimbook.llm import queries
from claimbook.llm.mixing import (
    assign_cyclic_weights,
    golden_ratio_stride,
    apply_mix,
    plan_mix,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    assert_native_plan,
    make_corpus,
    make_document,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_rows_equal, create_df, read_table_rows


def compute_exact_targets(rows) -> dict:
    word_counts = Counter()
    for _, text, _, source, _ in rows:
        word_counts[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(word_counts, key=lambda name: (name is None, name)), cycle([5, 2, 1])
        )
    )
    budget, targets = Fraction(3, 2) * word_counts.total(), {}
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name, share in shares.items() if share > 2 * word_counts[name]
        ]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name], budget = (
                2 * word_counts[name],
                budget - 2 * word_counts[name],
            )
            del weights[name]


def assert_targets_met(actual, input_rows) -> None:
    targets = compute_exact_targets(input_rows)
    sampled_words = Counter()
    for row in actual:
        sampled_words[row.source] += row.taken
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken <= 2 * row.size
        )
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    expected_sizes = [
        (doc_id, len(split_words(text))) for doc_id, text, *_ in input_rows
    ]
    assert_rows_equal([(row.doc_id, row.size) for row in actual], expected_sizes)


def test_stride_is_coprime_with_slot_count():
    assert all(
        math.gcd(golden_ratio_stride(n_slots), n_slots) == 1
        for n_slots in [*range(200), 10**12]
    )


def test_edge_case_rows_meet_targets_regardless_of_input_order(
    spark, without_broadcasts
):
    rows = [
        make_document(1, None, source="empty"),
        make_document(2, generate_text(2, 9_000), source="a"),
    ]
    rows += EDGE_CASE_DOCUMENTS
    docs_df = with_colliding_columns(make_corpus(spark, rows))
    mix = plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
    plan_rows = mix.documents.collect()
    assert_targets_met(plan_rows, rows)
    reversed_df = make_corpus(spark, rows[::-1]).repartition(5)
    assert_rows_equal(
        plan_mix(reversed_df, assign_cyclic_weights(reversed_df, (5, 2, 1))).documents,
        plan_rows,
    )

    mixed_df = apply_mix(docs_df, mix)
    mixed_rows = mixed_df.collect()
    assert_native_plan(mixed_df)
    assert_colliding_columns_preserved(mixed_df, mixed_rows)
    assert sum(len(split_words(row.text)) for row in mixed_rows) == sum(
        row.taken for row in plan_rows
    )
    assert all(
        any((input_row[1] or "").startswith(row.text) for input_row in rows)
        for row in mixed_rows
    )


def test_blocks_have_equal_size_and_schedule_prefixes_match_weights(spark):
    rows = [
        make_document(i, generate_text(i, 20 + i % 90), source="aabcd"[i % 5])
        for i in range(500)
    ]
    weights = [
        ("a", 4.0),
        ("a", 1.0),
        ("b", 2.0),
        ("c", 1.0),
        ("d", None),
        ("absent", 9.0),
    ]
    weights_df = create_df(spark, "source string, weight double", weights)
    mix = plan_mix(
        make_corpus(spark, rows), weights_df, total_share=1.0, block_words=32
    )
    slots = defaultdict(list)
    for segment in mix.schedule.orderBy("slot", "offset").collect():
        assert segment.offset == sum(prev.n_words for prev in slots[segment.slot])
        slots[segment.slot].append(segment)

    assert list(slots) == list(range(len(slots)))
    assert all(
        len({segment.source for segment in segments}) == 1
        for segments in slots.values()
    )
    assert (
        sum(
            sum(segment.n_words for segment in segments) != 32
            for segments in slots.values()
        )
        <= 3
    )
    block_counts = Counter()
    for slot, segments in slots.items():
        block_counts[segments[0].source] += 1
        shares = {"a": 5 / 8, "b": 2 / 8, "c": 1 / 8, "d": 0}
        assert all(
            abs(block_counts[name] - share * (slot + 1)) < 4
            for name, share in shares.items()
        )


def test_whole_document_mode_rounds_to_nearest_repeat_count(spark):
    targets = {"a": 49, "b": 50, "c": 51, "d": 100, "e": 149, "f": 150, "g": 151}
    rows = [
        make_document(i, generate_text(i, 100), source=name)
        for i, name in enumerate(targets)
    ]
    docs_df = make_corpus(spark, rows)
    weights_df = create_df(spark, "source string, weight int", targets.items())
    mixed_df = apply_mix(
        docs_df, plan_mix(docs_df, weights_df, 1.0, block_words=32), whole=True
    )
    repeat_counts = [0, 1, 1, 1, 1, 2, 2]
    expected = [row for row, count in zip(rows, repeat_counts) for _ in range(count)]
    assert_rows_equal(mixed_df.select(*docs_df.columns), expected)


def test_schedule_is_empty_when_input_has_no_words(spark):
    for rows in ([], [make_document(1, None), make_document(2, " ")]):
        docs_df = make_corpus(spark, rows)
        mix = plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,)))
        assert [row.taken for row in mix.documents.collect()] == [0] * len(rows)
        assert apply_mix(docs_df, mix).collect() == []


def test_source_mix_query_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    actual = queries.source_mix(spark, data_dir).collect()
    assert_targets_met(actual, read_table_rows(data_dir, "documents"))
