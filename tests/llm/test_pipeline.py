"""End-to-end tests for the corpus pipeline. The email address in the edge case rows is synthetic."""

import re
from collections import Counter

import sentencepiece

import corpus_pipeline
from claimbook.llm.corpus import SCHEMAS
from claimbook.llm.mixing import assign_cyclic_weights, plan_mix
from claimbook.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS
from claimbook.llm.tokenizer_files import tokenizer_path
from claimbook.workspace import checkpointed
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    make_corpus,
    make_document,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.llm.test_mixing import assert_targets_met
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_sanitization import find_reference_spans
from tests.support import create_arrow_table, assert_rows_equal, read_table_rows


def test_pipeline_applies_every_stage(spark, data_root, output):
    data_dir = str(data_root / "sf0.01")
    encoded = corpus_pipeline.run(spark, data_dir, output).collect()
    input_rows = read_table_rows(data_dir, "documents")
    filtered, deduplicated, masked, mixed = (
        spark.read.parquet(f"{output}/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert set(filtered) < set(input_rows) and len(filtered) > 0.75 * len(input_rows)
    canonical_ids = {
        component_id for _, _, component_id in brute_force_groups(filtered, 5, 80)
    }
    assert_rows_equal(
        deduplicated, [row for row in filtered if row.doc_id in canonical_ids]
    )

    assert len(masked) == len(deduplicated) and not any(
        find_reference_spans(row.text) for row in masked
    )
    assert set(deduplicated) - set(masked) == {
        row for row in deduplicated if find_reference_spans(row.text)
    }
    assert all(row.n_chars == len(row.text) for row in masked + mixed)

    masked_df = spark.read.parquet(f"{output}/personal_data")
    plan_rows = plan_mix(
        masked_df, assign_cyclic_weights(masked_df, SOURCE_WEIGHTS)
    ).documents.collect()
    assert_targets_met(plan_rows, masked)
    words_before = sum(len(split_words(row.text)) for row in masked)
    words_after = sum(row.taken for row in plan_rows)
    assert abs(words_after - 1.5 * words_before) <= 10
    repeat_counts = {row.doc_id: int(row.taken / row.size + 0.5) for row in plan_rows}
    assert_rows_equal(
        mixed, [row for row in masked for _ in range(repeat_counts[row.doc_id])]
    )
    assert max(Counter(row.doc_id for row in mixed).values()) == 2

    processor = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_MODEL)
    )
    decoded = [(row.doc_id, processor.decode(row.token_ids)) for row in encoded]
    assert_rows_equal(decoded, [(row.doc_id, row.text) for row in mixed])


def test_mix_sources_resamples_whole_documents(spark):
    """Three sources, each with one 100-word document, have targets of 200, 167 and 83 words."""
    rows = [
        make_document(i, f"{generate_text(i, 100)}\n", source=name)
        for i, name in enumerate("abc")
    ]
    mixed_df = corpus_pipeline.mix_sources(spark, make_corpus(spark, rows), "")
    assert_rows_equal(mixed_df, [rows[0], rows[0], rows[1], rows[1], rows[2]])


def test_each_stage_handles_edge_case_rows_and_preserves_columns(spark, landing):
    data_dir = landing.add(
        "labels", create_arrow_table(SCHEMAS["labels"], [(None, None, None)])
    )
    rows = [
        *EDGE_CASE_DOCUMENTS,
        make_document(5, f"{generate_text(5, 30)} someone@example.org"),
    ]
    docs_df = with_colliding_columns(
        make_corpus(spark, rows), "spans", "sanitized_text", "kept", "taken"
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, data_dir)
        actual = result_df.collect()
        assert_colliding_columns_preserved(result_df, actual)
        assert name == "pieces" or result_df.dtypes == docs_df.dtypes
        assert all(row.spans == row.kept == "mine" for row in actual)
        assert {None, 2**62} <= {row.doc_id for row in actual}
        if name == "personal_data":
            assert not any(re.search("@", row.text or "") for row in actual)


def test_all_stages_handle_empty_input(spark, landing):
    data_dir = landing.add("labels", create_arrow_table(SCHEMAS["labels"], []))
    docs_df = make_corpus(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = checkpointed(stage(spark, docs_df, data_dir))
    assert docs_df.collect() == []
