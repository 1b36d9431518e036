import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimbook.llm import queries
from claimbook.llm.language_model import score_documents
from claimbook.llm.tallies import aggregate_key_counts, unpack_totals
from claimbook.workspace import Scratch
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    make_corpus,
    documents,
    generate_text,
    run_statement,
    with_colliding_columns,
    split_words,
)


class RecursiveModel:
    """Reference n-gram model that applies the smoothing formula directly, without an automaton."""

    def __init__(self, texts, strengths):
        self.strengths = strengths
        self.counts, self.followed = Counter(), Counter()
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:], token] += 1
                    self.followed[history[start:]] += 1
        self.vocabulary = [token for history, token in self.counts if not history]

    def events(self, text):
        tokens = ["start", *split_words(text, lower=True), "end"]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(0, i - len(self.strengths)) : i]), tokens[i]

    def probability(self, history, token) -> float:
        count = self.counts[history, token]
        history_count = self.followed[history]
        if not history:
            return (count + 1) / (history_count + len(self.vocabulary) + 1)
        strength = self.strengths[len(history) - 1]
        return (count + strength * self.probability(history[1:], token)) / (
            history_count + strength
        )

    def score(self, text) -> float:
        return sum(math.log10(self.probability(*ngram)) for ngram in self.events(text))


@pytest.mark.parametrize("strengths", [(), (3.0,), (5.0, 2.0), (5.0, 2.0, 1.0)])
def test_automaton_scores_match_reference_model(spark, without_broadcasts, strengths):
    rows = (
        documents(generate_text(seed, seed % 150, vocabulary=12) for seed in range(200))
        + EDGE_CASE_DOCUMENTS
    )
    docs_df = with_colliding_columns(make_corpus(spark, rows), "score")
    result_df = score_documents(docs_df, F.col("doc_id") % 5 != 1, strengths)
    actual = result_df.collect()
    assert_colliding_columns_preserved(result_df, actual)

    train_texts = [
        row[1] for row in rows if row[0] is not None and math.fmod(row[0], 5) != 1
    ]
    model = RecursiveModel(train_texts, strengths)
    assert len(actual) == len(rows)
    assert [row.score for row in actual] == pytest.approx(
        [model.score(row.text) for row in actual]
    )
    history = (b"ba", b"de", b"fi")[: len(strengths)]
    probabilities = (
        model.probability(history, token) for token in [*model.vocabulary, "unknown"]
    )
    assert sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize("fan_out", [2, 3, 2048])
def test_aggregated_counts_are_exact_for_any_fan_out(spark, fan_out):
    rng = np.random.default_rng(0)
    all_keys = np.sort(rng.integers(0, 2**64, 500, np.uint64))
    counts = rng.integers(-20, 3, (40, 500))
    totals = counts.clip(0).sum(axis=0)

    def count_keys(row):
        block_counts = counts[row["block"]]
        return all_keys[block_counts >= 0], block_counts[block_counts >= 0]

    blocks_df = spark.range(40).toDF("block")
    rows = aggregate_key_counts(
        blocks_df, count_keys, counts.size, Scratch(spark), fan_out
    ).collect()
    assert len(rows) == 40 and sum(row.n_counted for row in rows) == np.count_nonzero(
        totals
    )
    for row in rows:
        assert list(unpack_totals(row.totals)) == list(totals[counts[row.block] >= 0])


def test_handles_empty_training_set_null_text_and_empty_input(spark):
    untrained_df = score_documents(
        make_corpus(spark, documents(["a b", None])), F.lit(False)
    )
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    assert sorted(untrained_df.select(*columns).collect()) == [
        (1, 0, 0, 0, 0),
        (3, 0, 0, 0, 0),
    ]
    (null_text_row,) = score_documents(make_corpus(spark, documents([None]))).collect()
    assert null_text_row.base_score == pytest.approx(math.log10(2 / 3))
    assert score_documents(make_corpus(spark, [])).collect() == []


def test_language_model_scores_query_on_sample_corpus(spark, data_root):
    data_dir = data_root / "sf0.01"
    actual = sorted(queries.language_model_scores(spark, str(data_dir)).collect())
    table = pq.read_table(data_dir / "documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in table["doc_id"].to_pylist()
    ]
    expected = run_statement(
        "unigram_scores", table.append_column("held_out", pa.array(held_out))
    )
    assert [row[:6] for row in actual] == [
        pytest.approx(row) for row in sorted(expected)
    ]
    held_out_rows = [row for row in actual if row.held_out]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )
