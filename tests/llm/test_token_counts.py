import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimbook.llm import queries
from claimbook.llm.token_counts import TokenCounter, count_tokens
from claimbook.llm.tokenizer_files import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_colliding_columns_preserved,
    make_corpus,
    documents,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, read_table_rows

BYTE_BPE_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "a",
    "The",
    "'s",
    "'",
    "1",
    "é",
    "世",
    "!",
]


def make_reference_counter(name: str):
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "name", [BYTE_BPE_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_counts_match_reference_tokenizer(spark, without_broadcasts, name):
    reference_counter = make_reference_counter(name)
    result = count_tokens(
        with_colliding_columns(make_corpus(spark, EDGE_CASE_DOCUMENTS), "N_TOKENS"),
        tokenizer_path(name),
    )
    rows = result.collect()
    assert_colliding_columns_preserved(result, rows)
    expected = [
        (doc_id, reference_counter(text)) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal([(row.doc_id, row.n_tokens) for row in rows], expected)


def test_chunked_counts_match_full_text_counts():
    counter = TokenCounter(tokenizer_path(BYTE_BPE_FILE))
    reference_counter = make_reference_counter(BYTE_BPE_FILE)
    text_strategy = st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=12
    ).map("".join)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(text_strategy, min_size=1, max_size=5))
    def assert_counts_match(texts):
        assert counter(pa.array(texts)).to_pylist() == list(
            map(reference_counter, texts)
        )

    assert_counts_match()


def test_appends_only_distinct_cache_misses_per_tokenizer(spark, output):
    def collect_cache_hits(texts, name=BYTE_BPE_FILE, **options):
        docs = make_corpus(spark, documents(texts))
        result = count_tokens(docs, tokenizer_path(name), output, **options)
        return [row.cache_hit for row in result.orderBy("doc_id").collect()]

    def count_cached_rows() -> int:
        return spark.read.parquet(f"{output}/token_counts").count()

    assert (collect_cache_hits(["a b", "a b", None, ""]), count_cached_rows()) == (
        [False] * 4,
        2,
    )
    assert (collect_cache_hits(["a b", "new", ""]), count_cached_rows()) == (
        [True, False, True],
        3,
    )
    assert (collect_cache_hits([" new "], normalize=F.trim), count_cached_rows()) == (
        [True],
        3,
    )
    assert (
        collect_cache_hits(["a b"], "piece_bpe_32k.model"),
        count_cached_rows(),
    ) == ([False], 4)
    assert (collect_cache_hits([]), count_cached_rows()) == ([], 4)


def test_cache_stores_each_text_once_without_broadcast_join(
    spark, without_broadcasts, output
):
    reference_counter = make_reference_counter(BYTE_BPE_FILE)
    texts = [f"text {i}" for i in range(4_000)]
    for batch in (texts[:2_000], texts + texts[1_500:2_500]):
        docs = make_corpus(spark, documents(batch))
        result = count_tokens(docs, tokenizer_path(BYTE_BPE_FILE), output).select(
            "text", "n_tokens"
        )
        assert_rows_equal(result, [(text, reference_counter(text)) for text in batch])
        assert spark.read.parquet(f"{output}/token_counts").count() == len(set(batch))


def test_query_matches_reference_on_sample_corpus(spark, data_root):
    reference_counter = make_reference_counter(BYTE_BPE_FILE)
    data_dir = str(data_root / "sf0.001")
    expected = [
        (
            doc_id,
            len(text.encode()),
            reference_counter(text),
            reference_counter(text) > 512,
        )
        for doc_id, text, *_ in read_table_rows(data_dir, "documents")
    ]
    assert_rows_equal(queries.token_counts(spark, data_dir), expected)
