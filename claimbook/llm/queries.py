"""Queries that run the operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.llm.corpus import null_to_empty, read_corpus
from claimbook.llm.identifiers import IDENTIFIER_TYPES
from claimbook.llm.language_model import score_documents
from claimbook.llm.mixing import assign_cyclic_weights, plan_mix
from claimbook.llm.near_duplicates import group_near_duplicates
from claimbook.llm.pieces import PieceModel, decode_pieces, encode_pieces
from claimbook.llm.quality import calibrate_cutoffs, evaluate_quality
from claimbook.llm.repeated_passages import remove_repeated_passages
from claimbook.llm.sanitization import sanitize
from claimbook.llm.sketches import SimilarityConfig
from claimbook.llm.token_counts import count_tokens
from claimbook.llm.tokenizer_files import tokenizer_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512
SOURCE_WEIGHTS = (5, 2, 1)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    docs = read_corpus(spark, data_dir).withColumn("n_bytes", _n_bytes())
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(docs, tokenizer, cache_dir)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    grouped = group_near_duplicates(read_corpus(spark, data_dir), config)
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return grouped.select("doc_id", "n_shingles", "component_id", is_representative)


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate document quality using rule cutoffs calibrated per language on the labels."""
    docs = read_corpus(spark, data_dir)
    evaluated = evaluate_quality(
        docs, calibrate_cutoffs(docs, read_corpus(spark, data_dir, "labels"))
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix 1.5x the corpus size."""
    docs = read_corpus(spark, data_dir)
    mix = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicated 200-byte substrings and summarize the result."""
    cleaned = remove_repeated_passages(read_corpus(spark, data_dir), keep_first=False)
    return cleaned.select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on a 6/7 split of the corpus."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    docs = read_corpus(spark, data_dir).withColumn("held_out", held_out)
    scored = score_documents(docs, ~F.col("held_out"))
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return scored.select("doc_id", "held_out", *count_cols, "base_score", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's personal identifiers and the terms that could reveal them."""
    identifier_kinds = [identifier.kind for identifier in IDENTIFIER_TYPES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return sanitize(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifier_kinds
        ),
        F.sha2(format_spans(filter_spans(*identifier_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def check_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and flag whether the result matches the original text."""
    model = PieceModel.load(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    decoded = decode_pieces(encode_pieces(read_corpus(spark, data_dir), model), model)
    return decoded.select(
        "doc_id",
        "n_tokens",
        "token_ids",
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
        (F.col("decoded_text") == null_to_empty("text")).alias("round_trip"),
    )


def _n_bytes() -> Column:
    return F.octet_length(null_to_empty("text")).cast("long")
