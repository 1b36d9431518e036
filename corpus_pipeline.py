"""Convert raw documents to token sequences: filter, deduplicate, sanitize, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.llm.corpus import read_corpus
from claimbook.llm.mixing import assign_cyclic_weights, apply_mix, plan_mix
from claimbook.llm.near_duplicates import drop_near_duplicates
from claimbook.llm.pieces import PieceModel, encode_pieces
from claimbook.llm.quality import calibrate_cutoffs, drop_low_quality
from claimbook.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS
from claimbook.llm.sanitization import sanitize
from claimbook.llm.tokenizer_files import tokenizer_path
from claimbook.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, using cutoffs calibrated on the labels in ``sf_dir``."""
    return drop_low_quality(
        docs, calibrate_cutoffs(docs, read_corpus(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers (PII) and the terms that reveal them."""
    sanitized_df = sanitize(_stash_columns(docs))
    return _restore_columns(sanitized_df.withColumn("text", F.col("sanitized_text")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, in training order.

    Documents are never truncated, so a source may miss its target by up to half its last document.
    """
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return _restore_columns(apply_mix(_stash_columns(docs), mix_plan, whole=True))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document's text as subword token IDs."""
    return encode_pieces(docs, PieceModel.load(tokenizer_path(PIECE_MODEL))).drop(
        "text"
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, saving each stage's output under its name.

    The first stage drops null, empty and short texts, and the second drops duplicate rows. Null
    IDs, languages and sources pass through, as do extra columns. Long texts are not truncated.
    Empty input produces empty output at every stage.
    """
    workspace = Workspace.open(spark, output_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = workspace.save(name, stage(spark, docs, sf_dir))
    return docs


def _stash_columns(docs: DataFrame) -> DataFrame:
    """Copy the columns into a struct, with ``text`` nulled, so operators cannot overwrite them."""
    stashed = F.struct("*").withField("text", F.lit(None).cast("string"))
    return docs.select("doc_id", "text", "source", stashed.alias("columns"))


def _restore_columns(df: DataFrame) -> DataFrame:
    """Restore the stashed columns with the updated ``text`` and recomputed ``n_chars``."""
    with_text = F.col("columns").withField("text", F.col("text"))
    restored = with_text.withField("n_chars", F.length("text").cast("long"))
    return df.select(restored.alias("columns")).select("columns.*")
