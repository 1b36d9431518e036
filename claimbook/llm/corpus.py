"""Corpus table schemas and helpers for joining results back to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.scaling.joins import Lookup

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies a document even when IDs are null or duplicated: the ID (nulls
# sort last) and a hash of the text. Rows that match on both are duplicates of one document.
DOC_KEY = ["doc", "variant"]
_MAX_ID = 2**63 - 1


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def null_safe_group_key(value: Column | str) -> Column:
    """Return a non-null string key that preserves the sort order of ``value``, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), value), F.lit("1"))


def to_keyed_docs(docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY``, non-null ``text`` and the input nested in ``row`` to avoid name clashes."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("doc"),
        F.xxhash64(F.isnull("doc_id"), null_to_empty("text")).alias("variant"),
        null_to_empty("text").alias("text"),
        F.struct("*").alias("row"),
    )


def unnest_row(keyed_docs: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, replacing columns of the same name."""
    input_names = [
        name
        for name in keyed_docs.schema["row"].dataType.names
        if name.lower() not in results
    ]
    # Assign the final names last: Spark resolves lateral column aliases within a single select.
    columns = [*map(F.col("row").getField, input_names), *results.values()]
    aliased_columns = (
        column.alias(f"_{index}") for index, column in enumerate(columns)
    )
    return keyed_docs.select(*aliased_columns).toDF(*input_names, *results)


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results``, which must have one row per ``DOC_KEY``, onto ``docs``."""
    joined = to_keyed_docs(docs).drop("text").join(results, DOC_KEY, "left")
    return unnest_row(
        joined, **{name: F.col(name) for name in results.columns if name not in DOC_KEY}
    )


def join_sparse_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Join sparse results like ``join_results``, but avoid shuffling the unmatched documents."""
    lookup = Lookup(results, DOC_KEY)
    candidates, unmatched = lookup.split(to_keyed_docs(docs).drop("text"))
    joined = lookup.join(candidates, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return unnest_row(
        joined, **{name: F.col(name) for name in results.columns if name not in DOC_KEY}
    )
