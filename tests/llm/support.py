"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from importlib.resources import files

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbook.llm.corpus import SCHEMAS
from tests.support import create_df

# Column names that the operators use internally, plus some that require quoting.
COLLIDING_COLUMNS = (
    "row doc variant found size count value start end key ids content origin unit block group "
    "mentions labelled trains leniency columns a.b `quoted` _salt _word"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ké li mo nu pa re si to vu za".split()

    def make_word(word_id: int) -> str:
        return "".join(syllables[int(digit, 16)] for digit in f"{word_id:x}")

    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def documents(texts: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts, first_id)]


def make_document(doc_id, text, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_DOCUMENTS = [
    make_document(-5, None),
    make_document(-4, ""),
    make_document(-3, " \t\n\x0b\x0c\r "),
    make_document(-2, "One"),
    make_document(-1, "one"),
    make_document(None, generate_text(901, 40), None, None),
    make_document(None, generate_text(902, 60), None, "web"),
    make_document(None, None, None, None),
    make_document(9_000, generate_text(903, 70)),
    make_document(9_000, generate_text(903, 70)),
    make_document(9_001, generate_text(904, 50), "fr", ""),
    make_document(9_001, generate_text(905, 50), "fr", "É"),
    make_document(9_002, "Ünï code 🙂 世界 \x00 İ x\x1cy\r\nÜnï code 🙂 " * 12),
    make_document(9_003, "a" * 3_000),
    make_document(2**62, generate_text(906, 60_000)),
]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, SCHEMAS["documents"], rows)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*COLLIDING_COLUMNS, *extra_columns)),
    )


def assert_colliding_columns_preserved(result_df: DataFrame, rows: list) -> None:
    """Assert that the colliding columns are unchanged and no column name is duplicated."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert rows and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS
    )


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "InArrow", "InPandas", "Cartesian")
    )


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def run_statement(name: str, documents: pa.Table) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.register("documents", documents)
        return conn.execute(
            (files("claimbook.llm") / f"sql/{name}.sql").read_text()
        ).fetchall()
