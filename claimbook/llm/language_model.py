"""Document scoring with an unpruned n-gram language model trained on the corpus itself.

The model grows with the corpus, so it is never built in full. Texts are tokenized once into blocks.
Each block receives the corpus-wide counts of its own n-grams, compiles the automaton states and
arcs that it can reach, and scores its texts from left to right.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.arrays import (
    distinct,
    hash_strings,
    segment_offsets,
    split_words,
    segment_sums,
    iter_text_blocks,
)
from claimbook.llm.automaton import END, BackoffAutomaton, TokenStream
from claimbook.llm.corpus import DOC_KEY, join_results, to_keyed_docs
from claimbook.llm.tallies import (
    pack,
    pack_ascending,
    aggregate_key_counts,
    unpack,
    unpack_ascending,
    unpack_totals,
)
from claimbook.scaling.evaluation import flat_map_rows
from claimbook.workspace import Scratch, materialized

_BLOCK_SCHEMA = (
    "doc array<bigint>, variant array<bigint>, trains array<boolean>, lengths array<bigint>, "
    "tokens binary, vocabulary binary, n_tokens bigint, train_tokens bigint"
)
_SCORE_SCHEMA = "doc bigint, variant bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def score_documents(
    docs: DataFrame,
    train_on: Column | None = None,
    strengths: Sequence[float] = (2000.0, 200.0),
) -> DataFrame:
    """Score each text with a model trained on the rows matching ``train_on`` (default: all rows).

    Tokens are words, ASCII-lowercased and identified by 64-bit hashes, plus one end token.
    ``strengths`` holds the smoothing strengths for bigrams, trigrams and so on, and so sets the
    model order. A context seen that many times weights its own counts and the lower order equally.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total training
    tokens), ``base_score`` (the text's log10 probability under an add-one smoothed unigram model)
    and ``score`` (its log10 probability under the full model).

    A null or empty text consists of just the end token, and long texts are not truncated. Rows
    where ``train_on`` is null are excluded from training. Duplicate rows each count in training and
    get identical scores; IDs may be null. With no training rows all scores are 0, and empty input
    produces empty output.
    """
    if any(strength <= 0 for strength in strengths):
        raise ValueError("strengths must be positive")
    is_training = (
        F.lit(True) if train_on is None else F.coalesce(train_on, F.lit(False))
    )
    texts = to_keyed_docs(docs.select("doc_id", "text", is_training.alias("trains")))
    orders = range(1, len(strengths) + 2)
    with Scratch(docs.sparkSession) as scratch:
        blocks = scratch.store(
            texts.select(*DOC_KEY, "text", "row.trains")
            .mapInArrow(_tokenize, _BLOCK_SCHEMA)
            .withColumn("block", F.monotonically_increasing_id())
        )
        n_tokens, train_tokens = _sum_columns(blocks, "n_tokens", "train_tokens")
        ngram_counts = [
            aggregate_key_counts(
                blocks, partial(_count_training_ngrams, order=order), n_tokens, scratch
            )
            for order in orders
        ]
        (vocabulary_size,) = _sum_columns(ngram_counts[0], "n_counted")
        for order, counts in zip(orders, ngram_counts):
            totals = counts.select("block", F.col("totals").alias(f"counts_{order}"))
            blocks = blocks.join(totals, "block", "left")

        unigram_mass = train_tokens + vocabulary_size + 1
        score_block = partial(
            _score_block, unigram_mass=unigram_mass, strengths=strengths
        )
        scores = materialized(
            flat_map_rows(blocks, score_block, _SCORE_SCHEMA).dropDuplicates(DOC_KEY)
        )
    return join_results(
        docs, scores.withColumn("train_tokens", F.lit(train_tokens).cast("long"))
    )


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = split_words(pc.ascii_lower(block["text"]))
        # The end token has the smallest hash, so it comes first in the sorted vocabulary.
        end_offsets = segment_offsets(words.per_text)[1:]
        hashes = np.insert(
            hash_strings(words.vocabulary).clip(END + 1)[words.ids], end_offsets, END
        )
        unique_indices, token_ids = distinct(hashes)
        lengths = words.per_text + 1
        is_training = block["trains"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                **{name: [block[name].to_numpy()] for name in DOC_KEY},
                "trains": [is_training],
                "lengths": [lengths],
                "tokens": [pack(token_ids)],
                "vocabulary": [pack_ascending(hashes[unique_indices])],
                "n_tokens": [lengths.sum()],
                "train_tokens": [lengths[is_training].sum()],
            }
        )


def _to_token_stream(block: dict) -> TokenStream:
    token_ids = unpack(block["tokens"]).view(np.int64)
    return TokenStream(
        token_ids, unpack_ascending(block["vocabulary"]), np.array(block["lengths"])
    )


def _count_training_ngrams(block: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all n-grams in a block and their counts in its training texts."""
    stream = _to_token_stream(block)
    ngrams = stream.grams(order)
    training_mask = np.repeat(block["trains"], stream.lengths) & (ngrams.index >= 0)
    return ngrams.keys, np.bincount(
        ngrams.index[training_mask], minlength=len(ngrams.keys)
    )


def _score_block(
    block: dict, unigram_mass: int, strengths: Sequence[float]
) -> Iterator[dict]:
    stream = _to_token_stream(block)
    ngram_counts = [
        unpack_totals(block[f"counts_{order}"])
        for order in range(1, len(strengths) + 2)
    ]
    automaton = BackoffAutomaton.compile(stream, ngram_counts, unigram_mass, strengths)
    unigram_counts = ngram_counts[0][stream.tokens]
    start_offsets = segment_offsets(stream.lengths)[:-1]
    columns = {
        **{name: block[name] for name in DOC_KEY},
        "n_tokens": block["lengths"],
        "n_known": segment_sums(unigram_counts > 0, stream.lengths),
        "base_score": np.add.reduceat(
            np.log10((unigram_counts + 1) / unigram_mass), start_offsets
        ),
        "score": np.add.reduceat(automaton.traverse(stream.tokens), start_offsets),
    }
    return (dict(zip(columns, values)) for values in zip(*columns.values()))
