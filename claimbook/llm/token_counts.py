"""Token counts cached by content digest, so each text is encoded once per tokenizer version."""

import hashlib
import json
import os
from collections.abc import Callable
from functools import cached_property
from importlib.metadata import version

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.arrays import (
    make_blockwise_udf,
    bounded_slices,
    to_byte_buffer,
    split_at,
    segment_sums,
)
from claimbook.llm.corpus import to_keyed_docs, null_to_empty, unnest_row
from claimbook.llm.tokenizer_files import read_tokenizer_file
from claimbook.scaling.evaluation import with_pushdown_barrier
from claimbook.scaling.joins import Lookup
from claimbook.workspace import Workspace, materialized

_CACHE_SCHEMA = "content_digest binary, n_tokens bigint, tokenizer_digest string"
_CACHE_KEY = ["content_digest", "tokenizer_digest"]
_BLOCK_BYTES = 8 * 2**20
_CALL_BYTES = 2**17


class TokenCounter:
    """Counts tokens using ``tokenizers`` for a .json file or ``sentencepiece`` for a .model file.

    No special tokens are added, and nothing is truncated or padded.
    """

    def __init__(self, path: str):
        self.definition = read_tokenizer_file(path)
        self.library = "sentencepiece" if str(path).endswith(".model") else "tokenizers"
        library_version = f"{self.library} {version(self.library)}\n".encode()
        self.digest = hashlib.sha256(library_version + self.definition).hexdigest()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._splits_at_spaces:
            return pa.array(self._count(texts))
        # No token spans a visible ASCII character followed by a space, so split at those
        # boundaries, encode each distinct part once, and sum the counts per text.
        data, offsets = to_byte_buffer(texts)
        is_visible_ascii = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        parts = split_at(data, offsets, is_visible_ascii & (data[1:] == 0x20))
        return pa.array(
            segment_sums(self._count(parts.vocabulary)[parts.ids], parts.per_text)
        )

    def _count(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for batch_slice in bounded_slices(
            pc.binary_length(texts).to_numpy(), _CALL_BYTES
        ):
            strings = (
                texts[batch_slice]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
            )
            counts[batch_slice] = list(map(len, self._encode(strings.tolist())))
        return counts

    @cached_property
    def _encode(self) -> Callable[[list[str]], list]:
        if self.library == "sentencepiece":
            model = sentencepiece.SentencePieceProcessor(model_proto=self.definition)
            return lambda texts: model.encode(texts, num_threads=1)
        # A task has one core, and each thread of the library's pool would keep its own word cache.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        )

    @cached_property
    def _splits_at_spaces(self) -> bool:
        """Whether this is a plain byte-level tokenizer, which starts a new word at a space."""
        if self.library != "tokenizers":
            return False
        config = json.loads(self.definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not any(
                " " in token["content"] or token["lstrip"] or token["rstrip"]
                for token in config.get("added_tokens", [])
            )
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_dir: str | None = None,
    normalize: Callable[[Column], Column] = F.make_valid_utf8,
) -> DataFrame:
    """Add ``n_tokens`` and a ``cache_hit`` flag for counts that were cached before this call.

    Counts are cached in ``cache_dir`` (a new directory by default), keyed by the SHA-256 of the
    normalised text and a digest of the tokenizer file and library version. Only distinct cache
    misses are encoded, and their counts are appended to the cache. Tokens are counted on the
    normalised text; the default ``normalize`` only replaces invalid UTF-8.

    Null or empty texts have 0 tokens, and long texts are not truncated. All rows are preserved,
    including duplicates and rows without an ID. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    counter = TokenCounter(tokenizer_file)
    cache = Workspace.open(spark, cache_dir)
    cache.make_folder("token_counts")

    def read_cached_counts() -> DataFrame:
        entries = spark.read.schema(_CACHE_SCHEMA).parquet(cache.path("token_counts"))
        # Deduplicate because concurrent runs may have appended the same entry.
        return entries.filter(
            F.col("tokenizer_digest") == counter.digest
        ).dropDuplicates(_CACHE_KEY)

    content = null_to_empty(normalize(F.col("text")))
    texts = with_pushdown_barrier(
        to_keyed_docs(docs).select("row", content.alias("content")),
        content_digest=F.unhex(F.sha2("content", 256)),
    ).withColumn("tokenizer_digest", F.lit(counter.digest))
    requested_keys = materialized(
        texts.groupBy(*_CACHE_KEY)
        .count()
        .join(read_cached_counts(), _CACHE_KEY, "left")
    )
    misses = Lookup(
        requested_keys.filter(F.isnull("n_tokens")).select("content_digest"),
        _CACHE_KEY[:1],
    )
    if misses.count:
        count_udf = make_blockwise_udf(counter, "bigint", _BLOCK_BYTES)
        uncached_texts = _deduplicate_cache_misses(
            texts.select("content_digest", "content"), requested_keys, misses
        )
        new_counts = uncached_texts.select(
            "content_digest", count_udf("content").alias("n_tokens")
        )
        partition_path = cache.path(f"token_counts/tokenizer_digest={counter.digest}")
        new_counts.write.mode("append").parquet(partition_path)

    cache_status = requested_keys.select(
        *_CACHE_KEY, F.isnotnull("n_tokens").alias("cache_hit")
    )
    count_lookup = Lookup(
        cache_status.join(read_cached_counts(), _CACHE_KEY).drop("tokenizer_digest"),
        misses.keys,
    )
    docs_with_counts = count_lookup.join(
        texts.select("row", "content_digest"), counts=requested_keys
    )
    return unnest_row(
        docs_with_counts, n_tokens=F.col("n_tokens"), cache_hit=F.col("cache_hit")
    )


def _deduplicate_cache_misses(
    texts: DataFrame, requested_keys: DataFrame, misses: Lookup
) -> DataFrame:
    """Return the distinct uncached texts. Texts known to be unique skip the deduplication shuffle."""
    cached_or_duplicated = requested_keys.filter(
        F.isnotnull("n_tokens") | (F.col("count") > 1)
    )
    cached_or_duplicated_lookup = Lookup(
        cached_or_duplicated.select(*misses.keys), misses.keys
    )
    dedup_candidates, unique_misses = cached_or_duplicated_lookup.split(
        misses.narrow(texts)
    )
    return unique_misses.unionByName(
        dedup_candidates.dropDuplicates(misses.keys).join(misses.table, misses.keys)
    )
