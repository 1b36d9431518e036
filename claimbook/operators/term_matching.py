"""Bulk matching of search terms against insurers, using an n-gram index to avoid a cross join.

Any match must contain all of the term's literal text. Each term therefore uses its rarest n-gram
(``fragment``) as a join key and is evaluated only against the insurers that contain it.
Wildcard-only terms have no n-grams, so their matches are counted by text length instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.search_terms import (
    is_substring_search,
    min_match_length,
    extract_literal_segments,
    term_to_regex,
)
from claimbook.scaling.evaluation import ensure_parallelism
from claimbook.scaling.joins import Lookup, lookup_join
from claimbook.workspace import checkpointed

# Each term uses the largest size that fits in one of its literal segments. Longer n-grams are more
# selective; limiting the number of sizes keeps the index small.
NGRAM_SIZES = (1, 2, 3, 5, 8)


def term_matches(term: Column, regex: Column, name: Column, tax_id: Column) -> Column:
    """Check whether a term matches the name or tax ID, given its ``regex`` from ``term_to_regex``.

    An empty term applies no filter, so it also matches insurers where both are null.
    """
    return (
        F.when(term == "", True)
        .when(is_substring_search(term), name.contains(term) | tax_id.contains(term))
        .otherwise(F.regexp_like(name, regex) | F.regexp_like(tax_id, regex))
    )


def count_matches(
    terms: DataFrame, insurers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``matches`` per distinct ``term`` and ``by`` group, omitting groups with none.

    ``insurers`` must be materialized, with a unique ``registro_ans`` and with ``name`` and
    ``tax_id`` normalized like the terms. Matches are counted map-side and never shuffled.
    """
    terms = terms.select("term").distinct()
    min_length = min_match_length(F.col("term"))
    literal_matches = _match_literal(terms.filter(min_length.isNull()), insurers)
    literal_counts = literal_matches.groupBy("term", *by).agg(
        F.count("*").alias("matches")
    )
    return literal_counts.unionByName(
        _count_by_length(terms.withColumn("least", min_length), insurers, by)
    )


def _count_by_length(
    terms: DataFrame, insurers: DataFrame, by: Sequence[str]
) -> DataFrame:
    text_length = F.greatest(F.length("name"), F.length("tax_id"), F.lit(-1))
    # Only lengths up to that of the longest published text can match, so the collected set is small.
    matchable_terms = terms.filter(
        F.col("least") <= insurers.agg(F.max(text_length)).scalar()
    )
    matching_lengths = F.filter(
        "lengths", lambda min_length: min_length <= F.col("longest")
    )
    counts = (
        insurers.groupBy(*by, text_length.alias("longest"))
        .count()
        .withColumn("lengths", matchable_terms.agg(F.collect_set("least")).scalar())
        .select(*by, "count", F.explode(matching_lengths).alias("least"))
        .groupBy(*by, "least")
        .agg(F.sum("count").alias("matches"))
    )
    return counts.join(terms, "least").select("term", *by, "matches")


def _match_literal(terms: DataFrame, insurers: DataFrame) -> DataFrame:
    """Return one row per matching (term, insurer) pair, with all insurer columns."""
    term_ngrams = checkpointed(_extract_term_ngrams(terms))
    sizes = term_ngrams.agg(F.collect_set(F.length("fragment"))).first()[0]
    ngram_lookup = Lookup(term_ngrams.select("fragment").distinct(), ["fragment"])
    inverted_index = checkpointed(
        ngram_lookup.narrow(_extract_insurer_ngrams(insurers, sizes))
        .filter(F.position("fragment", "text") == F.col("start"))
        .select("fragment", "registro_ans")
    )

    ngram_frequencies = inverted_index.groupBy("fragment").agg(
        F.count("*").alias("holders")
    )
    rarest_ngram = F.min(F.struct(F.zeroifnull("holders"), "fragment"))["fragment"]
    term_join_keys = (
        lookup_join(term_ngrams, ngram_frequencies, ["fragment"], "left")
        .groupBy("term")
        .agg(rarest_ngram.alias("fragment"))
        .withColumn(
            "regex",
            F.when(~is_substring_search(F.col("term")), term_to_regex(F.col("term"))),
        )
    )
    # Force a sort-merge join: Spark underestimates exploded rows and might broadcast the index.
    indexed_insurers = inverted_index.hint("merge").join(insurers, "registro_ans")
    candidates = lookup_join(indexed_insurers, term_join_keys, ["fragment"])
    is_match = term_matches(
        F.col("term"), F.col("regex"), F.col("name"), F.col("tax_id")
    )
    return candidates.filter(is_match).select("term", *insurers.columns)


def _extract_term_ngrams(terms: DataFrame) -> DataFrame:
    """Return the distinct n-grams that could serve as each term's join key."""
    segments, size = F.col("runs"), F.col("size")
    max_segment_length = F.array_max(
        F.transform(segments, lambda segment: F.length(segment))
    )
    max_ngram_size = F.greatest(
        *(F.when(max_segment_length >= n, n) for n in NGRAM_SIZES)
    )

    def extract_ngrams(segment: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(segment) - size + 1)
        return F.transform(starts, lambda start: F.substring(segment, start, size))

    eligible_segments = F.filter(segments, lambda segment: F.length(segment) >= size)
    ngrams = F.array_distinct(F.flatten(F.transform(eligible_segments, extract_ngrams)))
    return (
        terms.withColumn("runs", extract_literal_segments(F.col("term")))
        .withColumn("size", max_ngram_size)
        .select("term", F.explode(ngrams).alias("fragment"))
    )


def _extract_insurer_ngrams(insurers: DataFrame, sizes: list[int]) -> DataFrame:
    """Return all n-grams of the given sizes from each insurer's searchable text."""
    size = F.col("size")
    last_start = F.length("text") - size + 1
    return (
        ensure_parallelism(insurers, "registro_ans")
        .select("registro_ans", F.concat_ws("\n", "name", "tax_id").alias("text"))
        .withColumn("size", F.explode(F.lit(sizes).cast("array<int>")))
        .filter(last_start >= 1)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .withColumn("fragment", F.substring("text", F.col("start"), size))
    )
