"""Mask personal data and the terms that could re-identify it, using only DataFrame operations.

Masking an address is of little use if the document keeps a name that always co-occurs with it. As
in C-sanitisation (Sánchez and Batet, 2016), a term ``t`` discloses the fraction

    PMI(e; t) / IC(e) = log(P(e | t) / P(e)) / log(1 / P(e))

of the information in a protected entity ``e``. Probabilities are estimated from corpus-wide
document frequencies. A disclosure of 1 means the term only occurs in documents with the entity.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.corpus import DOC_KEY, join_sparse_results, to_keyed_docs, unnest_row
from claimbook.llm.expressions import count_leading, let
from claimbook.llm.identifiers import (
    IDENTIFIER_TYPES,
    IdentifierType,
    find_mentions,
    find_matches,
    replace_spans,
)
from claimbook.scaling.evaluation import with_pushdown_barrier
from claimbook.scaling.joins import Lookup, lookup_join
from claimbook.workspace import Scratch

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
GENERALIZED, REMOVED = "generalized", "removed"

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class SanitizationPolicy:
    """The identifier types to protect and the disclosure thresholds for terms.

    A term co-occurs with an entity if both appear in the same document, at any distance. They must
    co-occur in at least ``min_texts`` distinct texts. The default is 1, since most people are
    mentioned only once; a higher value preserves rare words that co-occur with an entity by chance.

    If ``reach`` is set, a document keeps any term that never appears within that many code points
    of an identifier. It does not affect disclosure scores.
    """

    identifiers: Sequence[IdentifierType] = IDENTIFIER_TYPES
    generalize_from: float = 0.9
    remove_from: float = 1.0
    reach: int | None = None
    min_texts: int = 1


def sanitize(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Add the sensitive ``spans`` (``kind``, ``start``, ``end``) and the ``sanitized_text``.

    Each identifier is replaced with its kind, such as ``[EMAIL]``. Terms are the words outside
    identifiers. A term that discloses too much about an identifier is sanitized in every document
    containing both: ``generalized`` to ``[NAME]``, ``[NUMBER]`` or ``[WORD]``, or ``removed``.
    Documents without identifiers are never changed.

    Span offsets are in code points. Spans are sorted by start, then by identifier order, and may
    overlap. Null or empty texts have no spans and are unchanged; long texts are not truncated.
    Duplicate rows each count in the statistics and get identical results; IDs may be null.
    Thresholds are inclusive. Empty input returns an empty DataFrame.
    """
    texts = to_keyed_docs(docs).drop("row")
    with Scratch(docs.sparkSession) as scratch:
        pii_docs = scratch.store(_get_docs_with_mentions(texts, policy))
        disclosing_terms = _find_disclosing_terms(texts, pii_docs, policy, scratch)
        if policy.reach is not None:
            disclosing_terms = disclosing_terms.join(
                _find_terms_near_mentions(pii_docs, policy.reach),
                [*DOC_KEY, "term"],
                "left_semi",
            )
        terms_by_doc = disclosing_terms.groupBy(*DOC_KEY).agg(
            F.sort_array(F.collect_list(F.struct("term", "disclosure"))).alias(
                "revealing"
            )
        )
        spans = _sensitive_spans(policy).alias("spans")
        docs_with_spans = join_sparse_results(
            docs, pii_docs.join(terms_by_doc, DOC_KEY, "left").select(*DOC_KEY, spans)
        )

    keyed_docs = to_keyed_docs(docs_with_spans).withColumn(
        "labelled", F.col("row.spans")
    )
    unlabelled_spans = F.transform(
        "labelled", lambda span: F.struct(span["kind"], span["start"], span["end"])
    )
    return unnest_row(
        keyed_docs,
        spans=F.coalesce(
            unlabelled_spans.cast(_SPANS_TYPE), F.array().cast(_SPANS_TYPE)
        ),
        sanitized_text=replace_spans(
            F.col("row.text"), F.col("labelled"), lambda span, _: span["label"]
        ),
    )


def _mask_mentions(texts: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    """Add each text's ``mentions`` and a ``masked`` copy with the mentions replaced by spaces."""
    with_mentions = with_pushdown_barrier(
        texts, mentions=find_mentions(F.col("text"), policy.identifiers)
    )
    masked_text = replace_spans(
        F.col("text"), F.col("mentions"), lambda _, length: F.repeat(F.lit(" "), length)
    )
    return with_mentions.withColumn("masked", masked_text)


def _get_docs_with_mentions(texts: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    """Return distinct ``masked`` documents that have ``mentions``, with row counts in ``rows``."""
    return (
        _mask_mentions(texts, policy)
        .filter(F.size("mentions") > 0)
        .groupBy(*DOC_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.first("mentions").alias("mentions"),
            F.first("masked").alias("masked"),
        )
    )


def _explode_terms() -> Column:
    """Explode the ``masked`` text into one row per distinct lowercase ``term``."""
    raw_terms = F.array_distinct(F.regexp_extract_all("masked", F.lit(TERM_PATTERN), 0))
    lowercase_terms = F.array_distinct(
        F.transform(raw_terms, lambda term: F.lower(term))
    )
    return F.explode(lowercase_terms).alias("term")


def _compute_entity_frequencies(pii_docs: DataFrame) -> DataFrame:
    """Return each document's entity cohorts and their document frequency, ``with_entity``.

    Entities that occur in exactly the same documents get the same score for every term, so they are
    grouped into one ``cohort``, keyed by a hash of those documents. A long list of addresses is
    therefore joined to each term only once.
    """
    doc_entities = pii_docs.select(
        *DOC_KEY, "rows", F.explode(F.array_distinct("mentions.entity")).alias("entity")
    )
    entity_counts = doc_entities.groupBy("entity").agg(
        F.sum("rows").alias("with_entity"),
        F.bit_xor(F.xxhash64(*DOC_KEY)).alias("cohort"),
    )
    return (
        lookup_join(doc_entities, entity_counts, ["entity"])
        .select(*DOC_KEY, "cohort", "with_entity")
        .distinct()
    )


def _compute_term_frequencies(
    texts: DataFrame, pii_docs: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """Compute corpus-wide document frequencies for the terms in ``pii_docs``.

    ``with_term`` counts the rows containing the term; ``exposed`` counts those that have a mention.
    """
    term_lookup = Lookup(pii_docs.select(_explode_terms()).distinct(), ["term"])
    flagged_texts = _mask_mentions(texts, policy).select(
        "masked", (F.size("mentions") > 0).alias("exposed")
    )
    return (
        term_lookup.narrow(flagged_texts.select("exposed", _explode_terms()))
        .groupBy("term")
        .agg(F.count("*").alias("with_term"), F.count_if("exposed").alias("exposed"))
        .filter(F.col("exposed") > 0)
    )


def _find_disclosing_terms(
    texts: DataFrame, pii_docs: DataFrame, policy: SanitizationPolicy, scratch: Scratch
) -> DataFrame:
    """Return each document's terms that meet a threshold, with their maximum ``disclosure``."""
    n_rows = texts.count()
    threshold = min(policy.generalize_from, policy.remove_from)

    def compute_disclosure(joint_freq: Column, entity_freq: Column) -> Column:
        conditional_information = F.log(F.try_divide("with_term", joint_freq))
        return 1 - F.try_divide(conditional_information, F.log(n_rows / entity_freq))

    # Disclosure increases with the co-occurrence count and the entity's rarity. Prune terms, and
    # then pairs, whose upper bound is below the threshold before counting co-occurrences.
    entities = scratch.store(_compute_entity_frequencies(pii_docs))
    entity_freq = F.col("with_entity")
    max_entity_freq = entities.agg(F.max(entity_freq)).first()[0] or 1
    upper_bound = compute_disclosure(
        F.least("exposed", F.lit(max_entity_freq)), F.lit(1)
    )
    candidate_terms = Lookup(
        _compute_term_frequencies(texts, pii_docs, policy).filter(
            upper_bound >= threshold
        ),
        ["term"],
    )
    doc_terms = scratch.store(
        candidate_terms.narrow(pii_docs.select(*DOC_KEY, "rows", _explode_terms()))
    )
    candidate_pairs = scratch.store(
        lookup_join(candidate_terms.join(doc_terms), entities, DOC_KEY).filter(
            compute_disclosure(F.least("exposed", entity_freq), entity_freq)
            >= threshold
        )
    )

    pair_key = ["cohort", "with_entity", "term"]
    disclosing_pairs = (
        candidate_pairs.groupBy(*pair_key, "with_term")
        .agg(
            F.sum("rows").alias("together"),
            F.count_distinct("variant").alias("n_texts"),
        )
        .filter(F.col("n_texts") >= policy.min_texts)
        .select(
            *pair_key,
            compute_disclosure(F.col("together"), entity_freq).alias("disclosure")
        )
        .filter(F.col("disclosure") >= threshold)
    )
    doc_disclosures = lookup_join(
        candidate_pairs.select(*DOC_KEY, *pair_key), disclosing_pairs, pair_key
    )
    return doc_disclosures.groupBy(*DOC_KEY, "term").agg(
        F.max("disclosure").alias("disclosure")
    )


def _find_terms_near_mentions(pii_docs: DataFrame, max_distance: int) -> DataFrame:
    """Return each ``term`` within ``max_distance`` code points of a mention in its document."""

    def get_nearby_terms(terms: Column, mention: Column) -> Column:
        start_index = count_leading(
            terms, lambda term: term["end"] < mention["start"] - max_distance
        )
        end_index = count_leading(
            terms, lambda term: term["start"] <= mention["end"] + max_distance
        )
        return F.transform(
            F.slice(terms, start_index + 1, end_index - start_index),
            lambda term: F.lower(term["value"]),
        )

    nearby_terms = let(
        find_matches(F.col("masked"), TERM_PATTERN),
        lambda terms: F.flatten(
            F.transform("mentions", lambda mention: get_nearby_terms(terms, mention))
        ),
    )
    return pii_docs.select(*DOC_KEY, F.explode(nearby_terms).alias("term"))


def _sensitive_spans(policy: SanitizationPolicy) -> Column:
    """Build the sorted spans of mentions and disclosing terms, each with a replacement ``label``."""
    disclosing_terms = F.col("revealing")

    def build_span(match: Column, rank: Column, kind: Column, label: Column) -> Column:
        fields = {
            "start": match["start"],
            "rank": rank,
            "end": match["end"],
            "kind": kind,
        }
        fields["label"] = label
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def mention_to_span(mention: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(mention["kind"]), F.lit("]"))
        return build_span(mention, mention["rank"], mention["kind"], label)

    def term_to_span(term: Column) -> Column:
        def build_span_if_matched(lowercase_term: Column, entry: Column) -> Column:
            should_remove = entry["disclosure"] >= policy.remove_from
            label = (
                F.when(should_remove, "")
                .when(term["value"].rlike(r"^\p{N}"), "[NUMBER]")
                .when(term["value"].rlike(r"^\p{Lu}"), "[NAME]")
                .otherwise("[WORD]")
            )
            kind = F.when(should_remove, REMOVED).otherwise(GENERALIZED)
            rank = F.lit(len(policy.identifiers))
            return F.when(
                entry["term"] == lowercase_term, build_span(term, rank, kind, label)
            )

        def lookup_term_span(lowercase_term: Column) -> Column:
            index = count_leading(
                disclosing_terms, lambda entry: entry["term"] < lowercase_term
            )
            return let(
                F.get(disclosing_terms, index),
                lambda entry: build_span_if_matched(lowercase_term, entry),
            )

        return let(F.lower(term["value"]), lookup_term_span)

    mention_spans = F.transform("mentions", mention_to_span)
    term_spans = F.array_compact(
        F.transform(find_matches(F.col("masked"), TERM_PATTERN), term_to_span)
    )
    return F.when(F.isnull(disclosing_terms), mention_spans).otherwise(
        F.sort_array(F.concat(mention_spans, term_spans))
    )
