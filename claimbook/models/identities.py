"""Entity resolution: map registration numbers, in any format, to companies.

Deterministic matching runs first and is transitive: keys match if they have the same number once
padding and suffixes are removed, or have ever had valid tax IDs with the same root. A name change
therefore never splits a company.

Fuzzy matching then links each company that never had a valid tax ID to at most one that has, using
the readable part of its malformed tax ID and names within edit distance 2 in the same state. It
never merges two companies with different valid tax IDs, even if they share a name, and a match is
discarded when several candidates tie.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.cnpj import CNPJ_LENGTH, cnpj_root, digits_only
from claimbook.functions.text import (
    normalize_registration_number,
    fold_accents,
    trim_white_space,
)
from claimbook.operators.registry import clean_entries, with_cnpj_check
from claimbook.scaling.components import group_by_shared_tokens
from claimbook.scaling.joins import lookup_join
from claimbook.scaling.near_matches import MAX_EDITS, find_similar_pairs
from claimbook.workspace import checkpointed

# A tax ID with fewer digits than this, or made of one repeated digit, is unusable for matching.
_READABLE_DIGITS = 11
_SOURCE_FLAGS = ("in_ledger", "in_registry", "in_snapshots")


def resolve_identities(
    ledger: DataFrame, registry: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return one row per distinct ``insurer_key`` in the three tables, with its resolved company.

    ``company_id`` is the company's canonical key, preferably a current one with a valid tax ID.
    ``matched_by`` names the rule that linked the key to it.
    """
    entries = checkpointed(_get_distinct_entries(registry, snapshots))
    keys = checkpointed(_get_distinct_keys(ledger, registry, snapshots))
    tokens = keys.select(
        "node", F.concat(F.lit("number:"), _extract_key_number("node")).alias("token")
    ).union(
        entries.filter("cnpj_valido")
        .select("node", F.concat(F.lit("root:"), "root"))
        .distinct()
    )
    components = checkpointed(group_by_shared_tokens(keys, tokens.dropna()))

    component_entries = checkpointed(
        entries.join(components.select("node", "component"), "node")
    )
    members = lookup_join(
        components, _find_fuzzy_matches(component_entries), ["component"], "left"
    ).withColumn("component", F.coalesce("partner", "component"))
    latest_entries = entries.groupBy("node").agg(F.max(_entry_rank()).alias("entry"))
    members = checkpointed(members.join(latest_entries, "node", "left"))

    matched_by = (
        F.when(F.col("node") == F.col("company_id"), "self")
        .when(
            _extract_key_number("node") == _extract_key_number("company_id"),
            "key_format",
        )
        .otherwise(F.coalesce("evidence", F.lit("tax_id")))
    )
    return lookup_join(
        members, _select_canonical_records(members), ["component"]
    ).select(
        F.col("node").alias("insurer_key"),
        "company_id",
        "cnpj",
        "razao_social",
        matched_by.alias("matched_by"),
        "company_keys",
        *_SOURCE_FLAGS,
    )


def _get_distinct_keys(
    ledger: DataFrame, registry: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return each distinct key as a ``node``, with flags for the tables it appears in."""
    key_sources = (
        ledger.select("reg_ans", F.lit("in_ledger"))
        .union(registry.select("registro_operadora", F.lit("in_registry")))
        .union(snapshots.select("registro_operadora", F.lit("in_snapshots")))
        .toDF("node", "source")
    )
    source_flags = (
        F.bool_or(F.col("source") == source).alias(source) for source in _SOURCE_FLAGS
    )
    return (
        key_sources.filter(F.col("node").isNotNull()).groupBy("node").agg(*source_flags)
    )


def _get_distinct_entries(registry: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Deduplicate registry entries, adding ``last_seen`` and restoring tax IDs' leading zeros."""
    current_snapshot = registry.withColumn(
        "snapshot_date", F.lit("9999-12-31").cast("date")
    )
    distinct_entries = (
        snapshots.unionByName(current_snapshot.select(*snapshots.columns))
        .dropna(subset="registro_operadora")
        .groupBy("registro_operadora", "cnpj", "razao_social", "uf")
        .agg(F.max("snapshot_date").alias("last_seen"))
    )
    raw_digits = digits_only(F.col("cnpj"))
    is_placeholder = raw_digits.rlike(r"\A(\d)\1*+\z")
    usable_digits = F.when(
        F.length(raw_digits).between(_READABLE_DIGITS, CNPJ_LENGTH) & ~is_placeholder,
        raw_digits,
    )
    entries = clean_entries(distinct_entries).withColumns(
        {"filed_digits": usable_digits, "cnpj": F.lpad(usable_digits, CNPJ_LENGTH, "0")}
    )
    checked_entries = with_cnpj_check(entries).select(
        F.col("registro_ans").alias("node"),
        F.coalesce(F.when(F.col("cnpj_valido"), F.col("digits")), "filed_digits").alias(
            "cnpj"
        ),
        "cnpj_valido",
        F.nullif("razao_social", F.lit("")).alias("razao_social"),
        F.upper("uf").alias("scope"),
        "last_seen",
    )
    return checked_entries.withColumns(
        {"root": cnpj_root(F.col("cnpj")), "text": fold_accents(F.col("razao_social"))}
    )


def _find_fuzzy_matches(entries: DataFrame) -> DataFrame:
    """Match each ``component`` without a valid tax ID to its unique best ``partner`` with one."""
    tax_id_flags = entries.groupBy("component").agg(
        F.bool_or("cnpj_valido").alias("anchored")
    )
    entries = lookup_join(entries, tax_id_flags, ["component"])
    unmatched_entries = entries.filter("not anchored")
    valid_entries = entries.filter("cnpj_valido")

    root_matches = lookup_join(
        unmatched_entries, _find_unambiguous_values(valid_entries, "root"), ["root"]
    )
    named_entries = entries.dropna(subset=["scope", "text"])
    similar_pairs = find_similar_pairs(named_entries, sought=~F.col("anchored")).select(
        "scope",
        F.inline(
            F.array(
                _similarity_struct("text_a", "text_b"),
                _similarity_struct("text_b", "text_a"),
            )
        ),
    )
    name_variants = similar_pairs.union(
        named_entries.select("scope", "text", "text").distinct()
    )
    name_lookup = _find_unambiguous_values(
        valid_entries, "scope", "text"
    ).withColumnRenamed("text", "alike")
    # A malformed but readable tax ID must also be within MAX_EDITS of the candidate's.
    is_similar_cnpj = F.levenshtein("cnpj", "partner_cnpj", MAX_EDITS) >= 0
    name_matches = lookup_join(
        unmatched_entries,
        name_variants.join(name_lookup, ["scope", "alike"]),
        ["scope", "text"],
    )
    name_matches = name_matches.filter(F.col("cnpj").isNull() | is_similar_cnpj)

    matches = root_matches.select(
        "component", "partner", F.lit("damaged_tax_id").alias("clue")
    ).union(name_matches.select("component", "partner", F.lit("name")))
    candidates = matches.groupBy("component", "partner").agg(
        F.count_distinct("clue").alias("clues"), F.min("clue").alias("evidence")
    )
    # Drop ties: among the top-scoring candidates, the max and min are equal only if there is one.
    best_match = F.max(F.struct("clues", "partner", "evidence"))
    competing_match = F.min(F.struct(-F.col("clues"), "partner"))
    return (
        candidates.groupBy("component")
        .agg(best_match.alias("best"), competing_match["partner"].alias("rival"))
        .filter(F.col("best.partner") == F.col("rival"))
        .select("component", "best.partner", "best.evidence")
    )


def _find_unambiguous_values(
    valid_entries: DataFrame, *match_columns: str
) -> DataFrame:
    """Return ``match_columns`` values unique to one company, with that company as ``partner``."""
    return (
        valid_entries.groupBy(*match_columns)
        .agg(
            F.min("component").alias("partner"),
            F.max("component").alias("last"),
            F.min("cnpj").alias("partner_cnpj"),
        )
        .filter(F.col("partner") == F.col("last"))
        .drop("last")
    )


def _select_canonical_records(members: DataFrame) -> DataFrame:
    """Select each component's canonical key, with that key's latest tax ID and name."""
    sort_key = F.struct(
        ~F.col("entry.cnpj_valido").eqNullSafe(True),
        ~F.col("in_registry"),
        ~F.col("in_snapshots"),
        ~F.col("node").rlike(r"\A\d+\z"),
        "node",
        "entry.cnpj",
        "entry.razao_social",
    )
    return (
        members.groupBy("component")
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("company_keys"))
        .select(
            "component",
            F.col("best.node").alias("company_id"),
            "best.cnpj",
            "best.razao_social",
            "company_keys",
        )
    )


def _entry_rank() -> Column:
    has_name = F.col("razao_social").isNotNull().alias("named")
    return F.struct("cnpj_valido", has_name, "last_seen", "cnpj", "razao_social")


def _extract_key_number(key_column: str) -> Column:
    """Extract the number from a key such as `` 001234`` or ``1234-PROVISORIO``; null if absent."""
    digits = F.regexp_extract(
        trim_white_space(F.col(key_column)), r"\A(\d++)(?:[\s-]\D*)?\z", 1
    )
    return F.nullif(normalize_registration_number(digits), F.lit(""))


def _similarity_struct(text_column: str, similar_column: str) -> Column:
    return F.struct(
        F.col(text_column).alias("text"), F.col(similar_column).alias("alike")
    )
