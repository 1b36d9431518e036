"""Find related registrations: business groups and near-duplicate names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.functions.cnpj import cnpj_root
from claimbook.functions.money import wide_money_sum
from claimbook.functions.text import fold_accents
from claimbook.operators.registry import clean_entries, with_cnpj_check
from claimbook.scaling.components import group_by_shared_tokens
from claimbook.scaling.joins import lookup_join
from claimbook.scaling.near_matches import find_similar_pairs
from claimbook.workspace import checkpointed


def find_business_groups(registry: DataFrame, totals: DataFrame) -> DataFrame:
    """Group registrations transitively by tax ID root or name, and sum each group's expenses."""
    entries = registry.filter(F.col("registro_operadora").isNotNull())
    name = F.col("razao_social")
    match_keys = F.array(
        F.when(
            F.col("cnpj_valido"), F.concat(F.lit("root:"), cnpj_root(F.col("digits")))
        ),
        F.when(name != "", F.concat(F.lit("name:"), name)),
    )
    tokens = with_cnpj_check(clean_entries(entries)).select(
        F.col("registro_ans").alias("node"), F.explode(match_keys).alias("token")
    )
    nodes = entries.select(F.col("registro_operadora").alias("node")).distinct()
    members = checkpointed(group_by_shared_tokens(nodes, tokens.dropna()))

    expenses = totals.groupBy(F.col("reg_ans").alias("node")).agg(
        F.sum("valor_despesas").alias("expenses")
    )
    groups = (
        members.join(expenses, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_id"),
            F.count("*").alias("group_size"),
            wide_money_sum("expenses").alias("group_despesas"),
        )
    )
    return lookup_join(members, groups, ["component"]).select(
        F.col("node").alias("registro_ans"), "group_id", "group_size", "group_despesas"
    )


def find_similar_names(registry: DataFrame) -> DataFrame:
    """Find name pairs in the same state within edit distance 2, ignoring accents and case."""
    names = checkpointed(
        clean_entries(registry)
        .filter(F.col("uf").isNotNull() & (F.col("razao_social") != ""))
        .select(F.col("uf").alias("scope"), F.col("razao_social").alias("name"))
        .distinct()
        .withColumn("text", fold_accents(F.col("name")))
    )
    zero_distance_pairs = (
        names.groupBy("scope", "text")
        .count()
        .filter(F.col("count") > 1)
        .select("scope", "text", "text", F.lit(0))
    )
    pairs = find_similar_pairs(names).union(zero_distance_pairs)
    return (
        pairs.join(names.toDF("scope", "one", "text_a"), ["scope", "text_a"])
        .join(names.toDF("scope", "other", "text_b"), ["scope", "text_b"])
        .filter((F.col("distance") > 0) | (F.col("one") < F.col("other")))
        .select(
            F.col("scope").alias("uf"),
            F.least("one", "other").alias("name_a"),
            F.greatest("one", "other").alias("name_b"),
            "distance",
        )
    )
