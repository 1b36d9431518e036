"""Insurer registry cleaning: encoding repair, tax ID validation and name deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.functions.cnpj import cnpj_validation_status, digits_only
from claimbook.functions.periods import parse_iso_date
from claimbook.functions.text import repair_encoding, trim_white_space
from claimbook.scaling.evaluation import with_pushdown_barrier
from claimbook.scaling.joins import lookup_join

INSURER_COLUMNS = ("registro_ans", "cnpj", "razao_social", "uf")


def repair_entries(registry: DataFrame) -> DataFrame:
    """Rename the raw registry key to ``registro_ans`` and repair name encoding without trimming."""
    renamed = registry.withColumnRenamed("registro_operadora", "registro_ans")
    return renamed.withColumn("razao_social", repair_encoding(F.col("razao_social")))


def clean_entries(registry: DataFrame) -> DataFrame:
    """Rename the raw registry key to ``registro_ans``, then repair and trim names."""
    trimmed = trim_white_space(F.col("razao_social"))
    return with_pushdown_barrier(repair_entries(registry), razao_social=trimmed)


def compare_name_repairs(registry: DataFrame) -> DataFrame:
    """Return the raw, repaired and published form of each name."""
    name = F.col("razao_social")
    repaired = F.col("repaired")
    return registry.select(
        "registro_operadora", name, repair_encoding(name).alias("repaired")
    ).withColumns(
        {
            "cleaned": trim_white_space(repaired),
            "was_repaired": ~repaired.eqNullSafe(name),
        }
    )


def with_cnpj_check(entries: DataFrame) -> DataFrame:
    """Validate ``cnpj``, adding ``digits``, ``verdict`` (validation status) and ``cnpj_valido``."""
    with_digits = entries.withColumn("digits", digits_only(F.col("cnpj")))
    validated = with_pushdown_barrier(
        with_digits, verdict=cnpj_validation_status("digits")
    )
    return validated.withColumn("cnpj_valido", F.col("verdict") == "ok")


def get_latest_names(registry: DataFrame) -> DataFrame:
    """Return the most recently registered name for each valid tax ID.

    Unparseable dates sort as oldest. Ties are broken by highest registration number, then name.
    """
    valid_entries = with_cnpj_check(clean_entries(registry)).filter(
        F.col("cnpj_valido") & (F.col("razao_social") != "")
    )
    recency_key = F.struct(
        parse_iso_date(F.col("data_registro")).alias("day"),
        "registro_ans",
        "razao_social",
    )
    return (
        valid_entries.groupBy("digits", "razao_social")
        .agg(F.max(recency_key).alias("latest"), F.count("*").alias("registry_rows"))
        .groupBy(F.col("digits").alias("cnpj"))
        .agg(
            F.max("latest").alias("latest"),
            F.sum("registry_rows").alias("registry_rows"),
            F.count("*").alias("distinct_names"),
        )
        .select(
            "cnpj",
            "latest.razao_social",
            "latest.registro_ans",
            "registry_rows",
            "distinct_names",
        )
    )


def apply_latest_names(registry: DataFrame) -> DataFrame:
    """Replace each registry row's name with its company's latest name, dropping unmatched rows."""
    entries = registry.select(
        F.col("registro_operadora").alias("registro_ans"),
        digits_only(F.col("cnpj")).alias("cnpj"),
        "uf",
    )
    return lookup_join(
        entries, get_latest_names(registry).select("cnpj", "razao_social"), ["cnpj"]
    )
