"""Load outcomes and record counts for raw ledger files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.functions.money import wide_money_sum
from claimbook.functions.periods import PERIOD_COLUMNS
from claimbook.operators.claims import (
    DEFAULT_RULES,
    has_insurer_and_period,
    with_period,
)
from claimbook.sources.csv_files import is_ledger_path


def mark_kept(records: DataFrame) -> DataFrame:
    """Flag claim records with an insurer and period as ``kept``; null the other records' values."""
    is_kept = has_insurer_and_period()
    return with_period(
        records, F.when(DEFAULT_RULES.is_claim(), DEFAULT_RULES.day())
    ).select(
        "file_path",
        "problem",
        "record",
        is_kept.alias("kept"),
        F.when(is_kept, F.col("reg_ans")).alias("reg_ans"),
        F.when(is_kept, F.col("descricao")).alias("descricao"),
        *PERIOD_COLUMNS,
        F.when(is_kept, DEFAULT_RULES.expense()).alias("valor_despesas"),
    )


def summarize_file_loads(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return each file's outcome (ignored, rejected or loaded), record counts and expense total."""
    has_error = F.col("problem").isNotNull()
    is_file_level = F.col("record").isNull()
    # Add a placeholder row per file so that files without records appear in the output.
    rows = records.unionByName(files.select("file_path"), allowMissingColumns=True)
    outcome = (
        F.when(~is_ledger_path(F.col("file_path")), "ignored")
        .when(F.bool_or(has_error & is_file_level), "rejected")
        .otherwise("loaded")
    )
    return rows.groupBy("file_path").agg(
        outcome.alias("outcome"),
        F.count_if(F.col("kept").isNotNull() & ~has_error).alias("records"),
        F.count_if(has_error & ~is_file_level).alias("rejected_records"),
        F.count_if("kept").alias("kept_lines"),
        wide_money_sum("valor_despesas").alias("valor_despesas"),
    )
