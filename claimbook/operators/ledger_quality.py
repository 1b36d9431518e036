"""Data quality checks for lines that consolidation drops, misclassifies or double-counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.functions.money import (
    MONEY_TYPE,
    floor_at_zero,
    money_sum,
    wide_money_sum,
)
from claimbook.functions.periods import PERIOD_COLUMNS, period_from_date
from claimbook.operators.claims import (
    BRAZILIAN_RULES,
    CLAIM_KEYWORDS,
    DEFAULT_RULES,
    INSURER_QUARTER_KEY,
    LINE_DEDUP_KEY,
    has_insurer_and_period,
    kept_lines,
    quarterly_totals,
)
from claimbook.scaling.groups import Groups
from claimbook.scaling.numbering import top_rows_per_group
from claimbook.workspace import checkpointed

AUDIT_SAMPLE_SIZE = 20


def profile_files(ledger: DataFrame) -> DataFrame:
    """Count lines with a missing key or an invalid date or amount, per source file."""
    balance = F.col("balance")
    conditions = {
        "claim_lines": DEFAULT_RULES.is_claim(),
        "null_insurers": F.col("reg_ans").isNull(),
        "null_descriptions": F.col("descricao").isNull(),
        "bad_dates": DEFAULT_RULES.day().isNull(),
        "unreadable_amounts": balance.isNull(),
        "negative_amounts": balance < 0,
    }
    return (
        ledger.withColumn("balance", DEFAULT_RULES.balance())
        .groupBy("source_file")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("reg_ans").alias("insurers"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )


def keyword_coverage(ledger: DataFrame) -> DataFrame:
    """Return the matching claim keyword and total amount for each normalised description."""
    # Descriptions repeat, so pre-aggregate to avoid normalising every line.
    raw_totals = ledger.groupBy("descricao", "reg_ans").agg(
        F.count("*").alias("line_count"), F.sum(DEFAULT_RULES.expense()).alias("amount")
    )
    label = F.lower(
        F.trim(F.regexp_replace(F.coalesce("descricao", F.lit("")), " {2,}", " "))
    )
    first, second = (word.lower() for word in CLAIM_KEYWORDS)
    has_first = F.col("label").contains(first)
    has_second = F.col("label").contains(second)
    keyword = (
        F.when(has_first & has_second, "both")
        .when(has_first, first)
        .when(has_second, second)
        .otherwise("none")
    )
    return (
        raw_totals.withColumn("label", label)
        .groupBy("label")
        .agg(
            keyword.alias("keyword"),
            F.sum("line_count").alias("line_count"),
            F.count_distinct("reg_ans").alias("insurers"),
            wide_money_sum("amount").alias("amount"),
        )
    )


def measure_duplicate_inflation(ledger: DataFrame) -> DataFrame:
    """Return quarterly totals that contain duplicate lines, with the amount the duplicates add.

    Both the deduplication and aggregation keys include the insurer, so they share one shuffle.
    """
    # For best compression, put columns that repeat across adjacent rows first and free text last.
    lines = ledger.select(
        "data_ref", "source_file", "reg_ans", "cd_conta", "vl_saldo_final", "descricao"
    )
    return Groups(lines, ["reg_ans"]).apply(lines, _aggregate_with_duplicate_stats)


def _aggregate_with_duplicate_stats(ledger: DataFrame) -> DataFrame:
    copies, amount = F.col("copies"), F.col("amount")
    lines = (
        kept_lines(ledger)
        .groupBy(*LINE_DEDUP_KEY)
        .agg(
            F.count("*").alias("copies"),
            (F.min("source_file") != F.max("source_file")).alias("across_files"),
        )
        .withColumn("amount", DEFAULT_RULES.expense())
        .withColumn("valor_despesas", amount * copies)
    )
    return quarterly_totals(
        lines,
        F.sum(copies - 1).alias("extra_lines"),
        money_sum(amount * (copies - 1)).alias("extra_amount"),
        F.bool_or("across_files").alias("across_files"),
    ).filter(F.col("extra_lines") > 0)


def compare_totals_by_format(ledger: DataFrame) -> DataFrame:
    """Compare quarterly totals under default and Brazilian date and number formats in one scan."""
    parsed_variants = [
        F.struct(
            F.lit(rules is BRAZILIAN_RULES).alias("local"),
            rules.day().alias("day"),
            rules.expense().alias("amount"),
        )
        for rules in (DEFAULT_RULES, BRAZILIAN_RULES)
    ]
    is_brazilian = F.col("local")
    amount = F.col("amount")
    difference = floor_at_zero(F.col("valor_local")) - floor_at_zero(
        F.col("valor_default")
    )
    return (
        ledger.filter(DEFAULT_RULES.is_claim())
        .select("reg_ans", F.inline(F.array(*parsed_variants)))
        .withColumns(period_from_date(F.col("day")))
        .filter(has_insurer_and_period())
        .groupBy(*INSURER_QUARTER_KEY)
        .agg(
            money_sum(F.when(~is_brazilian, amount)).alias("valor_default"),
            money_sum(F.when(is_brazilian, amount)).alias("valor_local"),
        )
        .withColumn("difference", difference.cast(MONEY_TYPE))
    )


def sample_audit_lines(
    ledger: DataFrame, sample_size: int = AUDIT_SAMPLE_SIZE
) -> DataFrame:
    """Sample ``sample_size`` totals per period by key hash and return their source lines."""
    key_hash = F.sha2(F.concat_ws("|", *INSURER_QUARTER_KEY), 256)
    keys = (
        kept_lines(ledger)
        .select(*INSURER_QUARTER_KEY)
        .distinct()
        .withColumn("ticket", key_hash)
    )
    # Bounded to ``sample_size`` rows per calendar quarter.
    sampled_keys = checkpointed(
        top_rows_per_group(keys, PERIOD_COLUMNS, ["ticket"], sample_size, "draw_no")
    )
    # Push down an IN filter so the second scan skips other insurers, and often whole row groups.
    insurer_lines = ledger.filter(
        F.col("reg_ans").isin(sampled_keys.agg(F.collect_set("reg_ans")).first()[0])
    )
    return kept_lines(insurer_lines).join(
        F.broadcast(sampled_keys.drop("ticket")), list(INSURER_QUARTER_KEY)
    )


def aggregate_audit_totals(sampled_lines: DataFrame) -> DataFrame:
    """Aggregate sampled lines into quarterly totals with line and file counts."""
    return quarterly_totals(
        sampled_lines,
        F.min("draw_no").alias("draw_no"),
        F.count("*").alias("line_count"),
        F.count_distinct("source_file").alias("files"),
    )
