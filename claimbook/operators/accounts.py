"""Account hierarchy within a filing, where a parent's code is a prefix of its children's codes.

Each line is exploded into rows for its own code and that code's prefixes. Grouping by code then
relates an account to its descendants without a self-join. Small filings are shuffled once, before
the explode; large filings are distributed across tasks.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions.money import (
    WIDE_MONEY_TYPE,
    safe_divide,
    money_sum,
    wide_money_sum,
)
from claimbook.operators.claims import (
    BRAZILIAN_RULES,
    INSURER_QUARTER_KEY,
    kept_lines,
    get_lines_with_insurer_and_period,
    quarterly_totals,
)
from claimbook.operators.deliveries import FILING_KEY
from claimbook.scaling.evaluation import with_pushdown_barrier
from claimbook.scaling.groups import Groups, Transform

# The accounts under which insurers book premium revenue and claim costs.
PREMIUM_ACCOUNT, CLAIM_ACCOUNT = "31", "41"


def totals_without_subtotals(ledger: DataFrame) -> DataFrame:
    """Compute quarterly totals with and without accounts that have children in the same filing."""
    lengths = _code_lengths(ledger)
    is_parent = F.col("is_parent")
    accounts = _aggregate_filing_accounts(
        ledger, kept_lines(ledger), lengths, "valor_despesas"
    )
    return quarterly_totals(
        accounts,
        money_sum(F.when(~is_parent, F.col("valor_despesas"))).alias("valor_leaves"),
        F.sum(F.when(is_parent, F.col("lines")).otherwise(0)).alias("subtotal_lines"),
    )


def find_unbalanced_subtotals(ledger: DataFrame) -> DataFrame:
    """Return reported subtotals that differ from the sum of their leaf accounts.

    Balances keep their sign and are parsed with Brazilian rules. Unparseable ones count as zero,
    and multiple lines for one account are summed. ``unreadable_lines`` and ``repeated_lines`` count
    such lines in the subtotal and its leaves. If both are 0, the filer's arithmetic is wrong.
    """
    lines = _parse_signed_balances(ledger)
    lengths = _code_lengths(ledger)
    reconcile = partial(_subtotal_differences, lengths=lengths)
    return _aggregate_filing_accounts(
        ledger, lines, lengths, "balance", "unreadable", then=reconcile
    )


def compute_loss_ratios(ledger: DataFrame) -> DataFrame:
    """Compute the ratio of year-to-date claim costs to premiums per insurer and quarter.

    Uses the latest filing reporting either. Only leaf accounts count; reversals keep their sign.
    """
    code = F.col("cd_conta")
    balance = F.col("balance")
    premiums_and_claims = ledger.filter(
        code.startswith(PREMIUM_ACCOUNT) | code.startswith(CLAIM_ACCOUNT)
    )

    def sum_leaf_balances(prefix: str) -> Column:
        return wide_money_sum(
            F.when(code.startswith(prefix) & ~F.col("is_parent"), balance)
        )

    lengths = _code_lengths(premiums_and_claims)
    return (
        _aggregate_filing_accounts(
            premiums_and_claims,
            _parse_signed_balances(premiums_and_claims),
            lengths,
            "balance",
        )
        .groupBy(*FILING_KEY)
        .agg(
            F.max("landed_at").alias("landed_at"),
            sum_leaf_balances(PREMIUM_ACCOUNT).alias("premiums"),
            sum_leaf_balances(CLAIM_ACCOUNT).alias("claims"),
        )
        .groupBy(*INSURER_QUARTER_KEY)
        .agg(
            F.max(F.struct("landed_at", "source_file", "premiums", "claims")).alias(
                "last"
            )
        )
        .select(
            *INSURER_QUARTER_KEY, "last.source_file", "last.premiums", "last.claims"
        )
        .withColumn("claims_ratio", safe_divide(F.col("claims"), F.col("premiums")))
    )


def _subtotal_differences(accounts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    balance = F.col("balance")
    is_subtotal = F.col("own") & F.col("is_parent")
    is_detail = ~F.col("own") & ~F.col("is_parent")
    return (
        _explode_account_prefixes(accounts, lengths)
        .filter(is_subtotal | is_detail)
        .groupBy(*FILING_KEY, "cd_conta")
        .agg(
            F.sum(F.when(is_subtotal, balance)).cast(WIDE_MONEY_TYPE).alias("subtotal"),
            wide_money_sum(F.when(is_detail, balance)).alias("details"),
            F.count_if(is_detail).alias("detail_accounts"),
            F.sum("unreadable").alias("unreadable_lines"),
            F.sum(F.col("lines") - 1).alias("repeated_lines"),
        )
        .withColumn(
            "difference", (F.col("subtotal") - F.col("details")).cast(WIDE_MONEY_TYPE)
        )
        .filter(F.col("difference") != 0)
    )


def _group_by_insurer_file(ledger: DataFrame) -> Groups:
    """Group by insurer and file, so filings stay whole and counting rows needs no date parsing."""
    return Groups(ledger.fillna({"cd_conta": ""}), ["reg_ans", "source_file"])


def _parse_signed_balances(ledger: DataFrame) -> DataFrame:
    lines = with_pushdown_barrier(
        get_lines_with_insurer_and_period(ledger, BRAZILIAN_RULES),
        filed=BRAZILIAN_RULES.balance(),
    )
    return lines.withColumns(
        {"balance": F.zeroifnull("filed"), "unreadable": F.isnull("filed").cast("int")}
    )


def _code_lengths(ledger: DataFrame) -> list[int]:
    """Collect the few distinct account code lengths; prefixes of other lengths cannot be codes."""
    return ledger.agg(F.collect_set(F.zeroifnull(F.length("cd_conta")))).first()[0]


def _explode_account_prefixes(df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Explode each row into its ``own`` code and its prefixes. Null codes become empty strings."""
    code = F.coalesce("cd_conta", F.lit(""))
    depth = F.col("depth")
    return (
        df.withColumn("depth", F.explode(F.lit(lengths).cast("array<int>")))
        .withColumn("own", depth == F.length(code))
        .filter(F.col("own") | depth.between(1, F.length(code)))
        .withColumn("cd_conta", F.left(code, depth))
    )


def _aggregate_filing_accounts(
    ledger: DataFrame,
    lines: DataFrame,
    lengths: Sequence[int],
    *amount_columns: str,
    then: Transform = lambda accounts: accounts,
) -> DataFrame:
    """Sum each account's own lines per filing and add an ``is_parent`` flag.

    ``then`` is applied to the result while each small filing's rows are still co-located.
    """
    file_groups = _group_by_insurer_file(ledger)
    is_own_code = F.col("own")

    def explode_prefixes(df: DataFrame) -> DataFrame:
        return _explode_account_prefixes(df, lengths).select(
            *FILING_KEY,
            "cd_conta",
            *(F.when(is_own_code, F.col(name)).alias(name) for name in amount_columns),
            is_own_code.cast("int").alias("lines"),
            (~is_own_code).alias("is_parent"),
            "landed_at",
        )

    def sum_by_account(df: DataFrame) -> DataFrame:
        return df.groupBy(*FILING_KEY, "cd_conta").agg(
            *(F.sum(name).alias(name) for name in (*amount_columns, "lines")),
            F.bool_or("is_parent").alias("is_parent"),
            F.max("landed_at").alias("landed_at"),
        )

    def aggregate_reported(df: DataFrame) -> DataFrame:
        return then(sum_by_account(df).filter(F.col("lines") > 0))

    return file_groups.apply(
        lines,
        lambda df: aggregate_reported(explode_prefixes(df)),
        lambda df: aggregate_reported(
            file_groups.spread(
                explode_prefixes(df), "cd_conta", sum_by_account, F.col("is_parent")
            )
        ),
    )
