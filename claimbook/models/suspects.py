"""Anomaly detection: score filings by their deviation from the insurer's baseline.

An account's log balance is modelled as the insurer's baseline for that account plus a seasonal
offset shared by all accounts of its class. Both are medians, so they are robust to the outliers
being detected. Deviations from the model are aggregated into a few signals per filing, and the
score measures how far those signals exceed their typical magnitude.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.functions.money import floor_at_zero, money_sum
from claimbook.functions.periods import PERIOD_COLUMNS
from claimbook.operators.claims import DEFAULT_RULES, get_lines_with_insurer_and_period
from claimbook.operators.deliveries import FILING_KEY
from claimbook.scaling.groups import Groups
from claimbook.scaling.joins import lookup_join
from claimbook.scaling.numbering import number_rows
from claimbook.workspace import checkpointed

# Minimum number of filings needed to identify an outlier.
MIN_HISTORY = 3

# Noise floor per signal: smaller magnitudes are always treated as noise.
ANOMALY_SIGNALS = {
    "level_shift": 0.1,
    "account_spike": 0.1,
    "missing_accounts": 0.1,
    "unreadable_amounts": 0.1,
    "repeated_accounts": 0.05,
}

# Log values are quantized to integer hundredths. This makes sums exact in any order and limits
# median and set aggregations to a few thousand distinct values.
_QUANTIZATION_SCALE = 100
_ACCOUNT_KEY = ("reg_ans", "cd_conta")
_QUARTERS = (1, 2, 3, 4)


def score_filing_anomalies(ledger: DataFrame) -> DataFrame:
    """Rank all filings by descending anomaly ``score``, with the main ``reason`` and every signal.

    ``level_shift`` is the log ratio of the whole filing to its baseline, and ``account_spike`` is
    the largest log deviation of any account beyond that shift. The other signals are fractions of
    the insurer's typical account count or of the filing's line count.
    """
    insurer_groups = Groups(ledger, ["reg_ans"])
    lines = _parse_ledger_lines(ledger)
    seasonal_offsets = checkpointed(
        _class_seasonal_offsets(insurer_groups.apply(lines, _account_seasonal_offsets))
    )
    filings = insurer_groups.apply(
        lines,
        lambda df: _aggregate_filing_metrics(_compute_residuals(df, seasonal_offsets)),
    )
    signals = checkpointed(_add_anomaly_signals(checkpointed(filings)))

    signal_medians = signals.agg(
        *(F.median(F.round(F.abs(signal), 2)) for signal in ANOMALY_SIGNALS)
    ).first()
    scaled_signals = {
        signal: F.abs(signal) / max(noise_floor, 2 * (median or 0))
        for (signal, noise_floor), median in zip(
            ANOMALY_SIGNALS.items(), signal_medians
        )
    }
    top_signal = F.greatest(
        *(
            F.struct(value.alias("size"), F.lit(signal).alias("sign"))
            for signal, value in scaled_signals.items()
        )
    )
    scored = signals.withColumns(
        {
            "score": F.round(
                F.sqrt(sum(value * value for value in scaled_signals.values())), 4
            ),
            "reason": F.when(top_signal["size"] > 2, top_signal["sign"]).otherwise(
                "none"
            ),
        }
    )
    ranked = number_rows(scored, [F.desc("score"), *FILING_KEY], "place")
    return ranked.select(
        "place", *FILING_KEY, "valor_despesas", "score", "reason", *ANOMALY_SIGNALS
    )


def _parse_ledger_lines(ledger: DataFrame) -> DataFrame:
    return get_lines_with_insurer_and_period(ledger).select(
        *FILING_KEY,
        "cd_conta",
        DEFAULT_RULES.is_claim().alias("is_claim"),
        DEFAULT_RULES.balance().alias("balance"),
    )


def _account_class() -> Column:
    return F.regexp_extract("cd_conta", r"\A\d", 0).alias("account_class")


def _account_balances(lines: DataFrame) -> DataFrame:
    """Aggregate by filing and account; ``level`` is the log of the largest absolute balance.

    ``in_history`` deduplicates across filings by flagging one row per account, period and level.
    """
    balance = F.col("balance")
    dedup_key = F.struct(*PERIOD_COLUMNS, "level")
    previous_key = F.lag(dedup_key).over(
        Window.partitionBy(*_ACCOUNT_KEY).orderBy(*PERIOD_COLUMNS, "level")
    )
    has_account_and_level = F.col("cd_conta").isNotNull() & F.col("level").isNotNull()
    return (
        lines.groupBy(*FILING_KEY, "cd_conta")
        .agg(
            F.rint(F.ln(F.max(F.abs(balance))) * _QUANTIZATION_SCALE)
            .cast("int")
            .alias("level"),
            F.count("*").alias("lines"),
            F.count_if(balance.isNull()).alias("unreadable"),
            money_sum(floor_at_zero(F.when(F.col("is_claim"), balance))).alias(
                "valor_despesas"
            ),
        )
        .withColumn(
            "in_history", has_account_and_level & ~dedup_key.eqNullSafe(previous_key)
        )
    )


def _account_seasonal_offsets(lines: DataFrame) -> DataFrame:
    """Compute each quarter's offset from the four-quarter mean for accounts with enough history."""
    levels = [
        F.avg(F.when(F.col("trimestre") == quarter, F.col("level")))
        for quarter in _QUARTERS
    ]
    offsets = [F.rint(level - sum(levels) / len(levels)) for level in levels]
    return (
        _account_balances(lines)
        .filter("in_history")
        .groupBy(*_ACCOUNT_KEY)
        .agg(F.array(*offsets).alias("steps"), F.count("*").alias("history"))
        .filter(F.col("history") >= MIN_HISTORY)
        .select(_account_class(), "steps")
    )


def _class_seasonal_offsets(account_offsets: DataFrame) -> DataFrame:
    """Compute median seasonal offsets per class, using accounts that have all four quarters."""
    medians = [
        F.zeroifnull(F.median(F.element_at("steps", quarter))) for quarter in _QUARTERS
    ]
    return account_offsets.groupBy("account_class").agg(
        F.array(*medians).alias("steps")
    )


def _compute_residuals(lines: DataFrame, seasonal_offsets: DataFrame) -> DataFrame:
    """Return each filing's accounts, with a ``residual`` for those that have enough history."""
    # Each window partition has at most one row per filing, regardless of the account's line count.
    account_window = Window.partitionBy(*_ACCOUNT_KEY)
    history = F.when(F.col("in_history"), F.col("adjusted"))
    baseline = F.when(
        F.count(history).over(account_window) >= MIN_HISTORY,
        F.median(history).over(account_window),
    )
    offset = F.zeroifnull(F.element_at("steps", F.col("trimestre")))
    # The offsets are small enough to broadcast: one row per leading digit.
    return (
        _account_balances(lines)
        .select("*", _account_class())
        .join(F.broadcast(seasonal_offsets), "account_class", "left")
        .withColumn("adjusted", F.col("level") - offset)
        .withColumn("residual", F.col("adjusted") - baseline)
    )


def _aggregate_filing_metrics(residuals: DataFrame) -> DataFrame:
    min_residual = F.min("residual")
    max_residual = F.max("residual")
    residual_count = F.count("residual")
    # Use a trimmed mean so that one outlier account is not mistaken for a filing-wide shift.
    shift = F.when(
        residual_count > 2,
        (F.sum("residual") - min_residual - max_residual) / (residual_count - 2),
    ).otherwise(F.avg("residual"))
    spike = F.greatest(max_residual - shift, shift - min_residual)
    duplicate_count = F.sum(F.when(F.col("cd_conta").isNotNull(), F.col("lines") - 1))
    return residuals.groupBy(*FILING_KEY).agg(
        money_sum("valor_despesas").alias("valor_despesas"),
        F.count("cd_conta").alias("accounts"),
        (shift / _QUANTIZATION_SCALE).alias("level_shift"),
        (F.zeroifnull(spike) / _QUANTIZATION_SCALE).alias("account_spike"),
        (F.sum("unreadable") / F.sum("lines")).alias("unreadable_amounts"),
        (F.zeroifnull(duplicate_count) / F.sum("lines")).alias("repeated_accounts"),
    )


def _add_anomaly_signals(filings: DataFrame) -> DataFrame:
    median_account_counts = filings.groupBy("reg_ans").agg(
        F.when(F.count("*") >= MIN_HISTORY, F.median("accounts")).alias(
            "usual_accounts"
        )
    )
    missing_ratio = 1 - F.try_divide(F.col("accounts"), F.col("usual_accounts"))
    # Market-wide drift, such as inflation, is not anomalous. It aggregates to one row per quarter.
    drift = F.when(
        F.count("level_shift") >= MIN_HISTORY, F.median(F.round("level_shift", 2))
    )
    market_drift = filings.groupBy(*PERIOD_COLUMNS).agg(
        F.zeroifnull(drift).alias("drift")
    )
    return (
        lookup_join(filings, median_account_counts, ["reg_ans"])
        .join(F.broadcast(market_drift), list(PERIOD_COLUMNS))
        .withColumn("missing_accounts", F.greatest(missing_ratio, F.lit(0.0)))
        .withColumn("level_shift", F.zeroifnull(F.col("level_shift") - F.col("drift")))
    )
