"""Forecast an insurer's quarterly claim total from the previous three quarters.

Balances are mostly year-to-date, so the change between two quarters is seasonal and similar across
insurers. Each lagged total plus its learned seasonal offset gives one estimate of the target.
Individual totals are often distorted by resubmitted or misplaced line items, so the forecast is the
median estimate, adjusted towards the lag-1 estimate by at most a learned amount.

All arithmetic is in log space. Medians are computed over rounded values, which bounds their memory
use and keeps them exact, so fitting is deterministic.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.functions.periods import quarter_index

LAGS = (1, 2, 3)
_LATEST_QUARTER_ADJUSTMENTS = (0.0, 0.02, 0.05, 0.1, 0.2, 0.5)
# Clip errors at this value so that a few incorrect totals cannot dominate model selection.
_MAX_ERROR = 0.25
_DECIMALS = 3


@dataclass(frozen=True)
class SeasonalModel:
    """Per-lag log offsets (``steps``) and the maximum adjustment towards lag 1 (``pull``)."""

    steps: tuple[float, ...]
    pull: float

    def log_forecast(self) -> Column:
        estimates = [
            F.ln(f"lag_{lag}") + offset for lag, offset in zip(LAGS, self.steps)
        ]
        median = F.sort_array(F.array(*estimates))[len(LAGS) // 2]
        return F.greatest(median - self.pull, F.least(estimates[0], median + self.pull))


def forecast_quarter(totals: DataFrame, ano: int, trimestre: int) -> DataFrame:
    """Forecast a quarter for every insurer with positive totals in all three preceding quarters.

    The model is trained on earlier periods only. ``totals`` is scanned several times.
    """
    if trimestre not in range(1, 5):
        raise ValueError("trimestre must be 1 to 4")
    target_quarter = ano * 4 + trimestre - 1
    features = _build_lag_features(totals)
    same_season = (F.col("target") < target_quarter) & (
        F.col("target") % 4 == target_quarter % 4
    )
    model = fit(features.filter(same_season & (F.col("actual_valor") > 0)), trimestre)
    return features.filter(F.col("target") == target_quarter).select(
        "reg_ans",
        F.col("lag_1").alias("previous_valor"),
        "actual_valor",
        F.exp(model.log_forecast()).alias("forecast"),
    )


def fit(training_df: DataFrame, trimestre: int) -> SeasonalModel:
    """Fit on the same quarter of prior years, assuming uniform accrual if there is no history."""
    log_actual = F.ln("actual_valor")
    offsets = training_df.agg(
        *(_rounded_median(log_actual - F.ln(f"lag_{lag}")) for lag in LAGS)
    ).first()
    if offsets[0] is None:
        accrual_offsets = (
            math.log(trimestre / ((trimestre - lag - 1) % 4 + 1)) for lag in LAGS
        )
        return SeasonalModel(tuple(accrual_offsets), pull=0.0)

    def compute_loss(model: SeasonalModel) -> Column:
        error = F.least(F.abs(model.log_forecast() - log_actual), F.lit(_MAX_ERROR))
        return F.sum(error.cast("decimal(7,6)"))

    models = [
        SeasonalModel(tuple(offsets), adjustment)
        for adjustment in _LATEST_QUARTER_ADJUSTMENTS
    ]
    losses = list(training_df.agg(*map(compute_loss, models)).first())
    return models[losses.index(min(losses))]


def forecast_scores(forecasts: DataFrame) -> DataFrame:
    """Compute the median absolute log error of the model and a naive previous-quarter baseline."""
    log_actual = F.ln("actual_valor")
    return forecasts.filter(F.col("actual_valor") > 0).agg(
        F.count("*").alias("insurers"),
        _rounded_median(F.abs(F.ln("forecast") - log_actual)).alias("model_score"),
        _rounded_median(F.abs(F.ln("previous_valor") - log_actual)).alias(
            "previous_quarter_score"
        ),
    )


def _build_lag_features(totals: DataFrame) -> DataFrame:
    """Return one row per insurer and ``target`` quarter whose three lagged totals are positive."""
    insurer_window = Window.partitionBy("reg_ans").orderBy("quarter")

    def get_total_at_offset(quarter_offset: int) -> Column:
        is_consecutive = (
            F.lead("quarter", quarter_offset).over(insurer_window)
            == F.col("quarter") + quarter_offset
        )
        return F.when(
            is_consecutive,
            F.lead("valor_despesas", quarter_offset).over(insurer_window),
        )

    features = totals.withColumn("quarter", quarter_index()).select(
        "reg_ans",
        (F.col("quarter") + 1).alias("target"),
        get_total_at_offset(1).alias("actual_valor"),
        *(get_total_at_offset(1 - lag).alias(f"lag_{lag}") for lag in LAGS),
    )
    return features.filter(F.least(*(F.zeroifnull(f"lag_{lag}") for lag in LAGS)) > 0)


def _rounded_median(value: Column) -> Column:
    return F.median(F.round(value, _DECIMALS))
