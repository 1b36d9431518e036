"""Quality rules with cutoffs calibrated to bound the false rejection rate.

This follows Learn then Test (Angelopoulos et al., 2021). A quarter of the labelled documents is
used to fit each rule's mean and standard deviation on good documents. A single z-score threshold
(the ``leniency`` column) then determines all cutoffs. On the remaining holdout, thresholds are
tested per stratum in descending order with an exact binomial test, stopping at the first failure.
Fixed-sequence testing with a Bonferroni correction across strata controls the family-wise error
rate, so it is safe to select whichever passing threshold classifies the holdout best.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.arrays import binomial_cdf, make_blockwise_udf
from claimbook.llm.corpus import DOC_KEY, null_safe_group_key, to_keyed_docs, unnest_row
from claimbook.llm.text_measures import TEXT_METRICS, measure_texts
from claimbook.scaling.evaluation import with_pushdown_barrier
from claimbook.scaling.joins import Lookup, lookup_join
from claimbook.workspace import Scratch, checkpointed

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Each rule computes a score from the text metrics; higher scores suggest lower quality.
RULES: Mapping[str, Callable[[Column], Column]] = {
    "symbols": lambda metrics: _metric_ratio(metrics, "n_symbols"),
    "capitals": lambda metrics: _metric_ratio(metrics, "n_upper_words"),
    "letterless_words": lambda metrics: _metric_ratio(metrics, "n_letterless_words"),
    "dominant_word": lambda metrics: _metric_ratio(metrics, "n_top_word"),
    "repeated_passages": lambda metrics: _metric_ratio(metrics, "n_repeat_words"),
    "repeated_lines": lambda metrics: _metric_ratio(metrics, "n_dup_lines", "n_lines"),
    "long_words": lambda metrics: _metric_ratio(metrics, "word_chars"),
    "short_words": lambda metrics: -_metric_ratio(metrics, "word_chars"),
}
THRESHOLD_GRID = tuple(2 ** (step / 8) for step in range(65))

_BLOCK_BYTES = 2**19
_MIN_STDDEV = 0.01
_FIT_SAMPLE_MODULUS = 4
_POOLED_GROUP = "pooled"
_CALIBRATION_SCHEMA = (
    "group string, leniency double, n_good bigint, good_rejected bigint, p_value double, "
    "n_bad bigint, bad_rejected bigint"
)


@dataclass(frozen=True)
class Cutoffs:
    """Calibrated rule cutoffs. ``scales`` maps each rule to its mean and standard deviation.

    ``strata`` has one row per labelled ``stratum`` with its z-score threshold (``leniency``, null
    if none passed), the per-rule ``cutoffs``, holdout statistics, and a ``pooled`` flag.
    """

    stratum: str
    scales: Mapping[str, tuple[float, float]]
    strata: DataFrame


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    pool_small_strata: bool = True,
) -> Cutoffs:
    """Calibrate cutoffs on all ``labels`` (``doc_id`` and ``quality``, where 1 means good).

    With probability ``confidence``, simultaneously across strata, the rules reject at most
    ``max_false_rejection`` of the good documents that pass the base rules, provided the labelled
    documents are a random sample. With ``pool_small_strata``, strata with too few labels to ever
    pass a test are pooled, and the guarantee applies to the pool as a whole.

    Null is treated as a separate stratum. Labels with a null ID or quality are ignored, conflicting
    labels count as bad, and duplicate rows count once. No cutoffs are set if there are no labels.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    with Scratch(docs.sparkSession) as scratch:
        labelled = scratch.store(_get_labelled_metrics(docs, labels, stratum_col))
        in_fit_sample = F.pmod(F.xxhash64("doc"), F.lit(_FIT_SAMPLE_MODULUS)) == 0
        scales = _fit_rule_scales(labelled.filter(in_fit_sample & F.col("good")))

        max_z_score = F.greatest(*_rule_z_scores(scales).values()).alias("worst")
        n_failures = F.size(
            F.filter(
                F.lit(list(THRESHOLD_GRID)),
                lambda threshold: F.col("worst") > threshold,
            )
        )
        histogram = scratch.store(
            labelled.filter(~in_fit_sample)
            .select("stratum", "good", max_z_score)
            .groupBy("stratum", "good", n_failures.alias("failures"))
            .count()
        )
        alpha = 1 - confidence
        stratum_counts = histogram.groupBy("stratum").agg(
            F.sum(F.col("count") * F.col("good").cast("int")).alias("n_good")
        )
        min_sample_size = math.log(alpha / max(1, stratum_counts.count())) / math.log1p(
            -max_false_rejection
        )
        is_pooled = F.lit(pool_small_strata) & (F.col("n_good") < min_sample_size)
        groups = stratum_counts.select(
            "stratum",
            F.when(is_pooled, _POOLED_GROUP)
            .otherwise(null_safe_group_key("stratum"))
            .alias("group"),
        )
        group_alpha = alpha / max(1, groups.select("group").distinct().count())

        def select_group_threshold(counts: pa.Table) -> pa.Table:
            return select_threshold(counts, max_false_rejection, group_alpha)

        thresholds = (
            histogram.withColumn("key", null_safe_group_key("stratum"))
            .join(
                groups.select(null_safe_group_key("stratum").alias("key"), "group"),
                "key",
            )
            .groupBy("group", "good", "failures")
            .agg(F.sum("count").alias("count"))
            .groupBy("group")
            .applyInArrow(select_group_threshold, _CALIBRATION_SCHEMA)
        )
        cutoffs = (
            (mean + F.col("leniency") * stddev).alias(rule)
            for rule, (mean, stddev) in scales.items()
        )
        strata = groups.join(thresholds, "group").withColumns(
            {"pooled": F.col("group") == _POOLED_GROUP, "cutoffs": F.struct(*cutoffs)}
        )
        return Cutoffs(stratum_col, scales, checkpointed(strata.drop("group")))


def evaluate_quality(docs: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Add the ``TEXT_METRICS`` columns, ``base_failed``, ``failed_rules`` (rule names) and ``kept``.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty
    text) or more than ``MAX_REPEAT_PERCENT`` of its words in repeated passages. Only the base rules
    apply in strata without cutoffs. A score equal to its cutoff passes. Long texts are not
    truncated, duplicate rows get identical results, and empty input returns an empty DataFrame.
    """
    failed_rules = F.array_compact(
        F.array(
            *(
                F.when(z_score > F.col("leniency"), rule)
                for rule, z_score in _rule_z_scores(cutoffs.scales).items()
            )
        )
    )
    return unnest_row(
        _with_threshold_and_metrics(docs, cutoffs),
        **{name: F.col("found")[name] for name in TEXT_METRICS},
        base_failed=_fails_base_rules(),
        failed_rules=failed_rules,
        kept=_passes_quality_rules(cutoffs),
    )


def drop_low_quality(docs: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with their columns unchanged."""
    return unnest_row(
        _with_threshold_and_metrics(docs, cutoffs).filter(
            _passes_quality_rules(cutoffs)
        )
    )


def _metric_ratio(
    metrics: Column, numerator: str, denominator: str = "n_words"
) -> Column:
    return metrics[numerator] / F.greatest(metrics[denominator], F.lit(1))


def _fails_base_rules() -> Column:
    n_words = F.col("found.n_words")
    n_repeat_words = F.col("found.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _passes_quality_rules(cutoffs: Cutoffs) -> Column:
    max_z_score = F.greatest(*_rule_z_scores(cutoffs.scales).values())
    return ~_fails_base_rules() & (
        F.isnull("leniency") | (max_z_score <= F.col("leniency"))
    )


def _rule_z_scores(scales: Mapping[str, tuple[float, float]]) -> dict[str, Column]:
    """Return a z-score expression for each rule."""
    return {
        rule: (RULES[rule](F.col("found")) - mean) / stddev
        for rule, (mean, stddev) in scales.items()
    }


def _with_text_metrics(df: DataFrame, text: Column | str) -> DataFrame:
    schema = ", ".join(f"{name} bigint" for name in TEXT_METRICS)
    metrics_udf = make_blockwise_udf(measure_texts, schema, _BLOCK_BYTES)
    return with_pushdown_barrier(df, found=metrics_udf(F.make_valid_utf8(text)))


def _with_threshold_and_metrics(docs: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    stratum = F.col("row").getField(cutoffs.stratum).cast("string")
    keyed_docs = to_keyed_docs(docs).select(
        "doc", "row", null_safe_group_key(stratum).alias("key")
    )
    thresholds = cutoffs.strata.select(
        null_safe_group_key("stratum").alias("key"), "leniency"
    )
    joined = lookup_join(keyed_docs, thresholds, ["key"], "left")
    return _with_text_metrics(joined, F.coalesce("row.text", F.lit("")))


def _get_labelled_metrics(
    docs: DataFrame, labels: DataFrame, stratum_col: str
) -> DataFrame:
    """Return the metrics and label of each labelled document that passes the base rules."""
    label_lookup = Lookup(
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy(F.col("doc_id").cast("long").alias("doc"))
        .agg(F.bool_and(F.col("quality") == 1).alias("good")),
        ["doc"],
    )
    stratum = F.col("row").getField(stratum_col).cast("string").alias("stratum")
    texts = label_lookup.narrow(to_keyed_docs(docs).select(*DOC_KEY, "text", stratum))
    metrics = (
        _with_text_metrics(texts, "text").filter(~_fails_base_rules()).drop("text")
    )
    return metrics.distinct().join(label_lookup.table, "doc")


def _fit_rule_scales(good_docs: DataFrame) -> dict[str, tuple[float, float]]:
    """Compute each rule's mean and standard deviation, rounded to remove summation-order noise."""
    scores = {rule: score_fn(F.col("found")) for rule, score_fn in RULES.items()}
    stats = good_docs.agg(
        *(
            F.array(F.avg(score), F.stddev_pop(score)).alias(rule)
            for rule, score in scores.items()
        )
    ).first()
    return {
        rule: (round(mean or 0.0, 6), max(round(stddev or 0.0, 6), _MIN_STDDEV))
        for rule, (mean, stddev) in stats.asDict().items()
    }


def select_threshold(
    counts: pa.Table, max_false_rejection: float, alpha: float
) -> pa.Table:
    """Select a group's threshold from a histogram of how many thresholds each document exceeds."""
    histogram = np.zeros((2, len(THRESHOLD_GRID) + 1), np.int64)
    labels = counts["good"].to_numpy().astype(int)
    histogram[labels, counts["failures"].to_numpy()] = counts["count"].to_numpy()
    n_bad, n_good = histogram.sum(axis=1).tolist()
    bad_rejected, good_rejected = np.cumsum(histogram[:, :0:-1], axis=1)[
        :, ::-1
    ].tolist()

    passing_p_values = {}
    for idx in reversed(range(len(THRESHOLD_GRID))):
        p_value = binomial_cdf(good_rejected[idx], n_good, max_false_rejection)
        if p_value > alpha:
            break
        passing_p_values[idx] = p_value

    gains = {idx: bad_rejected[idx] - good_rejected[idx] for idx in passing_p_values}
    best_indices = [idx for idx, gain in gains.items() if gain == max(gains.values())]
    # Break ties with the median threshold to leave a margin on both sides. If no gain is positive,
    # use the highest tied threshold to minimize false rejections.
    selected = (
        [best_indices[len(best_indices) // 2 if gains[best_indices[0]] > 0 else 0]]
        if best_indices
        else []
    )

    def take_selected(values, dtype: pa.DataType) -> pa.Array:
        return pa.array([values[idx] for idx in selected] or [None], dtype)

    return pa.table(
        {
            "group": counts["group"][:1],
            "leniency": take_selected(THRESHOLD_GRID, pa.float64()),
            "n_good": [n_good],
            "good_rejected": take_selected(good_rejected, pa.int64()),
            "p_value": take_selected(passing_p_values, pa.float64()),
            "n_bad": [n_bad],
            "bad_rejected": take_selected(bad_rejected, pa.int64()),
        }
    )
