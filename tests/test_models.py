"""Tests for the ML models, using synthetic histories with known ground truth."""

import random
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from claimbook.models.forecast import forecast_quarter, forecast_scores
from claimbook.models.risk import assign_risk_profiles
from claimbook.plans.learning import resolve_insurer_identities, score_suspect_filings
from claimbook.plans.quality import approx_claim_quantiles, approx_quarter_coverage
from claimbook.scaling.groups import Groups
from claimbook.sources.exports import CONSOLIDATED_SCHEMA
from tests import properties
from tests.support import (
    assert_rows_equal,
    entry,
    create_df,
    measure_ledger_shuffle_ratio,
    line,
    misread,
    generate_quarterly_ledger,
    tax_id,
)

PERIODS = [(year, quarter) for year in (2023, 2024, 2025) for quarter in (1, 2, 3, 4)]
STATISTICS_SCHEMA = (
    "id bigint, razao_social string, uf string, "
    "media_trimestral decimal(18,2), desvio_padrao decimal(18,2)"
)


def to_money(value: float) -> Decimal:
    return Decimal(f"{value:.2f}")


def generate_seasonal_totals(seasonal_factors=(1.0, 0.7, 1.1, 1.9)) -> list[tuple]:
    """Generate totals with seasonality distinct from year-to-date growth.

    About 10% are doubled to simulate duplicate submissions.
    """
    rng = random.Random(8)
    base_amounts = [rng.lognormvariate(10, 2) for _ in range(200)]
    return [
        (
            str(key),
            year,
            quarter,
            to_money(base_amount * seasonal_factors[quarter - 1] * noise * copies),
        )
        for key, base_amount in enumerate(base_amounts)
        for year, quarter in PERIODS
        for noise, copies in [(rng.lognormvariate(0, 0.03), rng.choice([1] * 9 + [2]))]
    ]


def test_forecast_learns_seasonality_and_beats_previous_quarter_baseline(spark):
    forecasts_df = forecast_quarter(
        create_df(spark, CONSOLIDATED_SCHEMA, generate_seasonal_totals()), 2025, 4
    )
    scores = forecast_scores(forecasts_df).first()
    assert scores.insurers == 200
    assert scores.model_score < 0.05 < 0.5 < scores.previous_quarter_score


def test_forecast_has_no_leakage_from_target_or_later_periods(spark):
    totals = generate_seasonal_totals()
    with_future_df, without_future_df = (
        forecast_quarter(
            create_df(spark, CONSOLIDATED_SCHEMA, rows).repartition(num_partitions),
            2025,
            2,
        )
        for rows, num_partitions in (
            (totals, 2),
            ([row for row in totals if row[1:3] < (2025, 2)], 7),
        )
    )
    assert_rows_equal(
        with_future_df.drop("actual_valor"),
        without_future_df.drop("actual_valor").collect(),
    )


def test_forecast_assumes_linear_accrual_without_prior_year(spark):
    totals = [("1", 2025, quarter, to_money(100 * quarter)) for quarter in (1, 2, 3)]
    forecasts_df = forecast_quarter(
        create_df(spark, CONSOLIDATED_SCHEMA, totals), 2025, 4
    )
    assert_rows_equal(forecasts_df, [("1", 300, None, 400.0)])


def collect_risk_profiles(spark, points) -> list:
    rows = [
        (i, "ALFA", "SP", to_money(mean), to_money(mean * cv))
        for i, (mean, cv) in enumerate(points)
    ]
    return sorted(
        assign_risk_profiles(create_df(spark, STATISTICS_SCHEMA, rows)).collect()
    )


def test_risk_profiles_recover_synthetic_clusters_ordered_by_mean_expense(spark):
    rng = random.Random(9)
    centroids = [(1e2, 0.1), (1e4, 1.5), (1e6, 0.1), (1e8, 1.5)] * 40
    rows = collect_risk_profiles(
        spark,
        [(mean * rng.uniform(1, 2), cv + rng.random() / 9) for mean, cv in centroids],
    )
    assert [row.profile for row in rows] == [1, 2, 3, 4] * 40


@pytest.mark.parametrize("distinct", [1, 2, 4, 5])
def test_profile_count_is_capped_by_distinct_points(spark, distinct):
    points = [(10.0, 0.0)] * 200 + [
        (10.0**exponent, 0.0) for exponent in range(1, distinct + 1)
    ]
    properties.assert_good_clusters(collect_risk_profiles(spark, points))


def test_injected_anomalies_rank_first_with_correct_reason(spark, landing):
    anomalies = {
        ("3", 2024, 1): "level_shift",
        ("8", 2023, 4): "account_spike",
        ("15", 2025, 2): "missing_accounts",
        ("21", 2024, 3): "unreadable_amounts",
        ("27", 2025, 4): "repeated_accounts",
    }
    rng = random.Random(10)
    accounts = ["121", "211", "311", "411", "412", "413"]
    lines = []
    for key in map(str, range(30)):
        base_amounts = [rng.lognormvariate(10, 1.5) for _ in accounts]
        for year, quarter in PERIODS:
            anomaly = anomalies.get((key, year, quarter))
            for i, (account, base_amount) in enumerate(zip(accounts, base_amounts)):
                amount = (
                    base_amount
                    * (quarter if account >= "3" else 1)
                    * rng.lognormvariate(0, 0.05)
                )
                is_inflated = anomaly == "level_shift" or (
                    anomaly == "account_spike" and i == 3
                )
                amount_text = (
                    "n/d"
                    if anomaly == "unreadable_amounts"
                    else f"{amount * 100**is_inflated:.2f}"
                )
                copies = {"missing_accounts": i < 2, "repeated_accounts": 2}.get(
                    anomaly, 1
                )
                lines += [
                    line(key, f"{year}-{quarter * 3:02}-01", amount_text, account)
                ] * copies
    ranked = sorted(
        score_suspect_filings(spark, landing.add("ledger_lines", lines)).collect()
    )
    assert {row[1:4]: row.reason for row in ranked[: len(anomalies)]} == anomalies
    assert ranked[len(anomalies) - 1].score > 3 * ranked[len(anomalies)].score


def test_scoring_shuffles_the_ledger_about_twice(spark, without_broadcasts, landing):
    data_dir = landing.add("ledger_lines", generate_quarterly_ledger(100))
    assert (
        0 < measure_ledger_shuffle_ratio(spark, score_suspect_filings, data_dir) < 2.5
    )


@pytest.mark.parametrize("rows_per_task", [20, 100, 1_000])
def test_resubmitted_filing_counts_once_in_baseline(
    spark, landing, monkeypatch, rows_per_task
):
    groups_factory = partial(Groups, rows_per_task=rows_per_task)
    monkeypatch.setattr("claimbook.models.suspects.Groups", groups_factory)
    lines = [line("long", day, "100") for day in ("2025-01-01", "2025-04-01")]
    lines += [line("long", "2025-07-01", "10000", file=f"{i}.csv") for i in range(4)]
    lines += [line("short", "2025-01-01", "100")]
    lines += [line("short", "2025-04-01", "10000", file=f"{i}.csv") for i in range(2)]
    lines += [
        line(str(key), f"2025-0{month}-01") for key in range(5) for month in (1, 4, 7)
    ]
    scored_df = score_suspect_filings(spark, landing.add("ledger_lines", lines))
    level_shifts_df = scored_df.filter("level_shift != 0").select(
        "reg_ans", "trimestre", "level_shift"
    )
    assert_rows_equal(level_shifts_df, [("long", 3, 4.6)] * 4)
    assert scored_df.count() == len(lines)


def test_entity_resolution_handles_renames_and_dirty_data_without_false_merges(
    spark, landing
):
    alfa, beta, gama, other_gama = (
        tax_id(root) for root in (1234567, 22334455, 33445566, 44556677)
    )
    wrong_check_digits = beta[:12] + f"{(int(beta[12:]) + 1) % 100:02}"
    landing.add(
        "insurer_registry",
        [
            entry("000010", "ALFA NOVA", cnpj=alfa),
            entry("000011", "OUTRO NOME", "RJ", tax_id(1234567, branch=2).lstrip("0")),
            entry("000010-PROVISORIO", None, None, None),
            entry("000020", misread("BETA SAÚDE LTDA"), cnpj=beta),
            entry("000021", "Beta Saude Ltd", cnpj="ISENTO"),
            entry("000022", "SEM RELACAO", "MG", wrong_check_digits),
            entry("000023", "BETA SAUDE LTDA", cnpj="98765432000100"),
            entry("000024", "BETA SAUDE LTDA.", cnpj="1" * 14),
            entry("000030", "GAMA ODONTO", cnpj=gama),
            entry("000040", "GAMA ODONTO", cnpj=other_gama),
            entry("000050", "GAMA ODONTO", cnpj=None),
            entry("000060", "DELTA", cnpj="0" * 14),
            entry("000070", "EPSILON", cnpj="0" * 14),
        ],
    )
    landing.add(
        "registry_snapshots", [("000009", alfa, "ALFA VELHA", "SP", date(2023, 1, 1))]
    )
    landing.add(
        "ledger_lines", [line(key) for key in (" 000010", "20", "999999", None)]
    )
    resolved = resolve_insurer_identities(spark, landing.path).collect()
    matched = [row for row in resolved if row.matched_by != "self"]
    assert_rows_equal(
        [(row.insurer_key, row.company_id, row.matched_by) for row in matched],
        [
            ("000009", "000010", "tax_id"),
            ("000011", "000010", "tax_id"),
            (" 000010", "000010", "key_format"),
            ("000010-PROVISORIO", "000010", "key_format"),
            ("20", "000020", "key_format"),
            ("000021", "000020", "name"),
            ("000024", "000020", "name"),
            ("000022", "000020", "damaged_tax_id"),
        ],
    )
    assert {row.razao_social for row in resolved if row.company_id == "000010"} == {
        "ALFA NOVA"
    }


@pytest.mark.parametrize("job", [approx_claim_quantiles, approx_quarter_coverage])
def test_sketches_stay_within_error_bounds_when_input_exceeds_capacity(
    spark, landing, job
):
    rng = random.Random(11)
    for _ in range(3):
        amounts = (f"{rng.lognormvariate(25, 3):.2f}" for _ in range(30_000))
        landing.add(
            "ledger_lines", [line(str(rng.randrange(10**5)), amount=a) for a in amounts]
        )
    getattr(properties, job.__name__)(job(spark, landing.path).collect(), landing.path)
