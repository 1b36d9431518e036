"""Tests for exact statistics and the output of the consolidation and reporting jobs."""

import json
import random
import re
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from claimbook.operators.profiling import estimate_coverage
from claimbook.operators.report import summarize
from claimbook.plans.analytics import claims_ratio, expense_summary
from claimbook.plans.consolidation import (
    clean_claim_lines,
    consolidate_claim_expenses,
    leaf_account_expenses,
)
from claimbook.plans.quality import (
    audit_sample,
    repeated_claim_lines,
    subtotal_mismatches,
    unreported_insurers,
)
from claimbook.plans.reports import rolling_report_backfill
from claimbook.scaling.groups import Groups
from claimbook.sources.exports import read_csv, write_csv
from tests import brute_force
from tests.expectations import assert_expected
from tests.support import (
    Landing,
    assert_rows_equal,
    entry,
    create_df,
    measure_ledger_shuffle_ratio,
    line,
    generate_quarterly_ledger,
    count_scanned_rows,
    session_settings,
)


def test_statistics_are_exact_for_ties_and_large_amounts(spark):
    rng = random.Random(5)
    groups = [[10**18 - 1], [10**18 - 1, 0], [10**18 - 1] + [0] * 300, [0, 0], [1, 0]]
    for digits in range(1, 18):
        base = rng.randrange(10**digits) | 1
        groups += [[base, 0, 0, 0], [base] * 3, [base, base + 1, base + 3]]
        groups += [
            [rng.randrange(10**digits) for _ in range(size)] for size in range(2, 10)
        ]
    amounts = [[cents * brute_force.CENT for cents in group] for group in groups]
    rows = [(key, amount) for key, group in enumerate(amounts) for amount in group]
    input_df = create_df(
        spark, "key int, valor_despesas decimal(18,2)", rows
    ).repartition(5)
    expected = [
        (key, *brute_force.compute_statistics(group))
        for key, group in enumerate(amounts)
    ]
    assert_rows_equal(summarize(input_df, ["key"]), expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_total_overflow_fails_job(spark, landing, ansi):
    landing.add("ledger_lines", [line(amount="9" * 16)] * 2)
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(SparkRuntimeException, match="overflows"):
            consolidate_claim_expenses(spark, landing.path)


@pytest.mark.parametrize("byte_order_mark", [False, True])
def test_csv_round_trip_preserves_arbitrary_text(spark, output, byte_order_mark):
    rng = random.Random(2)
    tokens = [
        *'",\n\r\t \\#;0a\0\x1a\x85',
        "\r\n",
        '""',
        "é",
        "\N{BYTE ORDER MARK}",
        "null",
        "NA",
    ]
    texts = [
        None,
        *("".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(3000)),
    ]
    rows = [(None, None), *zip(texts, reversed(texts))]
    input_df = create_df(spark, "one string, other string", rows)
    write_csv(input_df, output, byte_order_mark=byte_order_mark)
    assert_rows_equal(read_csv(spark, output, input_df.schema), rows)


def test_empty_export_overwrites_previous_export(spark, landing, output, tmp_path):
    consolidate_claim_expenses(spark, landing.add("ledger_lines", [line()]), output)
    no_claims = Landing(tmp_path / "other").add(
        "ledger_lines", [line(description="RECEITAS")]
    )
    assert consolidate_claim_expenses(spark, no_claims, output).collect() == []
    (part_file,) = Path(output, "consolidated_csv").glob("*.csv")
    assert part_file.read_text() == "REG_ANS,Ano,Trimestre,Valor Despesas\n"


def test_invalid_claim_lines_are_quarantined_with_raw_values(spark, landing, output):
    landing.add(
        "ledger_lines", [line(), line(day="soon", amount="x"), line(reg_ans=None)]
    )
    clean_claim_lines(spark, landing.path, output)
    stored_df = spark.read.parquet(f"{output}/claim_lines")
    assert_rows_equal(
        stored_df.select("outcome", "raw.data_ref", "raw.vl_saldo_final"),
        [
            ("kept", None, None),
            ("no_period", "soon", "x"),
            ("no_insurer", "2025-01-01", "10,00"),
        ],
    )
    assert Path(output, "claim_lines/outcome=kept/ano=2025/trimestre=1").is_dir()


def test_backfill_overwrites_only_recomputed_windows(spark, landing, output, tmp_path):
    later_landing = Landing(tmp_path / "later")
    landing.add("ledger_lines", [line(day="2023-01-01"), line()])
    later_landing.add("ledger_lines", [line(amount="30")])
    for zone in (landing, later_landing):
        result_df = rolling_report_backfill(
            spark, zone.add("insurer_registry", [entry()]), output
        )
    assert_rows_equal(result_df.select("ano", "total_despesas"), [(2025, 30)])
    stored_df = spark.read.parquet(f"{output}/rolling_reports")
    assert_rows_equal(
        stored_df.select("ano", "total_despesas"), [(2023, 10), (2025, 30)]
    )


def test_audit_sample_writes_raw_lines_for_sampled_rows(spark, landing, output):
    landing.add("ledger_lines", [line(str(key), amount="1,5") for key in range(9)] * 2)
    sampled_rows = audit_sample(spark, landing.path, output, draws=2).collect()
    stored_df = spark.read.parquet(f"{output}/audit_lines").select(
        "reg_ans", "vl_saldo_final"
    )
    assert len(sampled_rows) == 2
    assert_rows_equal(stored_df, [(row.reg_ans, "1,5") for row in sampled_rows] * 2)


def test_summary_is_single_json_document(spark, landing, output):
    landing.add("ledger_lines", [line(amount="10,25")])
    expense_summary(spark, landing.add("insurer_registry", [entry()]), output)
    (part_file,) = Path(output, "summary_json").glob("*.json")
    total = Decimal("10.25")
    assert json.loads(part_file.read_text(), parse_float=Decimal) == {
        "total_despesas": total,
        "media_geral": total,
        "top_5_operadoras": [{"razao_social": "ALFA", "total_despesas": total}],
    }


def test_coverage_estimates_are_independent_of_partitioning_and_duplicates(spark):
    ledger_df = spark.range(0, 240_000, 1, 2).selectExpr(
        "string(id div 2) AS reg_ans",
        "format_string('2025-%02d-01', id div 120000 * 3 + 1) AS data_ref",
        "string(id % 2) AS cd_conta",
    )
    baseline = estimate_coverage(ledger_df).collect()
    assert_rows_equal(estimate_coverage(ledger_df.repartition(17)), baseline)
    doubled_df = estimate_coverage(ledger_df.union(ledger_df.repartition(5)))
    assert_rows_equal(
        doubled_df.withColumn("line_count", doubled_df.line_count / 2), baseline
    )
    for row in baseline:
        assert row[4:] == pytest.approx((row.line_count / 2, row.line_count), rel=0.05)


def test_subtotal_mismatches_distinguish_bad_records_from_arithmetic_errors(
    spark, landing
):
    filings = {
        "adds up": [("41", "5"), ("411", "2"), ("412", "3")],
        "miscounted": [("41", "6"), ("411", "2"), ("412", "3")],
        "garbled": [("41", "5"), ("411", "2"), ("412", "?")],
        "repeated": [("41", "5"), ("411", "2"), ("412", "3"), ("412", "3")],
    }
    lines = [
        line(key, account=account, amount=amount)
        for key, accounts in filings.items()
        for account, amount in accounts
    ]
    mismatches_df = subtotal_mismatches(spark, landing.add("ledger_lines", lines))
    assert_rows_equal(
        mismatches_df.select(
            "reg_ans", "difference", "unreadable_lines", "repeated_lines"
        ),
        [("miscounted", 1, 0, 0), ("garbled", 3, 1, 0), ("repeated", -3, 0, 1)],
    )


def test_subtotal_check_shuffles_ledger_about_once(spark, without_broadcasts, landing):
    data_dir = landing.add("ledger_lines", generate_quarterly_ledger(100))
    assert 0 < measure_ledger_shuffle_ratio(spark, subtotal_mismatches, data_dir) < 1.25


@pytest.mark.parametrize(
    "job", [subtotal_mismatches, leaf_account_expenses, claims_ratio]
)
def test_detects_subtotals_in_small_and_large_filings(spark, landing, monkeypatch, job):
    monkeypatch.setattr(
        "claimbook.operators.accounts.Groups", partial(Groups, rows_per_task=1_000)
    )
    accounts = [
        None,
        "",
        "31",
        "311",
        "4",
        "41",
        "41",
        "41101",
        "411011",
        "411011",
        "42",
    ]
    lines = generate_quarterly_ledger(1) + [
        line(
            key,
            account=account,
            amount="?" if account == "42" else f"{i},50",
            file=file,
        )
        for key, file in [("000000", "a.csv"), ("000000", "b.csv"), ("000001", "a.csv")]
        for i, account in enumerate(accounts)
    ]
    data_dir = landing.add("ledger_lines", lines)
    result_df = job(spark, data_dir)
    assert_expected(job.__name__, data_dir, result_df.columns, result_df.collect())


@pytest.mark.parametrize(
    "job", [subtotal_mismatches, leaf_account_expenses, claims_ratio]
)
def test_large_filing_partition_count_scales_with_line_count(
    spark, landing, monkeypatch, capsys, job
):
    monkeypatch.setattr(
        "claimbook.operators.accounts.Groups", partial(Groups, rows_per_task=200)
    )
    details = [f"411{i:04}" for i in range(2_000)]
    accounts = ["31", "41", *details, *details[:50], *["411", "4110007", None, ""] * 30]
    lines = [
        line(account=account, amount=f"{i},25") for i, account in enumerate(accounts)
    ]
    data_dir = landing.add(
        "ledger_lines", [*lines, line(account="4110007", amount="?")]
    )
    result_df = job(spark, data_dir)
    result_df.explain()
    assert re.search(r"cd_conta#\d+, 11\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert_expected(job.__name__, data_dir, result_df.columns, result_df.collect())


def test_unreported_insurers_scans_ledger_once(spark, without_broadcasts, landing):
    lines = generate_quarterly_ledger(5)
    landing.add("ledger_lines", lines)
    data_dir = landing.add("insurer_registry", [entry("000001"), entry("2")])
    scanned_rows = count_scanned_rows(
        spark, lambda: unreported_insurers(spark, data_dir)
    )
    assert len(lines) <= scanned_rows < 2 * len(lines)


def test_unreported_insurers_handles_null_and_duplicate_keys(
    spark, without_broadcasts, landing
):
    keys = [None, "", "01", "02", "02", "03", "04", " 4", "05"]
    landing.add(
        "ledger_lines", [*map(line, keys), line("05", "2025-04-01"), line("06", None)]
    )
    entries = [
        entry("01"),
        entry("01", cnpj="1"),
        entry("02", cnpj=None),
        entry("03", uf=None),
    ]
    data_dir = landing.add("insurer_registry", [*entries, entry("4"), entry(None)] * 2)
    expected = [
        ("", "unregistered", 1, 10),
        ("02", "invalid_cnpj", 1, 20),
        ("03", "no_name_or_state", 1, 10),
        ("04", "key_format", 1, 10),
        (" 4", "key_format", 1, 10),
        ("05", "unregistered", 2, 20),
    ]
    assert_rows_equal(unreported_insurers(spark, data_dir), expected)


def test_duplicate_detection_shuffles_claim_lines_once(spark, landing, capsys):
    repeated_claim_lines(
        spark, landing.add("ledger_lines", generate_quarterly_ledger(3))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert re.search(r"Filter .*RLIKE\(descricao", plan.partition("Exchange")[2])


@pytest.mark.parametrize("rows_per_task", [200, 100_000])
def test_counts_duplicates_for_small_and_large_insurers(
    spark, without_broadcasts, landing, monkeypatch, rows_per_task
):
    groups_factory = partial(Groups, rows_per_task=rows_per_task)
    monkeypatch.setattr("claimbook.operators.ledger_quality.Groups", groups_factory)
    lines = [
        *[line("large")] * 30,
        line("large", day="20250331", file="b.csv"),
        *[line("large", day="2025-04-01", account=None)] * 2,
        *[line("nulls", account=None, amount=None)] * 2,
        line("nulls", account="", amount=None, file="b.csv"),
        line("resent"),
        line("resent", day="2/15/2025", file="b.csv"),
        line("resent", amount="10,0"),
        line("unlike"),
        line("unlike", description="Eventos"),
        *[line(None), line("undated", day=None), line("undescribed", description=None)]
        * 12,
    ]
    expected = [
        ("large", 2025, 1, 310, 30, 300, True),
        ("large", 2025, 2, 20, 1, 10, False),
        ("nulls", 2025, 1, 0, 1, 0, False),
        ("resent", 2025, 1, 30, 1, 10, True),
    ]
    assert_rows_equal(
        repeated_claim_lines(spark, landing.add("ledger_lines", lines)), expected
    )
