"""Tests for amounts, dates, names and tax IDs. Corrupted names and tax IDs are synthetic."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from claimbook.functions.money import floor_at_zero, parse_amount, rounded_mean
from claimbook.functions.periods import DAY_FIRST_FORMATS, parse_date
from claimbook.functions.text import fold_accents, repair_encoding, trim_white_space
from claimbook.operators.registry import with_cnpj_check
from tests import brute_force
from tests.support import evaluate_column_function, create_df, misread, tax_id

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def check(spark, column_fn, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, column_fn, list(cases))))
        == cases
    )


def test_parse_amount_accepts_decimal_comma_and_rounds_half_up(spark):
    valid = {
        "12,5": "12.50",
        "-3,00": "-3.00",
        " +7.25 ": "7.25",
        "0,005": "0.01",
        "-0,004": "0.00",
        "1e3": "1000.00",
        "2,5E-1": "0.25",
        "0e99": "0.00",
        "9999999999999999,99": "9999999999999999.99",
    }
    invalid = [
        None,
        "",
        "abc",
        "NaN",
        "inf",
        "1.234,56",
        "12,34,56",
        "1 500,00",
        "1e16",
        "e",
    ]
    check(spark, parse_amount, {text: Decimal(value) for text, value in valid.items()})
    check(spark, parse_amount, dict.fromkeys(invalid))


def test_extreme_exponents_do_not_hang_or_crash(spark):
    check(
        spark,
        parse_amount,
        {"1e-999999999": 0, "1e2147483647": None, "-1E999999999": None},
    )


def test_parse_amount_accepts_thousands_separators_when_enabled(spark):
    cases = {"1.234,56": Decimal("1234.56"), "1.234": Decimal("1.23"), "1.2,3,4": None}
    check(
        spark,
        partial(parse_amount, thousands_separators=True),
        {**cases, "1.0,0e-999999999": 0},
    )


def test_invalid_and_negative_amounts_default_to_zero(spark):
    check(
        spark,
        lambda col: floor_at_zero(parse_amount(col)),
        {"-3": 0, "x": 0, None: 0, "3": 3},
    )


def test_parse_date_uses_first_format_yielding_valid_date(spark):
    april = [
        "2025-04-01",
        " 2025-04-01 10:00:00",
        "2025-04-01T10:00",
        "20250401",
        "2025/4/01",
    ]
    check(spark, parse_date, dict.fromkeys(april, date(2025, 4, 1)))
    check(
        spark,
        parse_date,
        {"01/04/2025": date(2025, 1, 4), "30/06/2025": date(2025, 6, 30)},
    )
    invalid = [
        None,
        "",
        "x",
        "2025",
        "2025-02-30",
        "31/04/2025",
        "0000-01-01",
        "2025-04-01 x",
    ]
    check(spark, parse_date, dict.fromkeys(invalid))


def test_date_formats_can_be_reordered_and_extended(spark):
    parse_day_first = partial(parse_date, forms=(*DAY_FIRST_FORMATS, "dd.MM.yyyy"))
    check(
        spark,
        parse_day_first,
        dict.fromkeys(["01/04/2025", "01.04.2025"], date(2025, 4, 1)),
    )
    check(spark, parse_day_first, {"6/30/2025": date(2025, 6, 30)})


def test_rounded_mean_avoids_double_rounding(spark):
    total = F.lit(Decimal("100.00"))
    means = [rounded_mean(total, F.lit(count)) for count in (20_001, 20_000, 0)]
    assert spark.range(1).select(*means).first() == (0, Decimal("0.01"), None)


def test_repair_encoding_preserves_non_mojibake_text(spark):
    check(
        spark,
        repair_encoding,
        {text: text for text in (None, "", "ALFA", "SAÚDE", "SAÃšDE")},
    )
    check(spark, repair_encoding, {misread(misread("Ú")): misread("Ú")})


@pytest.mark.parametrize("name", ["SAÚDE", "SAÃšDE"])
def test_strict_repair_encoding_raises_on_non_mojibake_text(spark, name):
    strict_repair = partial(repair_encoding, strict=True)
    check(spark, strict_repair, {misread(name): name, None: None})
    with pytest.raises(SparkRuntimeException, match="not UTF-8"):
        evaluate_column_function(spark, strict_repair, [name])


@few_examples
@given(st.lists(st.text(), min_size=40))
def test_repair_encoding_reverses_mojibake(spark, texts):
    assert (
        evaluate_column_function(spark, repair_encoding, list(map(misread, texts)))
        == texts
    )


def test_trim_removes_only_leading_and_trailing_whitespace(spark):
    texts = [f"{chr(code)}a {chr(code)}b{chr(code)}" for code in range(0x3001)]
    assert evaluate_column_function(spark, trim_white_space, texts) == [
        text.strip() for text in texts
    ]


def test_fold_accents_strips_accents_and_normalizes_case(spark):
    texts = ["SAÚDE", "SAU\N{COMBINING ACUTE ACCENT}DE", "Ação Ł ½", ""]
    assert evaluate_column_function(spark, fold_accents, texts) == list(
        map(brute_force.folded, texts)
    )
    assert evaluate_column_function(spark, fold_accents, [None]) == [None]


def get_cnpj_verdicts(spark, tax_ids) -> dict:
    validated_df = with_cnpj_check(create_df(spark, "cnpj string", zip(tax_ids)))
    return dict(validated_df.select("cnpj", "verdict").collect())


def test_invalid_cnpj_reports_first_failed_check(spark):
    cases = {
        "11.222.333/0001-81": "ok",
        "00000002000180": "ok",
        None: "missing",
        "": "length",
        "1000136": "length",
        "00000000000000": "all_equal",
        "11222333000171": "first_digit",
        "11222333000180": "second_digit",
    }
    assert get_cnpj_verdicts(spark, cases) == cases


@few_examples
@given(st.integers(1, 10**8 - 1), st.integers(1, 999))
def test_exactly_one_pair_of_check_digits_is_valid(spark, company, branch):
    valid_cnpj = tax_id(company, branch)
    candidates = [f"{valid_cnpj[:12]}{check_digits:02}" for check_digits in range(100)]
    verdicts = get_cnpj_verdicts(spark, candidates)
    assert [cnpj for cnpj in candidates if verdicts[cnpj] == "ok"] == [valid_cnpj]
