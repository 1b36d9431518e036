"""Tests for pagination and JSON exports in the serving jobs."""

import json
from datetime import datetime
from pathlib import Path

from claimbook.operators import serving
from claimbook.plans.serving import insurer_directory_pages, search_insurers
from claimbook.scaling.numbering import number_rows
from tests.expectations import assert_expected
from tests.support import entry


def documents(directory: Path) -> list[dict]:
    lines = (
        line
        for file in directory.glob("*.json")
        for line in file.read_text().splitlines()
    )
    return list(map(json.loads, lines))


def test_search_responses_preserve_null_fields(spark, landing, output):
    landing.add("insurer_registry", [entry(uf=None, cnpj=None)])
    timestamp = datetime(2026, 3, 1)
    landing.add(
        "api_requests",
        [(page, timestamp, "search", "alf", page, None, None) for page in (0, 1)],
    )
    search_insurers(spark, landing.path, output)
    invalid, valid = sorted(
        documents(Path(output, "answers_json")), key=lambda d: d["request_id"]
    )
    assert (invalid["status"], invalid["metadata"]["total"], invalid["data"]) == (
        422,
        None,
        None,
    )
    assert valid["metadata"] == {"total": 1, "page": 1, "limit": 10}
    assert valid["data"] == [
        {"registro_ans": "000001", "cnpj": None, "razao_social": "ALFA", "uf": None}
    ]


def test_directory_pages_cover_all_insurers_in_order(spark, landing, output):
    names = [*"ABCDEF", None]
    landing.add(
        "insurer_registry", [entry(str(9 - i), name) for i, name in enumerate(names)]
    )
    insurer_directory_pages(spark, landing.path, output, page_size=3)
    pages = sorted(
        documents(Path(output, "pages_json")), key=lambda d: d["metadata"]["page"]
    )
    assert [page["metadata"] for page in pages] == [
        {"total": 7, "page": page_number, "limit": 3} for page_number in (1, 2, 3)
    ]
    assert [
        insurer["razao_social"] for page in pages for insurer in page["data"]
    ] == names


def test_broad_search_sorts_insurers_once_and_supports_deep_pagination(
    spark, landing, monkeypatch
):
    sorted_row_counts = []

    def number_rows_spy(df, *args):
        sorted_row_counts.append(df.count())
        return number_rows(df, *args)

    monkeypatch.setattr(serving, "number_rows", number_rows_spy)
    landing.add(
        "insurer_registry", [entry(str(i), f"SAUDE {i * 7919}") for i in range(1_000)]
    )
    broad = [
        (term + "%" * extra, 1, 10) for term in ("sau", "_") for extra in range(100)
    ]
    deep = [
        (term, page, 37)
        for term in ("", "1", "77", "_" * 15)
        for page in (2, 4, 13, 28, 29)
    ]
    timestamp = datetime(2026, 3, 1)
    landing.add(
        "api_requests",
        [(i, timestamp, "search", *req, None) for i, req in enumerate(broad + deep)],
    )
    responses_df = search_insurers(spark, landing.path)
    assert_expected(
        "search_insurers", landing.path, responses_df.columns, responses_df.collect()
    )
    assert sorted_row_counts == [1_000]
