"""End-to-end tests on a small synthetic dataset with hand-calculated expected results."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from claimbook.cli import main
from claimbook.operators import rankings, serving
from claimbook.plans.folder_run import archives_to_rankings, publish_folder
from claimbook.sources.published import INSURERS, STATISTICS
from tests.support import assert_rows_equal, entry, line, create_zip

LEDGER_CSV = """\
DATA;REG_ANS;DESCRICAO;VL_SALDO_FINAL
2025-01-01;000001;EVENTOS INDENIZÁVEIS;60,00
2025-01-01;000001;Sinistros a liquidar;40,00
2025-04-01;000001;eventos conhecidos;200,00
2025-07-01;000001;EVENTOS;300,00
2025-07-01;000001;EVENTOS;-50,00
2025-07-01;000001;RECEITAS;999,00
2025-07-01;000001;;999,00
sem data;000001;EVENTOS;999,00
2025-01-01;;EVENTOS;999,00
2025-01-01;000002;SINISTROS;1000,50
2025-01-01;000003;EVENTOS;80,00
2025-04-01;000003;EVENTOS;1.234,56
2025-01-01;000004;EVENTOS;70,00
2025-01-01;000005;EVENTOS;30,00
2025-01-01;000009;EVENTOS;10,00
"""
REGISTRY_CSV = """\
REGISTRO_OPERADORA;CNPJ;Razao_Social;UF
000001;11222333000181;ALFA SAÚDE;SP
000002;00000001000136;BETA ODONTO;RJ
000003;11444777000161;GAMA MÉDICA;SP
000004;11222333000180;DELTA;MG
000005;00000002000180;ÉPSILON;
"""
EXPECTED_CONSOLIDATED_CSV = """\
REG_ANS,Ano,Trimestre,Valor Despesas
000001,2025,1,100.00
000001,2025,2,200.00
000001,2025,3,300.00
000002,2025,1,1000.50
000003,2025,1,80.00
000003,2025,2,0.00
000004,2025,1,70.00
000005,2025,1,30.00
000009,2025,1,10.00
"""
EXPECTED_REPORT_CSV = """\
\N{BYTE ORDER MARK}Razao_Social,UF,Total_Despesas,Media_Trimestral,Desvio_Padrao
BETA ODONTO,RJ,1000.50,1000.50,0.00
ALFA SAÚDE,SP,600.00,200.00,100.00
GAMA MÉDICA,SP,80.00,40.00,56.57
"""


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> tuple[str, str]:
    raw = tmp_path_factory.mktemp("raw")
    registry = tmp_path_factory.mktemp("registry") / "r.csv"
    (raw / "ledger.csv").write_text(LEDGER_CSV, "latin-1")
    registry.write_text(REGISTRY_CSV, "utf-8")
    return str(raw), str(registry)


@pytest.fixture(scope="module")
def warehouse(spark, inputs, tmp_path_factory):
    return publish_folder(spark, *inputs, str(tmp_path_factory.mktemp("published")))


def read_exported_csv(root: str, name: str) -> str:
    return "".join(
        file.read_text("utf-8") for file in sorted(Path(root, name).glob("*.csv"))
    )


def get_insurer_short_names(page) -> list[str]:
    return [insurer.razao_social.split()[0] for insurer in page.data]


def test_csv_exports_match_expected(warehouse):
    assert (
        read_exported_csv(warehouse.workspace.root, "consolidated_csv")
        == EXPECTED_CONSOLIDATED_CSV
    )
    assert (
        read_exported_csv(warehouse.workspace.root, "report_csv") == EXPECTED_REPORT_CSV
    )


def test_rankings(warehouse):
    statistics_df = warehouse.read(STATISTICS)
    assert_rows_equal(
        rankings.largest_insurers(statistics_df).select("place", "razao_social"),
        [(1, "BETA ODONTO"), (2, "ALFA SAÚDE"), (3, "GAMA MÉDICA")],
    )
    assert_rows_equal(
        rankings.largest_states(statistics_df),
        [(1, "RJ", Decimal("1000.50"), Decimal("1000.50"), 1), (2, "SP", 680, 340, 2)],
    )
    assert_rows_equal(
        rankings.above_average_deviation(statistics_df).select("place", "razao_social"),
        [(1, "ALFA SAÚDE"), (2, "GAMA MÉDICA")],
    )


@pytest.mark.parametrize(
    ("page", "names"),
    [
        (1, ["ALFA", "BETA"]),
        (2, ["DELTA", "GAMA"]),
        (3, ["ÉPSILON"]),
        (4, []),
        (2 * 10**9, []),
    ],
)
def test_every_page_includes_total_count(warehouse, page, names):
    response = serving.search_page(warehouse.read(INSURERS), page=page, limit=2).first()
    assert (response.metadata, get_insurer_short_names(response)) == (
        (5, page, 2),
        names,
    )


@pytest.mark.parametrize(
    ("term", "names"),
    [
        ("saÚde", ["ALFA"]),
        ("saúde", []),
        ("11222333", ["ALFA", "DELTA"]),
        ("_ELTA", ["DELTA"]),
        ("%", ["ALFA", "BETA", "DELTA", "GAMA", "ÉPSILON"]),
    ],
)
def test_search_ignores_ascii_case_and_supports_wildcards(warehouse, term, names):
    assert (
        get_insurer_short_names(
            serving.search_page(warehouse.read(INSURERS), term).first()
        )
        == names
    )


def test_cli_queries_published_tables(warehouse, capsys):
    def run_cli(command: str, *args: str):
        assert main([command, warehouse.workspace.root, *args]) == 0
        return json.loads(capsys.readouterr().out)

    summary = run_cli("summary")
    assert (summary["total_despesas"], summary["media_geral"]) == (1680.50, 560.17)
    assert summary["top_5_operadoras"][0] == {
        "razao_social": "BETA ODONTO",
        "total_despesas": 1000.5,
    }
    assert run_cli("lookup", "11222333000180")["razao_social"] == "DELTA"
    assert run_cli("search", "psilon", "--limit", "1") == {
        "metadata": {"total": 1, "page": 1, "limit": 1},
        "data": [
            {
                "registro_ans": "000005",
                "cnpj": "00000002000180",
                "razao_social": "ÉPSILON",
                "uf": None,
            }
        ],
    }
    assert main(["lookup", warehouse.workspace.root, "000001"]) == 1


@pytest.mark.parametrize(
    "arguments", [["--page", "0"], ["--limit", "0"], ["--limit", "101"]]
)
def test_invalid_pagination_exits_with_usage_error(warehouse, arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["search", warehouse.workspace.root, *arguments])


def test_zip_input_produces_all_three_rankings(spark, inputs, output, tmp_path, capsys):
    (tmp_path / "1T.ZIP").write_bytes(
        create_zip(("ledger.csv", LEDGER_CSV.encode("latin-1")))
    )
    (tmp_path / "2T.zip").write_bytes(b"a made-up error page")
    assert main(["publish-folder", str(tmp_path), inputs[1], output, "--zipped"]) == 0
    assert read_exported_csv(output, "report_csv") == EXPECTED_REPORT_CSV
    assert spark.read.parquet(f"{output}/rejected").count() == 1

    def get_ranked_states(name: str) -> list[str]:
        capsys.readouterr()
        assert main(["ranking", output, name]) == 0
        return [json.loads(row)["uf"] for row in capsys.readouterr().out.splitlines()]

    assert list(map(get_ranked_states, rankings.RANKINGS)) == [
        ["RJ", "SP", "SP"],
        ["RJ", "SP"],
        ["SP", "SP"],
    ]


def test_archive_rankings_match_for_directory_and_table_sources(
    spark, landing, output, tmp_path
):
    zip_bytes = create_zip(("ledger.csv", LEDGER_CSV.encode("latin-1")))
    (tmp_path / "a.zip").write_bytes(zip_bytes)
    landing.add("filing_archives", [("a.zip", zip_bytes)])
    landing.add("insurer_registry", [entry(), entry("000002", "BETA")])
    table_rows = archives_to_rankings(spark, landing.path, output).collect()
    directory_df = archives_to_rankings(
        spark, landing.path, output, archive_dir=str(tmp_path)
    )
    assert_rows_equal(directory_df, table_rows)
    assert len(table_rows) == 4


def test_invalid_registry_fails_without_publishing(spark, inputs, output):
    with pytest.raises(ValueError, match="no registry records"):
        publish_folder(spark, inputs[0], f"{inputs[0]}/ledger.csv", output)
    assert not Path(output, "warehouse").exists()


def test_cli_runs_job_with_parameters(spark, landing, output):
    landing.add("ledger_lines", [line(), line("000002", amount="20")])
    landing.add("insurer_registry", [entry(), entry("000002", "BETA")])
    assert main(["run", "top_insurers", landing.path, output, "--set", "count=1"]) == 0
    assert_rows_equal(spark.read.parquet(f"{output}/result"), [(1, "BETA", "SP", 20)])


def test_cli_passes_claim_rules_to_job(spark, landing, output):
    landing.add(
        "ledger_lines", [line(amount="1.234,56", description="Glosas (a.b)"), line()]
    )
    rules = 'rules={"keywords": ["GLOSAS (A.B)"], "thousands_separators": true}'
    assert (
        main(
            ["run", "consolidate_claim_expenses", landing.path, output, "--set", rules]
        )
        == 0
    )
    assert read_exported_csv(output, "consolidated_csv").splitlines()[1:] == [
        "000001,2025,1,1234.56"
    ]
