"""Check physical plans for regressions that affect performance at scale but not results."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from claimbook.operators import discovery, serving
from claimbook.operators.claims import consolidate
from claimbook.operators.report import build_expense_report
from claimbook.plans import analytics, consolidation
from claimbook.plans.landed import LandingZone
from claimbook.sources import csv_files
from claimbook.sources.stored import StoredTable
from claimbook.sources.tables import SCHEMAS
from claimbook.workspace import Workspace, get_checkpoint_dir
from tests.support import create_df, line, session_settings, tax_id


@pytest.fixture
def landed(spark, data_root) -> LandingZone:
    return LandingZone(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_consolidation_prunes_columns_and_preaggregates_before_single_shuffle(
    landed, plan_of
):
    plan = plan_of(landed.totals())
    assert (
        "struct<reg_ans:string,data_ref:string,descricao:string,vl_saldo_final:string>"
        in plan
    )
    assert "IsNotNull(reg_ans)" in plan
    assert "partial_sum" in plan
    assert plan.count("hashpartitioning") == 1


def test_date_and_tax_id_expressions_are_evaluated_once_per_row(landed, plan_of):
    plan = plan_of(landed.report())
    assert plan.count(r"\d{4}-\d\d-\d\d") == 1
    assert plan.count("second_digit") == 1


def test_reports_links_and_csv_parsing_stay_in_the_jvm(landed, plan_of):
    links_df = discovery.resolve_links(
        discovery.page_links(landed.table("listing_pages"))
    )
    records_df = csv_files.parse_ledger_files(landed.table("ledger_files"))
    for df in (landed.statistics(), links_df, records_df):
        assert not re.search(
            "EvalPython|InArrow|InPandas|NestedLoop|Cartesian", plan_of(df)
        )


def test_rankings_and_first_pages_use_top_k_instead_of_global_sort(
    spark, landed, plan_of
):
    top_insurers_df = analytics.top_insurers(spark, landed.data_dir)
    for df in (top_insurers_df, serving.search_page(landed.insurers(), "a", page=3)):
        plan = plan_of(df)
        assert "TakeOrderedAndProject" in plan
        assert "rangepartitioning" not in plan


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, landed, plan_of):
    top_per_state_df = analytics.top_insurers_per_state(spark, landed.data_dir)
    for df in (
        top_per_state_df,
        discovery.select_latest_archives(landed.listed_archives()),
    ):
        assert re.search(r"row_number\(\), \d, Partial", plan_of(df))


def test_both_number_formats_are_consolidated_from_one_scan(spark, landed, plan_of):
    plan = plan_of(consolidation.consolidate_local_formats(spark, landed.data_dir))
    assert plan.count("ReadSchema") == 1


def test_subtotal_detection_avoids_joins_windows_and_collect_aggregates(
    spark, landed, plan_of
):
    plan = plan_of(consolidation.leaf_account_expenses(spark, landed.data_dir))
    assert not re.search("Join|Window|collect_", plan)


def test_report_uses_aqe_skew_join_for_hot_registry_key(
    spark, without_broadcasts, plan_of
):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast("string")
    registry_df = spark.range(0, 30_000, 1, 12).select(
        join_key.alias("registro_ans"),
        F.lit(tax_id(1)).alias("cnpj"),
        F.sha1(F.col("id").cast("string")).alias("razao_social"),
        F.lit("SP").alias("uf"),
    )
    totals_df = consolidate(
        create_df(spark, SCHEMAS["ledger_lines"], [line("0"), line("1")])
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, skew_settings):
        report_df = build_expense_report(totals_df, registry_df)
        assert len(report_df.collect()) == 10_001
        assert "skew=true" in plan_of(report_df)


def test_merge_reads_only_affected_quarter_partitions(spark, output, plan_of):
    schema = "value int, ano int, trimestre int"
    table = StoredTable(
        Workspace.open(spark, output), "totals", schema, ("ano", "trimestre")
    )
    table.replace(create_df(spark, schema, [(1, 2024, 4), (2, 2025, 1)]))
    affected_df = table.read_quarters_of(create_df(spark, schema, [(3, 2025, 1)]))
    assert re.search(r"PartitionFilters: \[.*ano.*trimestre", plan_of(affected_df))
    assert affected_df.collect() == [(2, 2025, 1)]


def test_checkpoint_dir_is_required_on_cluster():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert (
        [get_checkpoint_dir(configured_session)]
        == checkpoint_dirs
        == ["hdfs:///shared"]
    )


def test_checkpoint_dir_is_optional_in_local_mode():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    ] == checkpoint_dirs
    assert Path(checkpoint_dirs[0]).is_dir()
