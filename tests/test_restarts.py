"""Tests for multi-batch input and failure recovery in incremental, streaming and staged jobs."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimbook import streaming
from claimbook.cli import main
from claimbook.plans import incremental, ingestion, portal_run
from claimbook.scaling.joins import Lookup
from claimbook.sources.merged import CommitLog, MergedTable
from claimbook.sources.stored import StoredTable
from claimbook.workspace import Workspace
from tests.expectations import assert_expected
from tests.odd_tables import land_edge_case_tables
from tests.support import (
    Landing,
    assert_rows_equal,
    entry,
    create_df,
    line,
    read_table_rows,
)

ONE_FILE_PER_BATCH = streaming.Pace(batch_bytes=1)

STREAM_INPUTS = {
    streaming.stream_quarterly_expenses: "ledger_lines",
    streaming.stream_distinct_lines: "ledger_lines",
    streaming.stream_insurer_report: "ledger_lines",
    streaming.stream_restatement_alerts: "ledger_lines",
    streaming.stream_late_arrivals: "ledger_lines",
    streaming.stream_registry_latest: "registry_snapshots",
    streaming.stream_ledger_files: "ledger_files",
    streaming.stream_archive_expenses: "filing_archives",
}
# For each job, the write counts (tables or markers) after which a failure is injected. The first
# job covers every failure point from its second batch onward.
FAILURE_POINTS = {
    incremental.merge_ledger_deliveries: (4, 5, 6, 7, 8, 9, 10),
    incremental.upsert_restated_filings: (4,),
    incremental.upsert_registry_snapshots: (7,),
    ingestion.backfill_all_archives: (2, 4, 6),
    streaming.stream_quarterly_expenses: (1, 2, 3, 4),
    streaming.stream_distinct_lines: (1, 4),
    streaming.stream_insurer_report: (1, 4),
    streaming.stream_restatement_alerts: (1, 4),
    streaming.stream_late_arrivals: (1, 2),
    streaming.stream_registry_latest: (1, 3),
    streaming.stream_ledger_files: (1, 2, 3),
    streaming.stream_archive_expenses: (1, 2),
}
SCENARIOS = [
    (job, writes) for job, points in FAILURE_POINTS.items() for writes in points
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    return land_edge_case_tables(Landing(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="module")
def stopped_after():
    """Yield a context manager that injects and expects a failure after N writes to a directory."""
    remaining_writes = {}

    def with_failure_injection(write):
        def wrapper(target, *args, **kwargs):
            result = write(target, *args, **kwargs)
            output_dir = getattr(target, "workspace", target).root
            remaining_writes[output_dir] = remaining_writes.get(output_dir, 0) - 1
            if remaining_writes[output_dir] == 0:
                raise RuntimeError("stopped by the test")
            return result

        return wrapper

    @contextmanager
    def fail_after(writes: int, output_dir: str):
        remaining_writes[output_dir] = writes
        with pytest.raises(Exception, match="stopped by the test"):
            yield

    with pytest.MonkeyPatch.context() as patch:
        for cls, method in (
            (StoredTable, "_write"),
            (Workspace, "save"),
            (Workspace, "touch"),
        ):
            patch.setattr(cls, method, with_failure_injection(getattr(cls, method)))
        yield fail_after


def check(job, data_dir: str, result_df) -> None:
    assert_expected(job.__name__, data_dir, result_df.columns, result_df.collect())


def get_modification_times(directory: Path) -> dict[Path, int]:
    mtimes = {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}
    assert mtimes
    return mtimes


@pytest.fixture(scope="module")
def resumed_runs(spark, odd_dir, stopped_after, tmp_path_factory):
    """Fail and restart all scenarios concurrently. Stream input is randomly split into thirds."""

    def fail_and_restart(job, writes: int, base_dir: Path):
        output = str(base_dir / "output")
        run = partial(job, spark, odd_dir, output)
        if table := STREAM_INPUTS.get(job):
            landing = Landing(base_dir / "landed")
            rows = read_table_rows(odd_dir, table)
            run = partial(job, spark, landing.path, output, ONE_FILE_PER_BATCH)
            random.Random(writes).shuffle(rows)
            landing.add(
                "insurer_registry", read_table_rows(odd_dir, "insurer_registry")
            )
            landing.add(table, rows[0::3])
            run()
            landing.add(table, rows[1::3])
            landing.add(table, rows[2::3])
        with stopped_after(writes, output):
            run()
        return run()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            scenario: pool.submit(
                fail_and_restart, *scenario, tmp_path_factory.mktemp("stopped")
            )
            for scenario in SCENARIOS
        }


@pytest.mark.parametrize(("job", "writes"), SCENARIOS)
def test_failed_job_resumes_without_data_loss_or_duplicates(
    resumed_runs, odd_dir, job, writes
):
    check(job, odd_dir, resumed_runs[job, writes].result())


def test_polling_stream_ingests_new_files_while_running(spark, landing, output):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not Path(output, "checkpoint", "commits", str(batch_id)).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    job = streaming.stream_quarterly_expenses
    pace = streaming.Pace(poll="200 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job, spark, landing.add("ledger_lines", [line()]), output, pace
        )
        try:
            wait_for_batch(0)
            landing.add("ledger_lines", [line(amount="5")])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(future.result(), [("000001", 2025, 1, 15, 2)])


def test_alert_is_retracted_when_rest_of_filing_arrives(spark, landing, output):
    restated_line = line(amount="4", file="b.csv", landed="2025-06-01")
    landing.add("ledger_lines", [line(amount="8"), restated_line])
    assert (
        streaming.stream_restatement_alerts(spark, landing.path, output)
        .first()
        .difference
        == -4
    )
    landing.add("ledger_lines", [restated_line])
    assert (
        streaming.stream_restatement_alerts(spark, landing.path, output).collect() == []
    )


@pytest.mark.parametrize(
    "job", [incremental.merge_ledger_deliveries, incremental.upsert_restated_filings]
)
def test_skips_processed_files_and_merges_late_file_without_rewrites(
    spark, landing, output, job
):
    job(spark, landing.add("ledger_lines", [line(), line(day="2023-01-01")]), output)
    before = get_modification_times(Path(output))
    check(job, landing.path, job(spark, landing.path, output))
    assert get_modification_times(Path(output)) == before

    landing.add(
        "ledger_lines",
        [line(day="2023-02-01", amount="1", file="z", landed="2024-01-01")],
    )
    check(job, landing.path, job(spark, landing.path, output))
    (first_part_dir,) = Path(output).glob("*/level_0_part_0")
    assert get_modification_times(first_part_dir).items() <= before.items()


@pytest.mark.parametrize(
    "job",
    [
        streaming.stream_quarterly_expenses,
        streaming.stream_distinct_lines,
        streaming.stream_insurer_report,
        streaming.stream_restatement_alerts,
        streaming.stream_registry_latest,
    ],
)
def test_single_insurer_batch_writes_only_affected_rows(spark, landing, output, job):
    def land_batch(keys: list[str], day: int) -> None:
        landing.add(
            "ledger_lines", [line(key, amount=str(day), file=str(day)) for key in keys]
        )
        landing.add(
            "registry_snapshots",
            [(*entry(key)[:4], date(2025, 1, day)) for key in keys],
        )

    keys = [str(i) for i in range(40)]
    land_batch(keys, 1)
    job(
        spark,
        landing.add("insurer_registry", [entry(key, key) for key in keys]),
        output,
    )
    before = get_modification_times(Path(output))
    land_batch(keys[:1], 2)
    check(job, landing.path, job(spark, landing.path, output))
    after = get_modification_times(Path(output))
    assert before.items() < after.items()
    assert sum(pq.read_metadata(file).num_rows for file in after.keys() - before) <= 2


def test_merged_table_compacts_parts_across_batches(spark, output):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    workspace = Workspace.open(spark, output)
    schema = "key string, total bigint"
    table = MergedTable(workspace, "totals", schema, "key", sum_by_key)
    log = CommitLog(workspace)
    for batch in range(18):
        batch_df = create_df(spark, schema, [("all", 2**batch), (str(batch), 1)])
        for _ in range(2):
            log.apply(str(batch), lambda: {table: batch_df})
    assert_rows_equal(
        table.read(), [("all", 2**18 - 1), *((str(batch), 1) for batch in range(18))]
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 4
    lookup_keys = Lookup(create_df(spark, "key string", [("3",), ("absent",)]), ["key"])
    assert_rows_equal(table.read_matching(lookup_keys), [("3", 1)])


def test_late_snapshot_does_not_overwrite_newer_records(spark, landing, output):
    job = incremental.upsert_registry_snapshots
    newer = date(2025, 1, 1)
    older = date(2024, 1, 1)
    for keys, name, day in ((["1"], "NEW", newer), (["1", "2", None], "OLD", older)):
        landing.add(
            "registry_snapshots", [(key, None, name, "SP", day) for key in keys]
        )
        job(spark, landing.path, output)
    before = get_modification_times(Path(output))
    check(job, landing.path, job(spark, landing.path, output))
    assert get_modification_times(Path(output)) == before
    assert_rows_equal(
        spark.read.parquet(f"{output}/keyless_rows"), [(None, None, "OLD", "SP", older)]
    )


def test_portal_run_skips_completed_stages_on_resume(
    spark, odd_dir, output, stopped_after
):
    run = partial(portal_run.portal_to_statistics, spark, odd_dir, output)
    with pytest.raises(ValueError, match="ingest first"):
        run("report")
    run("ingest")
    ingested_mtimes = get_modification_times(Path(output, "member_blocks"))
    with stopped_after(6, output):
        run()
    consolidated_mtimes = get_modification_times(Path(output, "consolidated"))

    check(portal_run.portal_to_statistics, odd_dir, run())
    assert get_modification_times(Path(output, "member_blocks")) == ingested_mtimes
    assert get_modification_times(Path(output, "consolidated")) == consolidated_mtimes
    skipped_df = spark.read.parquet(f"{output}/portals_without_registry")
    assert_rows_equal(
        skipped_df.select("portal_id", "outcome"),
        [(3, "no_link"), (4, "no_page"), (5, "no_page")],
    )

    published_mtimes = get_modification_times(Path(output, "warehouse"))
    run("report")
    run()
    assert (
        get_modification_times(Path(output, "warehouse")).items()
        > published_mtimes.items()
    )


def test_portal_run_recomputes_on_changed_input_and_serves_results(
    spark, landing, output, stopped_after, capsys
):
    job = portal_run.serve_portal_dashboards
    run = partial(job, spark, land_edge_case_tables(landing), output)
    first_portal = read_table_rows(landing.path, "portals")[0]
    with stopped_after(9, output):
        run()
    for portal_id in (6, 7):
        landing.add("portals", [(portal_id, *first_portal[1:])])
        dashboards_df = run()
        check(job, landing.path, dashboards_df)

    def run_cli(command: str) -> dict:
        assert main([command, output, "--portal", "7"]) == 0
        return json.loads(capsys.readouterr().out)

    dashboard = dashboards_df.filter("portal_id = 7").first()
    assert run_cli("search")["metadata"]["total"] == dashboard.insurers_total > 0
    assert run_cli("summary")["total_despesas"] == float(dashboard.total_despesas) > 0
    with pytest.raises(SystemExit, match="2"):
        main(["summary", output])
