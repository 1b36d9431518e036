"""Tests for CSV files, archives and raw folders. All contents, including corrupt data, are synthetic."""

import random
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimbook.operators.ingestion import filter_selected_files
from claimbook.plans.ingestion import (
    backfill_all_archives,
    expand_archives,
    ingest_latest_filings,
)
from claimbook.plans.raw_files import consolidate_ledger_files, read_ledger_files
from claimbook.sources import csv_files, folders
from claimbook.sources.archives import extract_ledger_blocks, parse_archives, unpack
from claimbook.sources.csv_files import LEDGER_LAYOUT, filter_accepted_records
from claimbook.sources.raw_folder import with_raw_paths
from tests import brute_force
from tests.odd_tables import HEADER, LEDGER_FILES, land_edge_case_tables
from tests.support import (
    assert_rows_equal,
    create_df,
    session_settings,
    read_table_rows,
    create_zip,
)

FILES = "file_path string, file_bytes binary"
ARCHIVES = "file_url string, file_bytes binary"


def generate_random_files(num_files: int, num_tokens: int) -> list[tuple[str, bytes]]:
    rng = random.Random(3)
    tokens = [
        b";",
        b";",
        b"\n",
        b"\r\n",
        b'"',
        b'""',
        b"a",
        b"NA",
        b"\xc9",
        b" ",
        b'"x;\ny"',
    ]
    prefixes = [b"", b"\xef\xbb\xbf", b"\r\n\n", b'\xef\xbb\xbf"x\n";']
    bodies = [b"".join(rng.choices(tokens, k=num_tokens)) for _ in range(num_files)]
    return [
        (f"{i}.csv", rng.choice(prefixes) + HEADER + b"\n" + body)
        for i, body in enumerate(bodies)
    ]


def expected_records(files) -> list[tuple]:
    parsed = (
        (name, brute_force.parse_ledger_records(content)) for name, content in files
    )
    return [
        (name, *record) for name, result in parsed if result for record in result[0]
    ]


def test_parser_matches_csv_module_on_random_files(spark):
    files = generate_random_files(400, 30)
    parsed_df = csv_files.parse_ledger_files(create_df(spark, FILES, files))
    assert_rows_equal(filter_accepted_records(parsed_df), expected_records(files))


@pytest.mark.parametrize("block_bytes", [1, 16, 10**6])
def test_archive_member_parsing_is_independent_of_block_size(spark, block_bytes):
    files = generate_random_files(60, 120)
    blocks_df = unpack(
        create_df(spark, ARCHIVES, [("a.zip", create_zip(*files))]),
        block_bytes=block_bytes,
    )
    parsed_df = csv_files.parse_blocks(extract_ledger_blocks(blocks_df), LEDGER_LAYOUT)
    assert_rows_equal(
        filter_accepted_records(parsed_df).drop("file_url", "sha256"),
        expected_records(files),
    )


def test_large_file_is_parsed_by_multiple_tasks(spark):
    records = b"".join(b'2025-01-01;%d;"a\n""b"";c";1\r\n' % i for i in range(30_000))
    files = [("large.csv", HEADER + b"\n" + records + b';;"' + b'x""' * 10**5 + b'"')]
    parsed_df = filter_accepted_records(
        csv_files.parse_ledger_files(create_df(spark, FILES, files))
    )
    expected = expected_records([("large.csv", HEADER + b"\n" + records)])
    assert_rows_equal(parsed_df.filter("reg_ans is not null"), expected)
    assert parsed_df.filter("reg_ans is null").first().descricao == 'x"' * 10**5
    assert parsed_df.select(F.spark_partition_id()).distinct().count() > 1


def test_large_file_or_member_is_repartitioned_regardless_of_input_partition_count(
    spark,
):
    large_csv = HEADER + b"".join(
        b'\n2025-01-01;%d;"a\nb";1' % i for i in range(60_000)
    )
    files = [("large.csv", large_csv), ("small.csv", LEDGER_FILES[0])]
    archives = [(name, create_zip((name, content))) for name, content in files]
    num_partitions = 4 * spark.sparkContext.defaultParallelism
    for parsed_df in (
        csv_files.parse_ledger_files(
            create_df(spark, FILES, files).repartition(num_partitions)
        ),
        parse_archives(
            create_df(spark, ARCHIVES, archives).repartition(num_partitions)
        ),
    ):
        records_df = filter_accepted_records(parsed_df).drop("file_url", "sha256")
        rows = records_df.select("*", F.spark_partition_id()).collect()
        assert_rows_equal([row[:-1] for row in rows], expected_records(files))
        assert len({row[-1] for row in rows if row[0] == "large.csv"}) > 2


@pytest.mark.parametrize(
    ("start", "filler", "problem"),
    [
        (HEADER + b'\n1;"', b"a;b\n", "ends_inside_quotes"),
        (b"", b"abcd", "endless_header"),
    ],
)
def test_block_size_is_bounded_for_large_member_without_record_terminators(
    spark, start, filler, problem
):
    content = start + filler * 25 * 2**20
    archives_df = create_df(
        spark, ARCHIVES, [("a.zip", create_zip(("a.csv", content)))]
    )
    block_size = F.length("content")
    max_block_size, *size_and_hash = (
        unpack(archives_df)
        .agg(F.max(block_size), F.sum(block_size), F.max("sha256"))
        .first()
    )
    assert max_block_size <= 2**20 and tuple(size_and_hash) == brute_force.digest(
        content
    )
    assert_rows_equal(parse_archives(archives_df).select("problem"), [(problem,)])


def test_unselected_archives_are_filtered_before_shuffle(spark, without_broadcasts):
    archives_df = spark.range(50).select(
        F.col("id").cast("string").alias("file_url"),
        F.unhex(F.hex("id")).alias("file_bytes"),
    )
    selected_df = filter_selected_files(archives_df.limit(2), archives_df)
    plan = selected_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange hashpartitioning(file_url") < plan.index("_bits")
    assert selected_df.count() == 2


def test_rejected_files_and_records_are_quarantined_with_reasons(
    spark, landing, output
):
    data_dir = land_edge_case_tables(landing)
    expected = [
        ("file 3.csv", "too_many_fields", "2025-01-01;000003;EVENTOS;4;surplus"),
        ("file 4.csv", "too_many_fields", ";;;;"),
        ("file 5.csv", "ends_inside_quotes", None),
        ("file 7.csv", "missing_columns: REG_ANS", None),
        ("file 8.csv", "ends_inside_quotes", None),
        ("file 9.csv", "empty_file", None),
    ]
    read_ledger_files(spark, data_dir, output)
    consolidate_ledger_files(spark, data_dir, output)
    for table in ("records/status=quarantined", "rejected"):
        rejected_df = spark.read.parquet(f"{output}/{table}")
        assert_rows_equal(
            rejected_df.select("file_path", "problem", "record"), expected
        )


def assert_folder_read_matches_table_read(
    spark, folder: Path, files, split_bytes: int
) -> None:
    for name, content in files:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        parsed_df = folders.read_csv_folder(spark, str(folder), LEDGER_LAYOUT)
    assert_rows_equal(
        parsed_df,
        csv_files.parse_ledger_files(create_df(spark, FILES, files)).collect(),
    )


@pytest.mark.parametrize("split_bytes", [5, 64, 10**6])
def test_folder_read_matches_landing_table_for_any_split_size(
    spark, tmp_path, split_bytes
):
    files = [(f"a +%20{i}.csv", content) for i, content in enumerate(LEDGER_FILES)]
    files += [
        (name, LEDGER_FILES[0]) for name in ("sub/ignored.csv", "c.txt", "_b.csv")
    ]
    files += [("empty.csv", b""), *generate_random_files(60, 120)]
    assert_folder_read_matches_table_read(
        spark, tmp_path / "raw files", files, split_bytes
    )


def test_sample_files_produce_same_rows_and_rejections_from_disk(
    spark, data_root, tmp_path
):
    files = [row[:2] for row in read_table_rows(data_root / "sf0.01", "ledger_files")]
    assert_folder_read_matches_table_read(spark, tmp_path, files, 16 * 1024)


def test_archive_truncated_after_uncompressed_nested_archive_is_unreadable(
    spark, landing, output
):
    inner_zip = create_zip(("inner.csv", b"x"))
    outer_zip = create_zip(
        ("inner.zip", inner_zip), ("last.txt", b"y" * 50), method=zipfile.ZIP_STORED
    )
    truncated_zip = outer_zip[: outer_zip.index(b"yyy")]
    members_df = expand_archives(
        spark,
        landing.add("filing_archives", [("a", outer_zip), ("b", truncated_zip)]),
        output,
    )
    assert_rows_equal(
        members_df.select("file_url", "member_name", "readable"),
        [("a", "inner.zip", True), ("a", "last.txt", True), ("b", "", False)],
    )
    stored_df = spark.read.parquet(f"{output}/members").filter(
        "member_name = 'inner.zip'"
    )
    assert stored_df.first().content == inner_zip
    assert_rows_equal(
        spark.read.parquet(f"{output}/unreadable_archives"),
        [("b", "The archive is cut short")],
    )


def test_member_paths_prevent_traversal_and_collisions(spark, tmp_path):
    safe_names = [
        "LEIAME",
        "v1.0/a.csv",
        "x/relatório 1T.csv",
        "100%.csv",
        "a/b.csv",
        "a.csv/b",
    ]
    edge_case_names = [
        "a",
        "a.csv",
        "../x.csv",
        "/x.csv",
        "..",
        ".",
        "",
        "a//b",
        "..\\x.csv",
        "c:/x.csv",
    ]
    edge_case_names += [
        "%2E%2E/x.csv",
        "é" * 300 + ".csv",
        "é" * 301 + ".csv",
        "a~0123456789abcdef",
    ]
    schema = "portal_id bigint, member_name string, sha256 string"
    members_df = create_df(
        spark, schema, [(1, name, "") for name in safe_names + edge_case_names]
    )
    for row in with_raw_paths(members_df).collect():
        path = tmp_path / row.raw_path
        assert (tmp_path / row.raw_dir).resolve() in path.resolve().parents
        assert (
            row.member_name not in safe_names
            or row.raw_path == f"{row.raw_dir}/{row.member_name}"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.touch(exist_ok=False)


def test_ingestion_writes_one_raw_folder_per_portal_and_is_idempotent(
    spark, landing, tmp_path
):
    data_dir = land_edge_case_tables(landing)
    output = tmp_path / "out put"

    def ingest_and_verify(num_archives: int) -> set[str]:
        members_df = ingest_latest_filings(spark, data_dir, str(output), num_archives)
        folder_by_portal = dict(
            spark.read.parquet(str(output / "raw_folders")).collect()
        )
        files_on_disk = [
            (
                portal_id,
                str(file.relative_to(output)),
                *brute_force.digest(file.read_bytes()),
            )
            for portal_id, folder in folder_by_portal.items()
            for file in filter(Path.is_file, (output / folder).rglob("*"))
        ]
        stored_df = spark.read.parquet(str(output / "raw_members"))
        assert_rows_equal(
            stored_df.select("portal_id", "raw_path", "size_bytes", "sha256"),
            files_on_disk,
        )
        assert_rows_equal(stored_df.select(*members_df.columns), members_df.collect())
        return set(folder_by_portal.values())

    reference = brute_force.BruteForce(data_dir)
    initial_folders = ingest_and_verify(3)
    assert ingest_and_verify(1) != initial_folders
    assert ingest_and_verify(3) == initial_folders
    skipped_df = spark.read.parquet(str(output / "skipped_archives"))
    reasons_df = skipped_df.select("portal_id", F.left("reason", F.lit(5)))
    assert_rows_equal(reasons_df, [(1, "Bad C"), (2, "Never"), (3, "Never")])
    expected_counts = [
        (row[0], *row[4:]) for row in reference.ingestion_run_summary() if row[4]
    ]
    assert_rows_equal(
        spark.read.parquet(str(output / "member_counts")), expected_counts
    )


def test_backfill_rerun_adds_new_archives_without_double_counting(
    spark, landing, output
):
    data_dir = land_edge_case_tables(landing)
    initial_rows = backfill_all_archives(spark, data_dir, output).collect()
    log_paths = [f"{output}/{name}" for name in ("rejected", "processed_archives")]
    rejected, processed = (spark.read.parquet(path).collect() for path in log_paths)
    assert_rows_equal(backfill_all_archives(spark, data_dir, output), initial_rows)
    assert_rows_equal(spark.read.parquet(log_paths[0]), rejected)
    assert_rows_equal(spark.read.parquet(log_paths[1]), processed)
    assert rejected and len({row.batch_no for row in processed}) > 1

    late_archive = create_zip(
        ("late.csv", LEDGER_FILES[1]), ("republished.csv", LEDGER_FILES[0])
    )
    landing.add("filing_archives", [("https://two.example/f/2025/d.zip", late_archive)])
    expected = list(brute_force.BruteForce(data_dir).backfill_all_archives())
    assert len(expected) > len(initial_rows)
    assert_rows_equal(backfill_all_archives(spark, data_dir, output), expected)
    assert Path(output, "totals", "ano=2025", "trimestre=2").is_dir()
