"""Parse raw ledger and registry files from a binary column into records with string fields.

Files are first split into record-aligned blocks, so that a large file can be parsed in parallel.
Each block row identifies its file and has ``header``, ``problem``, ``block_no`` and ``body``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.functions import delimited
from claimbook.functions.text import repair_encoding, trim_white_space
from claimbook.scaling.evaluation import (
    ensure_parallelism,
    with_pushdown_barrier,
    repartition_by_keys,
)

RECORDS_PER_BLOCK = 2_500
_SINGLE_BLOCK_BYTES = 100 * RECORDS_PER_BLOCK

ENDS_INSIDE_QUOTES = "ends_inside_quotes"


@dataclass(frozen=True)
class Layout:
    """A file's required columns, each with its accepted header names in order of preference."""

    columns: Mapping[str, Sequence[str]]
    trim_headings: bool = False

    def positions(self, header_names: Column) -> dict[str, Column]:
        """Return each column's 1-based position in ``header_names``, or null if it is missing."""
        return {
            column: F.coalesce(
                *(
                    F.nullifzero(F.array_position(header_names, alias))
                    for alias in aliases
                )
            )
            for column, aliases in self.columns.items()
        }

    def missing(self, header_names: Column) -> Column:
        """Return the missing required header names as a comma-separated string."""
        missing_names = [
            F.when(position.isNull(), self.columns[column][0])
            for column, position in self.positions(header_names).items()
        ]
        return F.concat_ws(",", *missing_names)


# Header names used in the regulator's files.
LEDGER_LAYOUT = Layout(
    {
        "data_ref": ("DATA",),
        "reg_ans": ("REG_ANS",),
        "descricao": ("DESCRICAO",),
        "vl_saldo_final": ("VL_SALDO_FINAL",),
    }
)
REGISTRY_LAYOUT = Layout(
    {
        "registro_ans": ("REGISTRO_OPERADORA", "Registro_ANS"),
        "cnpj": ("CNPJ",),
        "razao_social": ("Razao_Social",),
        "uf": ("UF",),
    },
    trim_headings=True,
)


def is_ledger_path(path: Column) -> Column:
    """Check whether ``path`` is a ledger file: top-level and ending in lowercase ``.csv``."""
    return path.endswith(".csv") & ~path.contains("/")


def parse_ledger_files(files_df: DataFrame) -> DataFrame:
    """Parse the ledger files in ``files_df`` (``file_path``, ``file_bytes``)."""
    ledger_files_df = files_df.filter(is_ledger_path(F.col("file_path")))
    return parse_blocks(
        split_files_into_blocks(ledger_files_df, "file_path", files_df), LEDGER_LAYOUT
    )


def parse_registry_files(
    files_df: DataFrame, scan: DataFrame | None = None
) -> DataFrame:
    """Parse registry downloads (``file_url``, ``file_bytes``) and fix misencoded company names."""
    records_df = parse_blocks(
        split_files_into_blocks(files_df, "file_url", scan), REGISTRY_LAYOUT
    )
    return records_df.withColumn("razao_social", repair_encoding(F.col("razao_social")))


def split_files_into_blocks(
    files_df: DataFrame, id_col: str, scan: DataFrame | None = None
) -> DataFrame:
    """Split each file, identified by ``id_col``, into one or more blocks.

    A small file is one block, parsed where it is read. A large file's blocks are repartitioned.
    ``scan`` is the source table that ``files_df`` was filtered from, if any.
    """
    text, body = F.col("text"), F.col("body")

    def decode_and_validate(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "text", delimited.decode_latin_1(F.col("file_bytes"))
        ).select(
            id_col,
            delimited.extract_header(text).alias("header"),
            F.when(text.isNull(), "not_downloaded")
            .when(delimited.ends_inside_quotes(text), ENDS_INSIDE_QUOTES)
            .alias("problem"),
            delimited.strip_header(text).alias("body"),
        )

    is_large = F.zeroifnull(F.length("file_bytes")) > _SINGLE_BLOCK_BYTES
    small_df = decode_and_validate(
        ensure_parallelism(files_df.filter(~is_large), id_col, scan=scan)
    )
    blocks = F.when(
        F.col("problem").isNull(),
        delimited.split_record_blocks(body, RECORDS_PER_BLOCK),
    )
    exploded_blocks = F.posexplode_outer(blocks).alias("block_no", "body")
    large_df = decode_and_validate(files_df.filter(is_large)).select(
        id_col, "header", "problem", exploded_blocks
    )
    repartitioned_df = repartition_by_keys(
        large_df.fillna({"block_no": 0}), id_col, "block_no"
    )
    return repartitioned_df.unionByName(small_df.withColumn("block_no", F.lit(0)))


def parse_blocks(blocks_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse blocks into one row per record, plus one row per rejected file.

    Columns are resolved by header name for each file. ``problem`` is null for accepted records;
    a rejected record has null values and keeps its raw text in ``record``.
    """
    problem = F.col("problem")
    record = F.col("record")
    block_records = F.when(problem.isNull(), delimited.split_records(F.col("body")))
    records_df = (
        bind_columns(blocks_df, layout)
        .withColumn("record", F.explode_outer(block_records))
        .filter(record.isNotNull() | (problem.isNotNull() & (F.col("block_no") == 0)))
    )
    return parse_records(records_df.drop("block_no", "body"), layout)


def bind_columns(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Resolve each ``header`` into ``width`` and ``positions``, setting ``problem`` if invalid."""
    parsed_names = delimited.parse_header_names(F.col("header"))
    if layout.trim_headings:
        parsed_names = F.transform(parsed_names, trim_white_space)
    header_names = F.col("headings")
    missing_names = layout.missing(header_names)
    positions = [
        (position - 1).cast("int").alias(column)
        for column, position in layout.positions(header_names).items()
    ]
    return with_pushdown_barrier(
        files_df.withColumn("headings", parsed_names),
        width=F.array_size(header_names),
        positions=F.struct(*positions),
        problem=F.coalesce(
            "problem",
            F.when(F.col("header") == "", "empty_file"),
            F.when(
                missing_names != "", F.concat(F.lit("missing_columns: "), missing_names)
            ),
        ),
    ).drop("header", "headings")


def parse_records(records_df: DataFrame, layout: Layout) -> DataFrame:
    """Split each ``record`` into the layout's columns, using positions from ``bind_columns``."""
    internal_cols = ("problem", "width", "positions", "record")
    id_cols = [name for name in records_df.columns if name not in internal_cols]
    fields = F.col("fields")
    has_extra_fields = F.array_size(fields) > F.col("width")
    problem = F.coalesce("problem", F.when(has_extra_fields, "too_many_fields"))
    quoted_df = records_df.withColumn(
        "fields", delimited.split_fields(F.col("record"))
    ).select(
        *id_cols,
        *(
            F.when(problem.isNull(), F.get(fields, F.col("positions")[column])).alias(
                column
            )
            for column in layout.columns
        ),
        problem.alias("problem"),
        "record",
    )
    unquoted_df = with_pushdown_barrier(
        quoted_df,
        **{column: delimited.unquote(F.col(column)) for column in layout.columns},
        problem=F.col("problem"),
        record=F.when(F.col("problem").isNotNull(), F.col("record")),
    )
    return unquoted_df.withColumns(
        {column: delimited.null_if_missing(F.col(column)) for column in layout.columns}
    )


def filter_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that parsed without errors."""
    return parsed_df.filter(F.col("problem").isNull()).drop("problem", "record")


def get_rejections(parsed_df: DataFrame, *id_cols: str) -> DataFrame:
    """Return rejected files and records with reasons; ``record`` is null for a rejected file."""
    return parsed_df.filter(F.col("problem").isNotNull()).select(
        *id_cols, "problem", "record"
    )


def summarize_header_layouts(files_df: DataFrame) -> DataFrame:
    """Summarize each header layout: file count, landing time range and missing ledger columns."""
    header = delimited.extract_header(delimited.decode_latin_1(F.col("file_bytes")))
    header_names = F.col("headings")
    return (
        files_df.select("landed_at", header.alias("header"))
        .withColumn("headings", delimited.parse_header_names(F.col("header")))
        .groupBy(F.array_join(header_names, ";").alias("layout"))
        .agg(
            F.count("*").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.max(LEDGER_LAYOUT.missing(header_names)).alias("missing_columns"),
        )
    )
