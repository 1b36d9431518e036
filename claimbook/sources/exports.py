"""CSV and JSON exports. Each is a folder of part files that overwrites the previous export."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimbook.workspace import Workspace

CONSOLIDATED_CSV = "consolidated_csv"
REPORT_CSV = "report_csv"

# Header names for the two CSV deliverables.
CONSOLIDATED_HEADER = {
    "reg_ans": "REG_ANS",
    "ano": "Ano",
    "trimestre": "Trimestre",
    "valor_despesas": "Valor Despesas",
}
REPORT_HEADER = {
    "razao_social": "Razao_Social",
    "uf": "UF",
    "total_despesas": "Total_Despesas",
    "media_trimestral": "Media_Trimestral",
    "desvio_padrao": "Desvio_Padrao",
}

CONSOLIDATED_SCHEMA = (
    "reg_ans string, ano int, trimestre int, valor_despesas decimal(18,2)"
)
# Higher precision than the published table, so an overflow is reported instead of failing the read.
STAGED_REPORT_SCHEMA = (
    "razao_social string, uf string, total_despesas decimal(38,2), "
    "media_trimestral decimal(38,2), desvio_padrao decimal(38,2)"
)

_BYTE_ORDER_MARK = "\ufeff"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    "mode": "FAILFAST",
    "multiLine": True,
    # Null is written as an empty field and an empty string as "". The reader distinguishes them
    # only with a different null sentinel; this one uses Unicode noncharacters.
    "nullValue": "\ufdd0null\ufdd1",
    # The default for this option would drop U+0000 from quoted values.
    "charToEscapeQuoteEscaping": '"',
}


def write_csv(
    df: DataFrame,
    path: str,
    header_mapping: Mapping[str, str] | None = None,
    byte_order_mark: bool = False,
) -> None:
    """Write UTF-8 CSV that round-trips losslessly. Part files preserve row order."""
    header_names = [(header_mapping or {}).get(name, name) for name in df.columns]
    if byte_order_mark:
        header_names[0] = _BYTE_ORDER_MARK + header_names[0]
    df.toDF(*header_names).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export by column position; a malformed record fails the job."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **_READ_OPTIONS).csv(path)


def export_consolidated(
    totals_df: DataFrame, workspace: Workspace, ordered: bool = True
) -> DataFrame:
    """Write quarterly totals, sorted by key if ``ordered``, and read them back."""
    output_df = (
        totals_df.orderBy("reg_ans", "ano", "trimestre") if ordered else totals_df
    )
    write_csv(output_df, workspace.path(CONSOLIDATED_CSV), CONSOLIDATED_HEADER)
    return read_consolidated(workspace)


def read_consolidated(workspace: Workspace) -> DataFrame:
    """Read exported totals, preserving leading zeros in their keys."""
    return read_csv(
        workspace.spark, workspace.path(CONSOLIDATED_CSV), CONSOLIDATED_SCHEMA
    )


def export_report(report_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the report sorted by total descending, and read it back.

    The byte-order mark lets spreadsheets display accented characters correctly.
    """
    path = workspace.path(REPORT_CSV)
    sorted_df = report_df.orderBy(F.desc("total_despesas"), "razao_social", "uf")
    write_csv(sorted_df, path, REPORT_HEADER, byte_order_mark=True)
    return read_csv(workspace.spark, path, report_df.schema)


def has_report(workspace: Workspace) -> bool:
    """Check whether a complete report exists; a partial write must not be published."""
    return workspace.exists(f"{REPORT_CSV}/_SUCCESS") or workspace.is_file(REPORT_CSV)


def read_report(workspace: Workspace) -> DataFrame:
    """Read the staged report for validation and publishing."""
    return read_csv(workspace.spark, workspace.path(REPORT_CSV), STAGED_REPORT_SCHEMA)


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON document per row, keeping null fields."""
    df.write.mode("overwrite").json(path, ignoreNullFields=False)
