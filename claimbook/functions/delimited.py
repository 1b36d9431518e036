"""Column expressions for parsing semicolon-delimited text.

Spark's CSV reader binds columns by position, silently drops extra fields and does not detect an
unclosed quote at the end of a file. These expressions let callers detect those cases. A quote
opens a quoted field only at the start of a field; elsewhere it is a literal character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimbook.functions.text import LATIN_1

# Strings that represent null in exported files.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

# These regexes behave the same in Java and Python, and none of them backtracks.
BYTE_ORDER_MARK = r"\xEF\xBB\xBF"
_QUOTED = r'"(?:[^"]++|"")*+"'
_ANY_QUOTE = rf'(?<=[^;\n])(?<!\A{BYTE_ORDER_MARK})"|{_QUOTED}'
RECORD = rf'(?:[^"\r\n]++|{_ANY_QUOTE}|\r(?!\n))++'
PREAMBLE = rf"\A(?:{BYTE_ORDER_MARK})?+(?:\r?\n)*+"
HEADER = rf'{PREAMBLE}({RECORD})(?!")'
UNCLOSED_QUOTE = rf'\A(?:[^"]++|{_ANY_QUOTE})*+"'


def decode_latin_1(content: Column) -> Column:
    return F.decode(content, LATIN_1)


def extract_header(text: Column) -> Column:
    """Return the file's first record, or an empty string if it has no complete record."""
    return F.regexp_extract(text, HEADER, 1)


def strip_header(text: Column) -> Column:
    return F.regexp_replace(text, HEADER, "")


def ends_inside_quotes(text: Column) -> Column:
    return text.rlike(UNCLOSED_QUOTE)


def split_record_blocks(text: Column, records_per_block: int) -> Column:
    """Split text at record boundaries into blocks that can be parsed independently."""
    block_pattern = rf"(?:{RECORD}(?:\r?\n)*+){{1,{records_per_block}}}+"
    return F.regexp_extract_all(text, F.lit(block_pattern), 0)


def split_records(text: Column) -> Column:
    """Split text into records, dropping line terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(";")), F.lit(rf"((?:{_QUOTED})?+[^;]*+);"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ";")
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Text after the closing quote is kept unchanged."""
    inner = F.substring(field, 2, F.length(field) - 2)
    pattern = r'(?s)\A"((?:[^"]++|"")*+)"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return (
        F.when(~field.startswith('"'), field)
        .when(~inner.contains('"'), inner)
        .otherwise(F.concat(unescaped, F.regexp_extract(field, pattern, 2)))
    )


def parse_header_names(header: Column) -> Column:
    return F.transform(split_fields(header), unquote)


def null_if_missing(value: Column) -> Column:
    return F.when(~value.isin(*NULL_MARKERS), value)
