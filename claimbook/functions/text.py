"""Text normalization: encoding repair, trimming, and case and accent folding."""

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LATIN_1 = "ISO-8859-1"

# Unicode whitespace, plus the four separator control characters that exports leave around values.
_WHITESPACE = r"[\p{IsWhite_Space}\x1C-\x1F]"


def repair_encoding(text: Column, strict: bool = False) -> Column:
    """Repair one layer of mojibake caused by decoding UTF-8 bytes as Latin-1.

    Text that cannot be re-decoded is returned unchanged, or fails the job when ``strict`` is set.
    """
    decoded = F.try_validate_utf8(F.encode(text, LATIN_1).cast("string"))
    repaired = F.when(text.rlike(r"\A[\x00-\xFF]*+\z"), decoded)
    if not strict:
        return F.coalesce(repaired, text)
    encoding_error = F.raise_error(F.concat(F.lit("not UTF-8 read as Latin-1: "), text))
    return F.when(text.isNotNull(), F.coalesce(repaired, encoding_error))


def trim_white_space(text: Column) -> Column:
    """Strip all leading and trailing whitespace.

    Call ``repair_encoding`` first: U+0085 and U+00A0 can be the last byte of a misdecoded letter.
    """
    return F.regexp_replace(
        text, rf"\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z", ""
    )


def fold_ascii_case(text: Column) -> Column:
    """Lowercase ASCII letters only, matching a database that uses the C locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_accents(text: Column) -> Column:
    """Normalize to NFD, strip combining accents and lowercase.

    Uses a pandas UDF because Spark has no built-in Unicode normalization.
    """

    @F.pandas_udf("string")
    def fold(texts: pd.Series) -> pd.Series:
        decomposed = texts.str.normalize("NFD")
        return decomposed.str.replace("[\u0300-\u036f]", "", regex=True).str.lower()

    return fold(text)


def normalize_registration_number(registration_number: Column) -> Column:
    """Strip surrounding spaces and leading zeros from a registration number."""
    return F.ltrim(F.trim(registration_number), F.lit("0"))
