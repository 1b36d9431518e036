"""Date parsing and calendar quarter expressions for filings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_COLUMNS = ("ano", "trimestre")

ISO_DATE_FORMAT = "yyyy-MM-dd"
# Supported ledger date formats, in order of precedence.
MONTH_FIRST_FORMATS = (ISO_DATE_FORMAT, "M/d/yyyy", "d/M/yyyy", "yyyyMMdd", "yyyy/M/d")
DAY_FIRST_FORMATS = (ISO_DATE_FORMAT, "d/M/yyyy", "M/d/yyyy", "yyyyMMdd", "yyyy/M/d")

_YEAR = r"(?<y>(?!0000)\d{4})"
_MONTH = r"(?<m>1[0-2]|0?[1-9])"
_DAY = r"(?<d>\d\d?)"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_DATE_PATTERNS = {
    "M/d/yyyy": rf"\A{_MONTH}/{_DAY}/{_YEAR}\z",
    "d/M/yyyy": rf"\A{_DAY}/{_MONTH}/{_YEAR}\z",
    "yyyyMMdd": rf"\A{_YEAR}(?<m>\d\d)(?<d>\d\d)\z",
    "yyyy/M/d": rf"\A{_YEAR}/{_MONTH}/{_DAY}\z",
}


def parse_date(text: Column, forms: Sequence[str] = MONTH_FIRST_FORMATS) -> Column:
    """Trim ``text`` and parse it with the first format in ``forms`` that yields a valid date.

    Any Spark datetime pattern is accepted. Common formats are pre-checked with a regex, because
    a failed parse incurs an exception per row. ISO dates may include a time component.
    """
    trimmed = F.trim(text)
    return F.coalesce(
        *(_parse_date_with_format(trimmed, date_format) for date_format in forms)
    )


def _parse_date_with_format(text: Column, date_format: str) -> Column:
    if date_format == ISO_DATE_FORMAT:
        iso = F.when(
            text.rlike(_ISO_DATE_PATTERN + r"(?:\z|(?: +|T)\d)"),
            F.substring(text, 1, 10),
        )
    elif date_format in _DATE_PATTERNS:
        pattern = _DATE_PATTERNS[date_format]
        iso = F.when(
            text.rlike(pattern), F.regexp_replace(text, pattern, "${y}-${m}-${d}")
        )
    else:
        return F.try_to_date(text, date_format)
    return iso.try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for anything else."""
    return F.when(text.rlike(_ISO_DATE_PATTERN + r"\z"), text).try_cast("date")


def period_from_date(date: Column) -> dict[str, Column]:
    """Derive the ``ano`` and ``trimestre`` columns from a date."""
    return {"ano": F.year(date), "trimestre": F.quarter(date)}


def quarter_index() -> Column:
    """Return the row's period as a sequential index, where consecutive quarters differ by one."""
    return F.col("ano") * 4 + F.col("trimestre") - 1


def period_from_index(index: Column, prefix: str = "") -> list[Column]:
    """Derive the ``ano`` and ``trimestre`` columns from a quarter index."""
    return [
        F.floor(index / 4).cast("int").alias(f"{prefix}ano"),
        (index % 4 + 1).cast("int").alias(f"{prefix}trimestre"),
    ]


def quarter_end() -> Column:
    """Return the last calendar day of the row's quarter."""
    return F.last_day(F.make_date("ano", F.col("trimestre") * 3, F.lit(1)))
