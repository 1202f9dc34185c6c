"""Strict parsing of ISO date text and year integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """The date written as ``yyyy-MM-dd`` text; null for anything else.

    Impossible calendar dates such as ``2025-02-30`` and text like ``N/A`` or the
    empty string give null.
    """
    col = _col(c)
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def month_of_text(c: Column | str) -> Column:
    """The first day of the month named by the first seven characters.

    ``2025-02-30`` falls in February 2025; text whose first seven characters do
    not name a month gives null.
    """
    return iso_date(F.concat(F.substring(_col(c), 1, 7), F.lit("-01")))


def is_valid_date_text(c: Column | str) -> Column:
    return iso_date(c).isNotNull()


def valid_year(c: Column | str) -> Column:
    """Integer years must have four digits."""
    col = _col(c)
    return col.between(1000, 9999)
