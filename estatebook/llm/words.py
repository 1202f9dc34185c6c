"""Words of texts, as columns."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unbroken letters of the Latin scripts of Western Europe.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Space, tab, line breaks, vertical tab and form feed.
SPACES = "[\\x20\\x09-\\x0D]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def letter_runs(text: Column) -> Column:
    """An array of the longest runs of letters in a text; null for a null text."""
    return F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))


def spaced_words(text: Column) -> Column:
    """An array of the parts of a text between white space; null for a null text."""
    return F.array_remove(F.split(text, SPACES), "")
