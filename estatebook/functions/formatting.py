"""Display strings for KPIs, built from Spark column expressions.

``format_number`` rounds half to even, which is the rounding the narrative
uses.  A null input gives ``'n/a'`` wherever the caller asks for it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "n/a"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def or_na(c: Column) -> Column:
    return F.coalesce(c, F.lit(NA))


def whole(c: Column | str) -> Column:
    """A number as a whole count with thousands commas: ``2,145``."""
    return F.format_number(_col(c).cast("decimal(38,6)"), 0)


def dollars(c: Column | str) -> Column:
    """``$1,234``; a minus before the dollar sign when negative: ``-$1,234``."""
    v = _col(c).cast("decimal(38,6)")
    return F.concat(F.when(F.bround(v, 0) < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"), F.format_number(F.abs(v), 0))


def dollars_sign_inside(c: Column | str) -> Column:
    """``$1,234``; the minus after the dollar sign when negative: ``$-1,234``."""
    v = _col(c).cast("decimal(38,6)")
    return F.concat(F.lit("$"), F.when(F.bround(v, 0) < 0, F.lit("-")).otherwise(F.lit("")), F.format_number(F.abs(v), 0))


def dollars_millions(c: Column | str) -> Column:
    """Millions to one place: ``$1.2M``, ``-$1.2M``.  The product is exact, so it is rounded only once."""
    v = _col(c).cast("decimal(24,6)") * F.lit("0.000001").cast("decimal(7,6)")
    return F.concat(
        F.when(F.bround(v, 1) < 0, F.lit("-")).otherwise(F.lit("")),
        F.lit("$"),
        F.format_number(F.abs(v), 1),
        F.lit("M"),
    )


def dollars_short(c: Column | str) -> Column:
    """An amount by its size: ``$1.2M`` from a million on, ``$12K`` from a thousand on, else ``$950``."""
    v = _col(c).cast("decimal(24,6)")
    thousands = F.concat(dollars(v * F.lit("0.001").cast("decimal(4,3)")), F.lit("K"))
    return F.when(F.abs(v) >= 1_000_000, dollars_millions(v)).when(F.abs(v) >= 1_000, thousands).otherwise(dollars(v))


def signed_dollars_short(c: Column | str) -> Column:
    """An amount by its size, with every minus kept after the dollar sign: ``$-4.0M``, ``$-12K``, ``$-950``, ``$-0``."""
    v = _col(c).cast("decimal(24,6)")
    size = F.abs(v)
    text = F.when(size >= 1_000_000, F.concat(F.format_number(size * F.lit("0.000001").cast("decimal(7,6)"), 1), F.lit("M"))).when(
        size >= 1_000, F.concat(F.format_number(size * F.lit("0.001").cast("decimal(4,3)"), 0), F.lit("K"))
    ).otherwise(F.format_number(size, 0))
    return F.concat(F.lit("$"), F.when(v < 0, F.lit("-")).otherwise(F.lit("")), text)


def percent(c: Column | str) -> Column:
    """A ratio as a percentage to one place: ``0.93`` gives ``93.0%``."""
    v = _col(c).cast("decimal(38,6)")
    return F.concat(F.format_number(v * F.lit(100).cast("decimal(3,0)"), 1), F.lit("%"))


def short_label(c: Column | str, max_len: int = 42) -> Column:
    """Text longer than ``max_len`` becomes its first ``max_len - 3`` characters plus ``...``."""
    col = _col(c)
    return F.when(
        F.length(col) > max_len, F.concat(F.substring(col, 1, max_len - 3), F.lit("..."))
    ).otherwise(col)


def bullet_list(items: Column) -> Column:
    """Markdown bullets, one per non-null item of an array."""
    return F.array_join(F.transform(F.array_compact(items), lambda x: F.concat(F.lit("- "), x)), "\n")
