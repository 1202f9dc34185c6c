"""Invoices submitted again under a mistyped or altered number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers with a shorter core are too short to tell a typing error from another number.
SHORTEST_CORE = 4


def number_core(number: str = "invoice_number") -> Column:
    """An invoice number in upper case without white space, hyphens, dots and slashes."""
    return F.regexp_replace(F.upper(number), r"[\s\-./]", "")


def shortened(text: Column) -> Column:
    """A text and every text that is left when one of its characters is taken out.

    Two texts that differ by one character, or by two swapped neighbours, have one of these in common.
    """
    places = F.sequence(F.lit(1), F.length(text))
    left = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), left))


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether texts are equal or differ by one inserted, dropped or replaced character or two swapped neighbours."""
    size = F.length(a)
    swapped = lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, size))
    swap = (size == F.length(b)) & (size > 1) & F.exists(F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))), lambda i: swapped(i) == b)
    return (F.levenshtein(a, b, 1) >= 0) | swap


def disguised_duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Pairs of different numbers of one vendor and amount that may be one invoice.

    Returns ``vendor_id``, ``invoice_amount``, ``first_number`` (the lesser one),
    ``second_number``, ``invoice_count`` (invoices under either number) and
    ``paid_count`` (those of them with a payment date).  Repeated rows count once.

    Numbers meet only if they share a shortened form, so a vendor's many invoices of
    one amount are never all compared with each other.
    """
    group = ["vendor_id", "invoice_amount"]
    # The rows of a number are brought together once; both counts then need no further exchange.
    rows = invoices.select(*group, "invoice_number", "invoice_id", F.col("paid_date").isNotNull().alias("paid")).where(
        (F.length(number_core()) >= SHORTEST_CORE) & F.col("vendor_id").isNotNull() & F.col("invoice_amount").isNotNull())
    numbers = rows.repartition(*group, "invoice_number").groupBy(*group, "invoice_number", "invoice_id").agg(F.max("paid").alias("paid")).groupBy(
        *group, "invoice_number").agg(F.count("invoice_id").alias("invoices"), F.count_if(F.col("paid") & F.col("invoice_id").isNotNull()).alias("paid"))
    several = rows.groupBy(*group).agg(F.min("invoice_number").alias("least"), F.max("invoice_number").alias("most")).where("least < most").select(*group)
    # Shortened forms meet by their hashes; should two forms share one, the comparison that follows tells them apart.
    keyed = numbers.join(several, group, "left_semi").withColumn("key", F.explode(F.transform(shortened(number_core()), lambda form: F.xxhash64(form))))
    side = lambda s: keyed.select(*group, "key", *(F.col(c).alias(f"{c}_{s}") for c in ("invoice_number", "invoices", "paid")))
    pairs = side("a").join(side("b"), [*group, "key"]).where("invoice_number_a < invoice_number_b").drop("key").distinct()
    return pairs.where(one_slip_apart(number_core("invoice_number_a"), number_core("invoice_number_b"))).select(
        *group, F.col("invoice_number_a").alias("first_number"), F.col("invoice_number_b").alias("second_number"),
        (F.col("invoices_a") + F.col("invoices_b")).alias("invoice_count"), (F.col("paid_a") + F.col("paid_b")).alias("paid_count"),
    )
