"""What the portfolio owes its vendors, and invoices that were submitted more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatebook.functions import iso_date

#: Names of the amounts by days past due, with the first and last day of each.
PAST_DUE = {
    "current_amount": (None, 0),
    "days_1_30_amount": (1, 30),
    "days_31_60_amount": (31, 60),
    "days_61_90_amount": (61, 90),
    "days_over_90_amount": (91, None),
}


def payables_aging(invoices: DataFrame, vendors: DataFrame, as_of: str = "2025-12-31") -> DataFrame:
    """Per vendor, the invoices still owed on a day, by how long they are past due.

    An invoice is owed unless it was paid by then, is dated later or was
    rejected.  Repeated rows of an invoice count once, and credit notes reduce
    the amounts.  Vendors without a master record have no name.
    """
    day = F.lit(as_of).cast("date")
    gone = (iso_date("paid_date") <= day) | (iso_date("invoice_date") > day) | (F.col("approval_status") == "Rejected")
    owed = invoices.where(~F.coalesce(gone, F.lit(False))).select(
        "invoice_id", "vendor_id", "invoice_amount", F.date_diff(day, iso_date("due_date")).alias("days")
    ).dropDuplicates(["invoice_id"])

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("invoice_amount"))), F.lit(0)).cast("decimal(18,2)")

    days = F.col("days")
    within = {
        name: (F.lit(True) if first is None else days >= first) & (days.isNotNull() if last is None else days <= last)
        for name, (first, last) in PAST_DUE.items()
    }
    amounts = owed.groupBy("vendor_id").agg(
        F.count("*").alias("unpaid_invoice_count"),
        *(total(condition).alias(name) for name, condition in within.items()),
        total(days.isNull()).alias("undated_amount"),
        total(F.lit(True)).alias("total_amount"),
    )
    names = vendors.groupBy("vendor_id").agg(F.min("vendor_name").alias("vendor_name"))
    return amounts.join(names, "vendor_id", "left").select(
        "vendor_id", "vendor_name", "unpaid_invoice_count", *PAST_DUE, "undated_amount", "total_amount"
    )


def duplicate_payment_review(invoices: DataFrame) -> DataFrame:
    """Invoices that share vendor, number and amount: what was paid twice, and what can still be held back.

    One invoice of each group is due.  Every further one is overpaid if paid,
    and preventable if not.  Repeated rows of an invoice count once.
    """
    flagged = F.lower("potential_duplicate_invoice_flag").isin("true", "1", "yes")
    groups = invoices.select(
        "invoice_id", "vendor_id", "invoice_number", "invoice_amount", "paid_date", flagged.alias("flagged")
    ).dropDuplicates(["invoice_id"]).groupBy("vendor_id", "invoice_number", "invoice_amount").agg(
        F.sort_array(F.collect_list("invoice_id")).alias("invoice_ids"),
        F.count("*").alias("invoice_count"),
        F.count("paid_date").alias("paid_count"),
        F.count_if("flagged").alias("flagged_count"),
    ).where("invoice_count > 1")
    overpaid = F.greatest(F.col("paid_count") - 1, F.lit(0))
    amount = F.col("invoice_amount")
    return groups.withColumns({
        "overpaid_amount": (amount * overpaid).cast("decimal(18,2)"),
        "preventable_amount": (amount * (F.col("invoice_count") - 1 - overpaid)).cast("decimal(18,2)"),
    })
