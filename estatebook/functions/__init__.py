"""Column expressions shared by the operators: flags, ranks, dates, rounding,
first-match rules and display formatting.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from estatebook.functions.dates import iso_date, month_of_text, valid_year
from estatebook.functions.flags import flag01, truthy
from estatebook.functions.numbers import half_up_mean, half_up_ratio, money
from estatebook.functions.ranks import aging_rank, priority_rank, severity_rank
from estatebook.functions.rules import first_match, sign_label

__all__ = [
    "aging_rank",
    "first_match",
    "flag01",
    "half_up_mean",
    "half_up_ratio",
    "iso_date",
    "money",
    "month_of_text",
    "priority_rank",
    "severity_rank",
    "sign_label",
    "truthy",
    "valid_year",
]
