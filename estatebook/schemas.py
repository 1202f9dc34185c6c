"""Table contracts for the twelve portfolio inputs.

Each contract names the table, its columns in order with their Spark types, the
primary key (if any), the columns allowed to hold nulls, the columns that hold
dates or years, and the references to other tables.  Inputs are always read with
these schemas; nothing is inferred.

Dates arrive as ISO text (``yyyy-MM-dd``) and yes/no flags as text, exactly as the
CSV exports carry them; the operators parse them where the rules need it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
MONEY = DecimalType(18, 2)
RATIO = DecimalType(9, 4)
INT = IntegerType()
LONG = LongType()


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[tuple[str, DataType], ...]
    key: str | None = None
    nullable: tuple[str, ...] = ()
    date_columns: tuple[str, ...] = ()
    year_columns: tuple[str, ...] = ()
    month_column: str | None = None
    expected_rows: int | None = None
    references: tuple[tuple[str, str], ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, t, True) for c, t in self.columns])


def _cols(spec: str) -> tuple[tuple[str, DataType], ...]:
    """Parse ``name:type`` pairs; a bare name is text."""
    kinds = {"text": TEXT, "money": MONEY, "ratio": RATIO, "int": INT, "long": LONG}
    out = []
    for item in spec.split():
        name, _, kind = item.partition(":")
        out.append((name, kinds[kind or "text"]))
    return tuple(out)


PROPERTY_BASE = TableContract(
    "property_base",
    _cols(
        "property_id source_boro_block_lot address borough neighborhood building_classification "
        "asset_type total_units:int year_built:int gross_sqft:long base_estimated_gross_income:money "
        "base_estimated_expense:money base_net_operating_income:money base_full_market_value:money "
        "source_report_year:int property_manager_id client_account_id asset_status source_dataset "
        "source_is_real"
    ),
    key="property_id",
    year_columns=("year_built", "source_report_year"),
    references=(("property_manager_id", "property_managers"),),
)

PROPERTY_MANAGERS = TableContract(
    "property_managers",
    _cols("property_manager_id property_manager_name market_region assignment_start_date synthetic_record"),
    key="property_manager_id",
    date_columns=("assignment_start_date",),
)

TENANTS = TableContract(
    "tenants",
    _cols(
        "tenant_id property_id tenant_name tenant_category occupied_sqft:long unit_count:int "
        "lease_start_date lease_end_date monthly_rent:money security_deposit:money tenant_status "
        "synthetic_record"
    ),
    key="tenant_id",
    date_columns=("lease_start_date", "lease_end_date"),
    references=(("property_id", "property_base"),),
)

VENDOR_MASTER = TableContract(
    "vendor_master",
    _cols("vendor_id vendor_name default_invoice_category synthetic_record"),
    key="vendor_id",
)

MONTHLY_FINANCIALS = TableContract(
    "monthly_financials",
    _cols(
        "financial_id property_id month budget_income:money actual_income:money "
        "income_variance:money income_variance_pct:ratio budget_expenses:money "
        "actual_expenses:money expense_variance:money expense_variance_pct:ratio "
        "net_operating_income:money ebitda:money occupancy_rate:ratio management_fee:money "
        "synthetic_record"
    ),
    key="financial_id",
    date_columns=("month",),
    month_column="month",
    references=(("property_id", "property_base"),),
)

ACCOUNTS_RECEIVABLE = TableContract(
    "accounts_receivable",
    _cols(
        "ar_id property_id tenant_id month billed_rent:money amount_paid:money "
        "outstanding_balance:money aging_bucket collection_priority synthetic_record"
    ),
    key="ar_id",
    date_columns=("month",),
    month_column="month",
    references=(("property_id", "property_base"), ("tenant_id", "tenants")),
)

VENDOR_INVOICES = TableContract(
    "vendor_invoices",
    _cols(
        "invoice_id property_id vendor_id vendor_name invoice_number invoice_category "
        "invoice_date due_date paid_date invoice_amount:money approval_status gl_code "
        "late_payment_flag potential_duplicate_invoice_flag missing_gl_code_flag "
        "compliance_flag synthetic_record"
    ),
    key="invoice_id",
    nullable=("gl_code", "paid_date"),
    date_columns=("invoice_date", "due_date", "paid_date"),
    references=(("property_id", "property_base"), ("vendor_id", "vendor_master")),
)

WORK_ORDERS = TableContract(
    "work_orders",
    _cols(
        "work_order_id property_id tenant_id opened_date closed_date work_order_category "
        "priority status sla_days:int days_to_close:int overdue_flag estimated_cost:money "
        "vendor_id vendor_name synthetic_record"
    ),
    key="work_order_id",
    nullable=("tenant_id", "closed_date", "days_to_close"),
    date_columns=("opened_date", "closed_date"),
    references=(
        ("property_id", "property_base"),
        ("tenant_id", "tenants"),
        ("vendor_id", "vendor_master"),
    ),
)

COMPLIANCE_REVIEWS = TableContract(
    "compliance_reviews",
    _cols(
        "review_id property_id month review_type issue_category severity finding_description "
        "recommendation status owner synthetic_record"
    ),
    key="review_id",
    date_columns=("month",),
    month_column="month",
    references=(("property_id", "property_base"),),
)

LEASING_PIPELINE = TableContract(
    "leasing_pipeline",
    _cols(
        "opportunity_id property_id prospect_name stage probability:ratio "
        "expected_monthly_rent:money weighted_monthly_rent:money expected_lease_start "
        "space_sqft:long source synthetic_record"
    ),
    key="opportunity_id",
    date_columns=("expected_lease_start",),
    references=(("property_id", "property_base"),),
)

MONTHLY_SUMMARY_INPUTS = TableContract(
    "monthly_summary_inputs",
    _cols(
        "month portfolio_budget_income:money portfolio_actual_income:money "
        "portfolio_budget_expenses:money portfolio_actual_expenses:money portfolio_noi:money "
        "portfolio_ebitda:money avg_occupancy:ratio total_ar_outstanding:money "
        "critical_ar_count:long high_ar_count:long invoice_count:long invoice_amount:money "
        "invoice_exception_count:long late_invoice_count:long work_order_count:long "
        "overdue_work_order_count:long avg_estimated_cost:money income_variance:money "
        "expense_variance:money ai_prompt_ready_note"
    ),
    date_columns=("month",),
    month_column="month",
)

RAW_COMPARABLES = TableContract(
    "raw_comparables",
    _cols(
        "boro_block_lot address neighborhood building_classification total_units:int "
        "year_built:int gross_sqft:long estimated_gross_income:money estimated_expense:money "
        "net_operating_income:money full_market_value:money report_year:int"
    ),
    nullable=("year_built", "estimated_expense", "full_market_value"),
    year_columns=("report_year",),
)

CONTRACTS: dict[str, TableContract] = {
    c.name: c
    for c in (
        PROPERTY_BASE,
        PROPERTY_MANAGERS,
        TENANTS,
        VENDOR_MASTER,
        MONTHLY_FINANCIALS,
        ACCOUNTS_RECEIVABLE,
        VENDOR_INVOICES,
        WORK_ORDERS,
        COMPLIANCE_REVIEWS,
        LEASING_PIPELINE,
        MONTHLY_SUMMARY_INPUTS,
        RAW_COMPARABLES,
    )
}

TABLE_NAMES: tuple[str, ...] = tuple(CONTRACTS)

# The twelve declared references, child table and column to parent table.  The
# parent column has the same name as the child column.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("property_base", "property_manager_id", "property_managers"),
    ("tenants", "property_id", "property_base"),
    ("monthly_financials", "property_id", "property_base"),
    ("accounts_receivable", "property_id", "property_base"),
    ("vendor_invoices", "property_id", "property_base"),
    ("work_orders", "property_id", "property_base"),
    ("compliance_reviews", "property_id", "property_base"),
    ("leasing_pipeline", "property_id", "property_base"),
    ("accounts_receivable", "tenant_id", "tenants"),
    ("work_orders", "tenant_id", "tenants"),
    ("vendor_invoices", "vendor_id", "vendor_master"),
    ("work_orders", "vendor_id", "vendor_master"),
)
