-- Every (table, column) with nulls: null cells and their share of the table's rows, half up to 4 places.
WITH c AS (
    SELECT 'property_base' AS table_name, 'property_id' AS column_name, count(*) FILTER (WHERE "property_id" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'source_boro_block_lot' AS column_name, count(*) FILTER (WHERE "source_boro_block_lot" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'address' AS column_name, count(*) FILTER (WHERE "address" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'borough' AS column_name, count(*) FILTER (WHERE "borough" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'neighborhood' AS column_name, count(*) FILTER (WHERE "neighborhood" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'building_classification' AS column_name, count(*) FILTER (WHERE "building_classification" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'asset_type' AS column_name, count(*) FILTER (WHERE "asset_type" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'total_units' AS column_name, count(*) FILTER (WHERE "total_units" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'year_built' AS column_name, count(*) FILTER (WHERE "year_built" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'gross_sqft' AS column_name, count(*) FILTER (WHERE "gross_sqft" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'base_estimated_gross_income' AS column_name, count(*) FILTER (WHERE "base_estimated_gross_income" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'base_estimated_expense' AS column_name, count(*) FILTER (WHERE "base_estimated_expense" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'base_net_operating_income' AS column_name, count(*) FILTER (WHERE "base_net_operating_income" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'base_full_market_value' AS column_name, count(*) FILTER (WHERE "base_full_market_value" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'source_report_year' AS column_name, count(*) FILTER (WHERE "source_report_year" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'property_manager_id' AS column_name, count(*) FILTER (WHERE "property_manager_id" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'client_account_id' AS column_name, count(*) FILTER (WHERE "client_account_id" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'asset_status' AS column_name, count(*) FILTER (WHERE "asset_status" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'source_dataset' AS column_name, count(*) FILTER (WHERE "source_dataset" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_base' AS table_name, 'source_is_real' AS column_name, count(*) FILTER (WHERE "source_is_real" IS NULL) AS missing_rows, count(*) AS n FROM property_base
    UNION ALL SELECT 'property_managers' AS table_name, 'property_manager_id' AS column_name, count(*) FILTER (WHERE "property_manager_id" IS NULL) AS missing_rows, count(*) AS n FROM property_managers
    UNION ALL SELECT 'property_managers' AS table_name, 'property_manager_name' AS column_name, count(*) FILTER (WHERE "property_manager_name" IS NULL) AS missing_rows, count(*) AS n FROM property_managers
    UNION ALL SELECT 'property_managers' AS table_name, 'market_region' AS column_name, count(*) FILTER (WHERE "market_region" IS NULL) AS missing_rows, count(*) AS n FROM property_managers
    UNION ALL SELECT 'property_managers' AS table_name, 'assignment_start_date' AS column_name, count(*) FILTER (WHERE "assignment_start_date" IS NULL) AS missing_rows, count(*) AS n FROM property_managers
    UNION ALL SELECT 'property_managers' AS table_name, 'synthetic_record' AS column_name, count(*) FILTER (WHERE "synthetic_record" IS NULL) AS missing_rows, count(*) AS n FROM property_managers
    UNION ALL SELECT 'tenants' AS table_name, 'tenant_id' AS column_name, count(*) FILTER (WHERE "tenant_id" IS NULL) AS missing_rows, count(*) AS n FROM tenants
    UNION ALL SELECT 'tenants' AS table_name, 'property_id' AS column_name, count(*) FILTER (WHERE "property_id" IS NULL) AS missing_rows, count(*) AS n FROM tenants
    UNION ALL SELECT 'tenants' AS table_name, 'tenant_name' AS column_name, count(*) FILTER (WHERE "tenant_name" IS NULL) AS missing_rows, count(*) AS n FROM tenants
    UNION ALL SELECT 'tenants' AS table_name, 'tenant_category' AS column_name, count(*) FILTER (WHERE "tenant_category" IS NULL) AS missing_rows, count(*) AS n FROM tenants
    UNION ALL SELECT 'tenants' AS table_name, 'occupied_sqft' AS column_name, count(*) FILTER (WHERE "occupied_sqft" IS NULL) AS missing_rows, count(*) AS n FROM tenants
    UNION ALL SELECT 'tenants' AS table_name, 'unit_count' AS column_name, count(*) FILTER (WHERE "unit_count" IS NULL) AS missing_rows, count(*) AS n FROM tenants
    UNION ALL SELECT 'tenants' AS table_name, 'lease_start_date' AS column_name, count(*) FILTER (WHERE "lease_start_date" IS NULL) AS missing_rows, count(*) AS n FROM tenants
    UNION ALL SELECT 'tenants' AS table_name, 'lease_end_date' AS column_name, count(*) FILTER (WHERE "lease_end_date" IS NULL) AS missing_rows, count(*) AS n FROM tenants
    UNION ALL SELECT 'tenants' AS table_name, 'monthly_rent' AS column_name, count(*) FILTER (WHERE "monthly_rent" IS NULL) AS missing_rows, count(*) AS n FROM tenants
    UNION ALL SELECT 'tenants' AS table_name, 'security_deposit' AS column_name, count(*) FILTER (WHERE "security_deposit" IS NULL) AS missing_rows, count(*) AS n FROM tenants
    UNION ALL SELECT 'tenants' AS table_name, 'tenant_status' AS column_name, count(*) FILTER (WHERE "tenant_status" IS NULL) AS missing_rows, count(*) AS n FROM tenants
    UNION ALL SELECT 'tenants' AS table_name, 'synthetic_record' AS column_name, count(*) FILTER (WHERE "synthetic_record" IS NULL) AS missing_rows, count(*) AS n FROM tenants
    UNION ALL SELECT 'vendor_master' AS table_name, 'vendor_id' AS column_name, count(*) FILTER (WHERE "vendor_id" IS NULL) AS missing_rows, count(*) AS n FROM vendor_master
    UNION ALL SELECT 'vendor_master' AS table_name, 'vendor_name' AS column_name, count(*) FILTER (WHERE "vendor_name" IS NULL) AS missing_rows, count(*) AS n FROM vendor_master
    UNION ALL SELECT 'vendor_master' AS table_name, 'default_invoice_category' AS column_name, count(*) FILTER (WHERE "default_invoice_category" IS NULL) AS missing_rows, count(*) AS n FROM vendor_master
    UNION ALL SELECT 'vendor_master' AS table_name, 'synthetic_record' AS column_name, count(*) FILTER (WHERE "synthetic_record" IS NULL) AS missing_rows, count(*) AS n FROM vendor_master
    UNION ALL SELECT 'monthly_financials' AS table_name, 'financial_id' AS column_name, count(*) FILTER (WHERE "financial_id" IS NULL) AS missing_rows, count(*) AS n FROM monthly_financials
    UNION ALL SELECT 'monthly_financials' AS table_name, 'property_id' AS column_name, count(*) FILTER (WHERE "property_id" IS NULL) AS missing_rows, count(*) AS n FROM monthly_financials
    UNION ALL SELECT 'monthly_financials' AS table_name, 'month' AS column_name, count(*) FILTER (WHERE "month" IS NULL) AS missing_rows, count(*) AS n FROM monthly_financials
    UNION ALL SELECT 'monthly_financials' AS table_name, 'budget_income' AS column_name, count(*) FILTER (WHERE "budget_income" IS NULL) AS missing_rows, count(*) AS n FROM monthly_financials
    UNION ALL SELECT 'monthly_financials' AS table_name, 'actual_income' AS column_name, count(*) FILTER (WHERE "actual_income" IS NULL) AS missing_rows, count(*) AS n FROM monthly_financials
    UNION ALL SELECT 'monthly_financials' AS table_name, 'income_variance' AS column_name, count(*) FILTER (WHERE "income_variance" IS NULL) AS missing_rows, count(*) AS n FROM monthly_financials
    UNION ALL SELECT 'monthly_financials' AS table_name, 'income_variance_pct' AS column_name, count(*) FILTER (WHERE "income_variance_pct" IS NULL) AS missing_rows, count(*) AS n FROM monthly_financials
    UNION ALL SELECT 'monthly_financials' AS table_name, 'budget_expenses' AS column_name, count(*) FILTER (WHERE "budget_expenses" IS NULL) AS missing_rows, count(*) AS n FROM monthly_financials
    UNION ALL SELECT 'monthly_financials' AS table_name, 'actual_expenses' AS column_name, count(*) FILTER (WHERE "actual_expenses" IS NULL) AS missing_rows, count(*) AS n FROM monthly_financials
    UNION ALL SELECT 'monthly_financials' AS table_name, 'expense_variance' AS column_name, count(*) FILTER (WHERE "expense_variance" IS NULL) AS missing_rows, count(*) AS n FROM monthly_financials
    UNION ALL SELECT 'monthly_financials' AS table_name, 'expense_variance_pct' AS column_name, count(*) FILTER (WHERE "expense_variance_pct" IS NULL) AS missing_rows, count(*) AS n FROM monthly_financials
    UNION ALL SELECT 'monthly_financials' AS table_name, 'net_operating_income' AS column_name, count(*) FILTER (WHERE "net_operating_income" IS NULL) AS missing_rows, count(*) AS n FROM monthly_financials
    UNION ALL SELECT 'monthly_financials' AS table_name, 'ebitda' AS column_name, count(*) FILTER (WHERE "ebitda" IS NULL) AS missing_rows, count(*) AS n FROM monthly_financials
    UNION ALL SELECT 'monthly_financials' AS table_name, 'occupancy_rate' AS column_name, count(*) FILTER (WHERE "occupancy_rate" IS NULL) AS missing_rows, count(*) AS n FROM monthly_financials
    UNION ALL SELECT 'monthly_financials' AS table_name, 'management_fee' AS column_name, count(*) FILTER (WHERE "management_fee" IS NULL) AS missing_rows, count(*) AS n FROM monthly_financials
    UNION ALL SELECT 'monthly_financials' AS table_name, 'synthetic_record' AS column_name, count(*) FILTER (WHERE "synthetic_record" IS NULL) AS missing_rows, count(*) AS n FROM monthly_financials
    UNION ALL SELECT 'accounts_receivable' AS table_name, 'ar_id' AS column_name, count(*) FILTER (WHERE "ar_id" IS NULL) AS missing_rows, count(*) AS n FROM accounts_receivable
    UNION ALL SELECT 'accounts_receivable' AS table_name, 'property_id' AS column_name, count(*) FILTER (WHERE "property_id" IS NULL) AS missing_rows, count(*) AS n FROM accounts_receivable
    UNION ALL SELECT 'accounts_receivable' AS table_name, 'tenant_id' AS column_name, count(*) FILTER (WHERE "tenant_id" IS NULL) AS missing_rows, count(*) AS n FROM accounts_receivable
    UNION ALL SELECT 'accounts_receivable' AS table_name, 'month' AS column_name, count(*) FILTER (WHERE "month" IS NULL) AS missing_rows, count(*) AS n FROM accounts_receivable
    UNION ALL SELECT 'accounts_receivable' AS table_name, 'billed_rent' AS column_name, count(*) FILTER (WHERE "billed_rent" IS NULL) AS missing_rows, count(*) AS n FROM accounts_receivable
    UNION ALL SELECT 'accounts_receivable' AS table_name, 'amount_paid' AS column_name, count(*) FILTER (WHERE "amount_paid" IS NULL) AS missing_rows, count(*) AS n FROM accounts_receivable
    UNION ALL SELECT 'accounts_receivable' AS table_name, 'outstanding_balance' AS column_name, count(*) FILTER (WHERE "outstanding_balance" IS NULL) AS missing_rows, count(*) AS n FROM accounts_receivable
    UNION ALL SELECT 'accounts_receivable' AS table_name, 'aging_bucket' AS column_name, count(*) FILTER (WHERE "aging_bucket" IS NULL) AS missing_rows, count(*) AS n FROM accounts_receivable
    UNION ALL SELECT 'accounts_receivable' AS table_name, 'collection_priority' AS column_name, count(*) FILTER (WHERE "collection_priority" IS NULL) AS missing_rows, count(*) AS n FROM accounts_receivable
    UNION ALL SELECT 'accounts_receivable' AS table_name, 'synthetic_record' AS column_name, count(*) FILTER (WHERE "synthetic_record" IS NULL) AS missing_rows, count(*) AS n FROM accounts_receivable
    UNION ALL SELECT 'vendor_invoices' AS table_name, 'invoice_id' AS column_name, count(*) FILTER (WHERE "invoice_id" IS NULL) AS missing_rows, count(*) AS n FROM vendor_invoices
    UNION ALL SELECT 'vendor_invoices' AS table_name, 'property_id' AS column_name, count(*) FILTER (WHERE "property_id" IS NULL) AS missing_rows, count(*) AS n FROM vendor_invoices
    UNION ALL SELECT 'vendor_invoices' AS table_name, 'vendor_id' AS column_name, count(*) FILTER (WHERE "vendor_id" IS NULL) AS missing_rows, count(*) AS n FROM vendor_invoices
    UNION ALL SELECT 'vendor_invoices' AS table_name, 'vendor_name' AS column_name, count(*) FILTER (WHERE "vendor_name" IS NULL) AS missing_rows, count(*) AS n FROM vendor_invoices
    UNION ALL SELECT 'vendor_invoices' AS table_name, 'invoice_number' AS column_name, count(*) FILTER (WHERE "invoice_number" IS NULL) AS missing_rows, count(*) AS n FROM vendor_invoices
    UNION ALL SELECT 'vendor_invoices' AS table_name, 'invoice_category' AS column_name, count(*) FILTER (WHERE "invoice_category" IS NULL) AS missing_rows, count(*) AS n FROM vendor_invoices
    UNION ALL SELECT 'vendor_invoices' AS table_name, 'invoice_date' AS column_name, count(*) FILTER (WHERE "invoice_date" IS NULL) AS missing_rows, count(*) AS n FROM vendor_invoices
    UNION ALL SELECT 'vendor_invoices' AS table_name, 'due_date' AS column_name, count(*) FILTER (WHERE "due_date" IS NULL) AS missing_rows, count(*) AS n FROM vendor_invoices
    UNION ALL SELECT 'vendor_invoices' AS table_name, 'paid_date' AS column_name, count(*) FILTER (WHERE "paid_date" IS NULL) AS missing_rows, count(*) AS n FROM vendor_invoices
    UNION ALL SELECT 'vendor_invoices' AS table_name, 'invoice_amount' AS column_name, count(*) FILTER (WHERE "invoice_amount" IS NULL) AS missing_rows, count(*) AS n FROM vendor_invoices
    UNION ALL SELECT 'vendor_invoices' AS table_name, 'approval_status' AS column_name, count(*) FILTER (WHERE "approval_status" IS NULL) AS missing_rows, count(*) AS n FROM vendor_invoices
    UNION ALL SELECT 'vendor_invoices' AS table_name, 'gl_code' AS column_name, count(*) FILTER (WHERE "gl_code" IS NULL) AS missing_rows, count(*) AS n FROM vendor_invoices
    UNION ALL SELECT 'vendor_invoices' AS table_name, 'late_payment_flag' AS column_name, count(*) FILTER (WHERE "late_payment_flag" IS NULL) AS missing_rows, count(*) AS n FROM vendor_invoices
    UNION ALL SELECT 'vendor_invoices' AS table_name, 'potential_duplicate_invoice_flag' AS column_name, count(*) FILTER (WHERE "potential_duplicate_invoice_flag" IS NULL) AS missing_rows, count(*) AS n FROM vendor_invoices
    UNION ALL SELECT 'vendor_invoices' AS table_name, 'missing_gl_code_flag' AS column_name, count(*) FILTER (WHERE "missing_gl_code_flag" IS NULL) AS missing_rows, count(*) AS n FROM vendor_invoices
    UNION ALL SELECT 'vendor_invoices' AS table_name, 'compliance_flag' AS column_name, count(*) FILTER (WHERE "compliance_flag" IS NULL) AS missing_rows, count(*) AS n FROM vendor_invoices
    UNION ALL SELECT 'vendor_invoices' AS table_name, 'synthetic_record' AS column_name, count(*) FILTER (WHERE "synthetic_record" IS NULL) AS missing_rows, count(*) AS n FROM vendor_invoices
    UNION ALL SELECT 'work_orders' AS table_name, 'work_order_id' AS column_name, count(*) FILTER (WHERE "work_order_id" IS NULL) AS missing_rows, count(*) AS n FROM work_orders
    UNION ALL SELECT 'work_orders' AS table_name, 'property_id' AS column_name, count(*) FILTER (WHERE "property_id" IS NULL) AS missing_rows, count(*) AS n FROM work_orders
    UNION ALL SELECT 'work_orders' AS table_name, 'tenant_id' AS column_name, count(*) FILTER (WHERE "tenant_id" IS NULL) AS missing_rows, count(*) AS n FROM work_orders
    UNION ALL SELECT 'work_orders' AS table_name, 'opened_date' AS column_name, count(*) FILTER (WHERE "opened_date" IS NULL) AS missing_rows, count(*) AS n FROM work_orders
    UNION ALL SELECT 'work_orders' AS table_name, 'closed_date' AS column_name, count(*) FILTER (WHERE "closed_date" IS NULL) AS missing_rows, count(*) AS n FROM work_orders
    UNION ALL SELECT 'work_orders' AS table_name, 'work_order_category' AS column_name, count(*) FILTER (WHERE "work_order_category" IS NULL) AS missing_rows, count(*) AS n FROM work_orders
    UNION ALL SELECT 'work_orders' AS table_name, 'priority' AS column_name, count(*) FILTER (WHERE "priority" IS NULL) AS missing_rows, count(*) AS n FROM work_orders
    UNION ALL SELECT 'work_orders' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE "status" IS NULL) AS missing_rows, count(*) AS n FROM work_orders
    UNION ALL SELECT 'work_orders' AS table_name, 'sla_days' AS column_name, count(*) FILTER (WHERE "sla_days" IS NULL) AS missing_rows, count(*) AS n FROM work_orders
    UNION ALL SELECT 'work_orders' AS table_name, 'days_to_close' AS column_name, count(*) FILTER (WHERE "days_to_close" IS NULL) AS missing_rows, count(*) AS n FROM work_orders
    UNION ALL SELECT 'work_orders' AS table_name, 'overdue_flag' AS column_name, count(*) FILTER (WHERE "overdue_flag" IS NULL) AS missing_rows, count(*) AS n FROM work_orders
    UNION ALL SELECT 'work_orders' AS table_name, 'estimated_cost' AS column_name, count(*) FILTER (WHERE "estimated_cost" IS NULL) AS missing_rows, count(*) AS n FROM work_orders
    UNION ALL SELECT 'work_orders' AS table_name, 'vendor_id' AS column_name, count(*) FILTER (WHERE "vendor_id" IS NULL) AS missing_rows, count(*) AS n FROM work_orders
    UNION ALL SELECT 'work_orders' AS table_name, 'vendor_name' AS column_name, count(*) FILTER (WHERE "vendor_name" IS NULL) AS missing_rows, count(*) AS n FROM work_orders
    UNION ALL SELECT 'work_orders' AS table_name, 'synthetic_record' AS column_name, count(*) FILTER (WHERE "synthetic_record" IS NULL) AS missing_rows, count(*) AS n FROM work_orders
    UNION ALL SELECT 'compliance_reviews' AS table_name, 'review_id' AS column_name, count(*) FILTER (WHERE "review_id" IS NULL) AS missing_rows, count(*) AS n FROM compliance_reviews
    UNION ALL SELECT 'compliance_reviews' AS table_name, 'property_id' AS column_name, count(*) FILTER (WHERE "property_id" IS NULL) AS missing_rows, count(*) AS n FROM compliance_reviews
    UNION ALL SELECT 'compliance_reviews' AS table_name, 'month' AS column_name, count(*) FILTER (WHERE "month" IS NULL) AS missing_rows, count(*) AS n FROM compliance_reviews
    UNION ALL SELECT 'compliance_reviews' AS table_name, 'review_type' AS column_name, count(*) FILTER (WHERE "review_type" IS NULL) AS missing_rows, count(*) AS n FROM compliance_reviews
    UNION ALL SELECT 'compliance_reviews' AS table_name, 'issue_category' AS column_name, count(*) FILTER (WHERE "issue_category" IS NULL) AS missing_rows, count(*) AS n FROM compliance_reviews
    UNION ALL SELECT 'compliance_reviews' AS table_name, 'severity' AS column_name, count(*) FILTER (WHERE "severity" IS NULL) AS missing_rows, count(*) AS n FROM compliance_reviews
    UNION ALL SELECT 'compliance_reviews' AS table_name, 'finding_description' AS column_name, count(*) FILTER (WHERE "finding_description" IS NULL) AS missing_rows, count(*) AS n FROM compliance_reviews
    UNION ALL SELECT 'compliance_reviews' AS table_name, 'recommendation' AS column_name, count(*) FILTER (WHERE "recommendation" IS NULL) AS missing_rows, count(*) AS n FROM compliance_reviews
    UNION ALL SELECT 'compliance_reviews' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE "status" IS NULL) AS missing_rows, count(*) AS n FROM compliance_reviews
    UNION ALL SELECT 'compliance_reviews' AS table_name, 'owner' AS column_name, count(*) FILTER (WHERE "owner" IS NULL) AS missing_rows, count(*) AS n FROM compliance_reviews
    UNION ALL SELECT 'compliance_reviews' AS table_name, 'synthetic_record' AS column_name, count(*) FILTER (WHERE "synthetic_record" IS NULL) AS missing_rows, count(*) AS n FROM compliance_reviews
    UNION ALL SELECT 'leasing_pipeline' AS table_name, 'opportunity_id' AS column_name, count(*) FILTER (WHERE "opportunity_id" IS NULL) AS missing_rows, count(*) AS n FROM leasing_pipeline
    UNION ALL SELECT 'leasing_pipeline' AS table_name, 'property_id' AS column_name, count(*) FILTER (WHERE "property_id" IS NULL) AS missing_rows, count(*) AS n FROM leasing_pipeline
    UNION ALL SELECT 'leasing_pipeline' AS table_name, 'prospect_name' AS column_name, count(*) FILTER (WHERE "prospect_name" IS NULL) AS missing_rows, count(*) AS n FROM leasing_pipeline
    UNION ALL SELECT 'leasing_pipeline' AS table_name, 'stage' AS column_name, count(*) FILTER (WHERE "stage" IS NULL) AS missing_rows, count(*) AS n FROM leasing_pipeline
    UNION ALL SELECT 'leasing_pipeline' AS table_name, 'probability' AS column_name, count(*) FILTER (WHERE "probability" IS NULL) AS missing_rows, count(*) AS n FROM leasing_pipeline
    UNION ALL SELECT 'leasing_pipeline' AS table_name, 'expected_monthly_rent' AS column_name, count(*) FILTER (WHERE "expected_monthly_rent" IS NULL) AS missing_rows, count(*) AS n FROM leasing_pipeline
    UNION ALL SELECT 'leasing_pipeline' AS table_name, 'weighted_monthly_rent' AS column_name, count(*) FILTER (WHERE "weighted_monthly_rent" IS NULL) AS missing_rows, count(*) AS n FROM leasing_pipeline
    UNION ALL SELECT 'leasing_pipeline' AS table_name, 'expected_lease_start' AS column_name, count(*) FILTER (WHERE "expected_lease_start" IS NULL) AS missing_rows, count(*) AS n FROM leasing_pipeline
    UNION ALL SELECT 'leasing_pipeline' AS table_name, 'space_sqft' AS column_name, count(*) FILTER (WHERE "space_sqft" IS NULL) AS missing_rows, count(*) AS n FROM leasing_pipeline
    UNION ALL SELECT 'leasing_pipeline' AS table_name, 'source' AS column_name, count(*) FILTER (WHERE "source" IS NULL) AS missing_rows, count(*) AS n FROM leasing_pipeline
    UNION ALL SELECT 'leasing_pipeline' AS table_name, 'synthetic_record' AS column_name, count(*) FILTER (WHERE "synthetic_record" IS NULL) AS missing_rows, count(*) AS n FROM leasing_pipeline
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'month' AS column_name, count(*) FILTER (WHERE "month" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'portfolio_budget_income' AS column_name, count(*) FILTER (WHERE "portfolio_budget_income" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'portfolio_actual_income' AS column_name, count(*) FILTER (WHERE "portfolio_actual_income" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'portfolio_budget_expenses' AS column_name, count(*) FILTER (WHERE "portfolio_budget_expenses" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'portfolio_actual_expenses' AS column_name, count(*) FILTER (WHERE "portfolio_actual_expenses" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'portfolio_noi' AS column_name, count(*) FILTER (WHERE "portfolio_noi" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'portfolio_ebitda' AS column_name, count(*) FILTER (WHERE "portfolio_ebitda" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'avg_occupancy' AS column_name, count(*) FILTER (WHERE "avg_occupancy" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'total_ar_outstanding' AS column_name, count(*) FILTER (WHERE "total_ar_outstanding" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'critical_ar_count' AS column_name, count(*) FILTER (WHERE "critical_ar_count" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'high_ar_count' AS column_name, count(*) FILTER (WHERE "high_ar_count" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'invoice_count' AS column_name, count(*) FILTER (WHERE "invoice_count" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'invoice_amount' AS column_name, count(*) FILTER (WHERE "invoice_amount" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'invoice_exception_count' AS column_name, count(*) FILTER (WHERE "invoice_exception_count" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'late_invoice_count' AS column_name, count(*) FILTER (WHERE "late_invoice_count" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'work_order_count' AS column_name, count(*) FILTER (WHERE "work_order_count" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'overdue_work_order_count' AS column_name, count(*) FILTER (WHERE "overdue_work_order_count" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'avg_estimated_cost' AS column_name, count(*) FILTER (WHERE "avg_estimated_cost" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'income_variance' AS column_name, count(*) FILTER (WHERE "income_variance" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'expense_variance' AS column_name, count(*) FILTER (WHERE "expense_variance" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'monthly_summary_inputs' AS table_name, 'ai_prompt_ready_note' AS column_name, count(*) FILTER (WHERE "ai_prompt_ready_note" IS NULL) AS missing_rows, count(*) AS n FROM monthly_summary_inputs
    UNION ALL SELECT 'raw_comparables' AS table_name, 'boro_block_lot' AS column_name, count(*) FILTER (WHERE "boro_block_lot" IS NULL) AS missing_rows, count(*) AS n FROM raw_comparables
    UNION ALL SELECT 'raw_comparables' AS table_name, 'address' AS column_name, count(*) FILTER (WHERE "address" IS NULL) AS missing_rows, count(*) AS n FROM raw_comparables
    UNION ALL SELECT 'raw_comparables' AS table_name, 'neighborhood' AS column_name, count(*) FILTER (WHERE "neighborhood" IS NULL) AS missing_rows, count(*) AS n FROM raw_comparables
    UNION ALL SELECT 'raw_comparables' AS table_name, 'building_classification' AS column_name, count(*) FILTER (WHERE "building_classification" IS NULL) AS missing_rows, count(*) AS n FROM raw_comparables
    UNION ALL SELECT 'raw_comparables' AS table_name, 'total_units' AS column_name, count(*) FILTER (WHERE "total_units" IS NULL) AS missing_rows, count(*) AS n FROM raw_comparables
    UNION ALL SELECT 'raw_comparables' AS table_name, 'year_built' AS column_name, count(*) FILTER (WHERE "year_built" IS NULL) AS missing_rows, count(*) AS n FROM raw_comparables
    UNION ALL SELECT 'raw_comparables' AS table_name, 'gross_sqft' AS column_name, count(*) FILTER (WHERE "gross_sqft" IS NULL) AS missing_rows, count(*) AS n FROM raw_comparables
    UNION ALL SELECT 'raw_comparables' AS table_name, 'estimated_gross_income' AS column_name, count(*) FILTER (WHERE "estimated_gross_income" IS NULL) AS missing_rows, count(*) AS n FROM raw_comparables
    UNION ALL SELECT 'raw_comparables' AS table_name, 'estimated_expense' AS column_name, count(*) FILTER (WHERE "estimated_expense" IS NULL) AS missing_rows, count(*) AS n FROM raw_comparables
    UNION ALL SELECT 'raw_comparables' AS table_name, 'net_operating_income' AS column_name, count(*) FILTER (WHERE "net_operating_income" IS NULL) AS missing_rows, count(*) AS n FROM raw_comparables
    UNION ALL SELECT 'raw_comparables' AS table_name, 'full_market_value' AS column_name, count(*) FILTER (WHERE "full_market_value" IS NULL) AS missing_rows, count(*) AS n FROM raw_comparables
    UNION ALL SELECT 'raw_comparables' AS table_name, 'report_year' AS column_name, count(*) FILTER (WHERE "report_year" IS NULL) AS missing_rows, count(*) AS n FROM raw_comparables
)
SELECT table_name, column_name, missing_rows,
       CAST(CAST((20000 * missing_rows + n) // (2 * n) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(9,4)) AS missing_pct
FROM c WHERE missing_rows > 0
