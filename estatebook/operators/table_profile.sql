-- One profile row per input table: rows, columns, repeated full rows, null cells, columns with nulls.
SELECT 'property_base' AS table_name, count(*) AS row_count, CAST(20 AS INTEGER) AS column_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM property_base)) AS duplicate_rows,
           CAST(count(*) FILTER (WHERE "property_id" IS NULL) + count(*) FILTER (WHERE "source_boro_block_lot" IS NULL) + count(*) FILTER (WHERE "address" IS NULL) + count(*) FILTER (WHERE "borough" IS NULL) + count(*) FILTER (WHERE "neighborhood" IS NULL) + count(*) FILTER (WHERE "building_classification" IS NULL) + count(*) FILTER (WHERE "asset_type" IS NULL) + count(*) FILTER (WHERE "total_units" IS NULL) + count(*) FILTER (WHERE "year_built" IS NULL) + count(*) FILTER (WHERE "gross_sqft" IS NULL) + count(*) FILTER (WHERE "base_estimated_gross_income" IS NULL) + count(*) FILTER (WHERE "base_estimated_expense" IS NULL) + count(*) FILTER (WHERE "base_net_operating_income" IS NULL) + count(*) FILTER (WHERE "base_full_market_value" IS NULL) + count(*) FILTER (WHERE "source_report_year" IS NULL) + count(*) FILTER (WHERE "property_manager_id" IS NULL) + count(*) FILTER (WHERE "client_account_id" IS NULL) + count(*) FILTER (WHERE "asset_status" IS NULL) + count(*) FILTER (WHERE "source_dataset" IS NULL) + count(*) FILTER (WHERE "source_is_real" IS NULL) AS BIGINT) AS missing_cells,
           CAST(CASE WHEN count(*) FILTER (WHERE "property_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "source_boro_block_lot" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "address" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "borough" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "neighborhood" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "building_classification" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "asset_type" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "total_units" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "year_built" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "gross_sqft" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "base_estimated_gross_income" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "base_estimated_expense" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "base_net_operating_income" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "base_full_market_value" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "source_report_year" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "property_manager_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "client_account_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "asset_status" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "source_dataset" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "source_is_real" IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS columns_with_missing
    FROM property_base
UNION ALL
SELECT 'property_managers' AS table_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM property_managers)) AS duplicate_rows,
           CAST(count(*) FILTER (WHERE "property_manager_id" IS NULL) + count(*) FILTER (WHERE "property_manager_name" IS NULL) + count(*) FILTER (WHERE "market_region" IS NULL) + count(*) FILTER (WHERE "assignment_start_date" IS NULL) + count(*) FILTER (WHERE "synthetic_record" IS NULL) AS BIGINT) AS missing_cells,
           CAST(CASE WHEN count(*) FILTER (WHERE "property_manager_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "property_manager_name" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "market_region" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "assignment_start_date" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "synthetic_record" IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS columns_with_missing
    FROM property_managers
UNION ALL
SELECT 'tenants' AS table_name, count(*) AS row_count, CAST(12 AS INTEGER) AS column_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tenants)) AS duplicate_rows,
           CAST(count(*) FILTER (WHERE "tenant_id" IS NULL) + count(*) FILTER (WHERE "property_id" IS NULL) + count(*) FILTER (WHERE "tenant_name" IS NULL) + count(*) FILTER (WHERE "tenant_category" IS NULL) + count(*) FILTER (WHERE "occupied_sqft" IS NULL) + count(*) FILTER (WHERE "unit_count" IS NULL) + count(*) FILTER (WHERE "lease_start_date" IS NULL) + count(*) FILTER (WHERE "lease_end_date" IS NULL) + count(*) FILTER (WHERE "monthly_rent" IS NULL) + count(*) FILTER (WHERE "security_deposit" IS NULL) + count(*) FILTER (WHERE "tenant_status" IS NULL) + count(*) FILTER (WHERE "synthetic_record" IS NULL) AS BIGINT) AS missing_cells,
           CAST(CASE WHEN count(*) FILTER (WHERE "tenant_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "property_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "tenant_name" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "tenant_category" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "occupied_sqft" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "unit_count" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "lease_start_date" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "lease_end_date" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "monthly_rent" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "security_deposit" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "tenant_status" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "synthetic_record" IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS columns_with_missing
    FROM tenants
UNION ALL
SELECT 'vendor_master' AS table_name, count(*) AS row_count, CAST(4 AS INTEGER) AS column_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vendor_master)) AS duplicate_rows,
           CAST(count(*) FILTER (WHERE "vendor_id" IS NULL) + count(*) FILTER (WHERE "vendor_name" IS NULL) + count(*) FILTER (WHERE "default_invoice_category" IS NULL) + count(*) FILTER (WHERE "synthetic_record" IS NULL) AS BIGINT) AS missing_cells,
           CAST(CASE WHEN count(*) FILTER (WHERE "vendor_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "vendor_name" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "default_invoice_category" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "synthetic_record" IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS columns_with_missing
    FROM vendor_master
UNION ALL
SELECT 'monthly_financials' AS table_name, count(*) AS row_count, CAST(16 AS INTEGER) AS column_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM monthly_financials)) AS duplicate_rows,
           CAST(count(*) FILTER (WHERE "financial_id" IS NULL) + count(*) FILTER (WHERE "property_id" IS NULL) + count(*) FILTER (WHERE "month" IS NULL) + count(*) FILTER (WHERE "budget_income" IS NULL) + count(*) FILTER (WHERE "actual_income" IS NULL) + count(*) FILTER (WHERE "income_variance" IS NULL) + count(*) FILTER (WHERE "income_variance_pct" IS NULL) + count(*) FILTER (WHERE "budget_expenses" IS NULL) + count(*) FILTER (WHERE "actual_expenses" IS NULL) + count(*) FILTER (WHERE "expense_variance" IS NULL) + count(*) FILTER (WHERE "expense_variance_pct" IS NULL) + count(*) FILTER (WHERE "net_operating_income" IS NULL) + count(*) FILTER (WHERE "ebitda" IS NULL) + count(*) FILTER (WHERE "occupancy_rate" IS NULL) + count(*) FILTER (WHERE "management_fee" IS NULL) + count(*) FILTER (WHERE "synthetic_record" IS NULL) AS BIGINT) AS missing_cells,
           CAST(CASE WHEN count(*) FILTER (WHERE "financial_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "property_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "month" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "budget_income" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "actual_income" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "income_variance" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "income_variance_pct" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "budget_expenses" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "actual_expenses" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "expense_variance" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "expense_variance_pct" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "net_operating_income" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "ebitda" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "occupancy_rate" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "management_fee" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "synthetic_record" IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS columns_with_missing
    FROM monthly_financials
UNION ALL
SELECT 'accounts_receivable' AS table_name, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts_receivable)) AS duplicate_rows,
           CAST(count(*) FILTER (WHERE "ar_id" IS NULL) + count(*) FILTER (WHERE "property_id" IS NULL) + count(*) FILTER (WHERE "tenant_id" IS NULL) + count(*) FILTER (WHERE "month" IS NULL) + count(*) FILTER (WHERE "billed_rent" IS NULL) + count(*) FILTER (WHERE "amount_paid" IS NULL) + count(*) FILTER (WHERE "outstanding_balance" IS NULL) + count(*) FILTER (WHERE "aging_bucket" IS NULL) + count(*) FILTER (WHERE "collection_priority" IS NULL) + count(*) FILTER (WHERE "synthetic_record" IS NULL) AS BIGINT) AS missing_cells,
           CAST(CASE WHEN count(*) FILTER (WHERE "ar_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "property_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "tenant_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "month" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "billed_rent" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "amount_paid" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "outstanding_balance" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "aging_bucket" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "collection_priority" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "synthetic_record" IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS columns_with_missing
    FROM accounts_receivable
UNION ALL
SELECT 'vendor_invoices' AS table_name, count(*) AS row_count, CAST(17 AS INTEGER) AS column_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vendor_invoices)) AS duplicate_rows,
           CAST(count(*) FILTER (WHERE "invoice_id" IS NULL) + count(*) FILTER (WHERE "property_id" IS NULL) + count(*) FILTER (WHERE "vendor_id" IS NULL) + count(*) FILTER (WHERE "vendor_name" IS NULL) + count(*) FILTER (WHERE "invoice_number" IS NULL) + count(*) FILTER (WHERE "invoice_category" IS NULL) + count(*) FILTER (WHERE "invoice_date" IS NULL) + count(*) FILTER (WHERE "due_date" IS NULL) + count(*) FILTER (WHERE "paid_date" IS NULL) + count(*) FILTER (WHERE "invoice_amount" IS NULL) + count(*) FILTER (WHERE "approval_status" IS NULL) + count(*) FILTER (WHERE "gl_code" IS NULL) + count(*) FILTER (WHERE "late_payment_flag" IS NULL) + count(*) FILTER (WHERE "potential_duplicate_invoice_flag" IS NULL) + count(*) FILTER (WHERE "missing_gl_code_flag" IS NULL) + count(*) FILTER (WHERE "compliance_flag" IS NULL) + count(*) FILTER (WHERE "synthetic_record" IS NULL) AS BIGINT) AS missing_cells,
           CAST(CASE WHEN count(*) FILTER (WHERE "invoice_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "property_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "vendor_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "vendor_name" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "invoice_number" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "invoice_category" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "invoice_date" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "due_date" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "paid_date" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "invoice_amount" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "approval_status" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "gl_code" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "late_payment_flag" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "potential_duplicate_invoice_flag" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "missing_gl_code_flag" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "compliance_flag" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "synthetic_record" IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS columns_with_missing
    FROM vendor_invoices
UNION ALL
SELECT 'work_orders' AS table_name, count(*) AS row_count, CAST(15 AS INTEGER) AS column_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM work_orders)) AS duplicate_rows,
           CAST(count(*) FILTER (WHERE "work_order_id" IS NULL) + count(*) FILTER (WHERE "property_id" IS NULL) + count(*) FILTER (WHERE "tenant_id" IS NULL) + count(*) FILTER (WHERE "opened_date" IS NULL) + count(*) FILTER (WHERE "closed_date" IS NULL) + count(*) FILTER (WHERE "work_order_category" IS NULL) + count(*) FILTER (WHERE "priority" IS NULL) + count(*) FILTER (WHERE "status" IS NULL) + count(*) FILTER (WHERE "sla_days" IS NULL) + count(*) FILTER (WHERE "days_to_close" IS NULL) + count(*) FILTER (WHERE "overdue_flag" IS NULL) + count(*) FILTER (WHERE "estimated_cost" IS NULL) + count(*) FILTER (WHERE "vendor_id" IS NULL) + count(*) FILTER (WHERE "vendor_name" IS NULL) + count(*) FILTER (WHERE "synthetic_record" IS NULL) AS BIGINT) AS missing_cells,
           CAST(CASE WHEN count(*) FILTER (WHERE "work_order_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "property_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "tenant_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "opened_date" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "closed_date" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "work_order_category" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "priority" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "status" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "sla_days" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "days_to_close" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "overdue_flag" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "estimated_cost" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "vendor_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "vendor_name" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "synthetic_record" IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS columns_with_missing
    FROM work_orders
UNION ALL
SELECT 'compliance_reviews' AS table_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM compliance_reviews)) AS duplicate_rows,
           CAST(count(*) FILTER (WHERE "review_id" IS NULL) + count(*) FILTER (WHERE "property_id" IS NULL) + count(*) FILTER (WHERE "month" IS NULL) + count(*) FILTER (WHERE "review_type" IS NULL) + count(*) FILTER (WHERE "issue_category" IS NULL) + count(*) FILTER (WHERE "severity" IS NULL) + count(*) FILTER (WHERE "finding_description" IS NULL) + count(*) FILTER (WHERE "recommendation" IS NULL) + count(*) FILTER (WHERE "status" IS NULL) + count(*) FILTER (WHERE "owner" IS NULL) + count(*) FILTER (WHERE "synthetic_record" IS NULL) AS BIGINT) AS missing_cells,
           CAST(CASE WHEN count(*) FILTER (WHERE "review_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "property_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "month" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "review_type" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "issue_category" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "severity" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "finding_description" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "recommendation" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "status" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "owner" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "synthetic_record" IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS columns_with_missing
    FROM compliance_reviews
UNION ALL
SELECT 'leasing_pipeline' AS table_name, count(*) AS row_count, CAST(11 AS INTEGER) AS column_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM leasing_pipeline)) AS duplicate_rows,
           CAST(count(*) FILTER (WHERE "opportunity_id" IS NULL) + count(*) FILTER (WHERE "property_id" IS NULL) + count(*) FILTER (WHERE "prospect_name" IS NULL) + count(*) FILTER (WHERE "stage" IS NULL) + count(*) FILTER (WHERE "probability" IS NULL) + count(*) FILTER (WHERE "expected_monthly_rent" IS NULL) + count(*) FILTER (WHERE "weighted_monthly_rent" IS NULL) + count(*) FILTER (WHERE "expected_lease_start" IS NULL) + count(*) FILTER (WHERE "space_sqft" IS NULL) + count(*) FILTER (WHERE "source" IS NULL) + count(*) FILTER (WHERE "synthetic_record" IS NULL) AS BIGINT) AS missing_cells,
           CAST(CASE WHEN count(*) FILTER (WHERE "opportunity_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "property_id" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "prospect_name" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "stage" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "probability" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "expected_monthly_rent" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "weighted_monthly_rent" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "expected_lease_start" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "space_sqft" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "source" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "synthetic_record" IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS columns_with_missing
    FROM leasing_pipeline
UNION ALL
SELECT 'monthly_summary_inputs' AS table_name, count(*) AS row_count, CAST(21 AS INTEGER) AS column_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM monthly_summary_inputs)) AS duplicate_rows,
           CAST(count(*) FILTER (WHERE "month" IS NULL) + count(*) FILTER (WHERE "portfolio_budget_income" IS NULL) + count(*) FILTER (WHERE "portfolio_actual_income" IS NULL) + count(*) FILTER (WHERE "portfolio_budget_expenses" IS NULL) + count(*) FILTER (WHERE "portfolio_actual_expenses" IS NULL) + count(*) FILTER (WHERE "portfolio_noi" IS NULL) + count(*) FILTER (WHERE "portfolio_ebitda" IS NULL) + count(*) FILTER (WHERE "avg_occupancy" IS NULL) + count(*) FILTER (WHERE "total_ar_outstanding" IS NULL) + count(*) FILTER (WHERE "critical_ar_count" IS NULL) + count(*) FILTER (WHERE "high_ar_count" IS NULL) + count(*) FILTER (WHERE "invoice_count" IS NULL) + count(*) FILTER (WHERE "invoice_amount" IS NULL) + count(*) FILTER (WHERE "invoice_exception_count" IS NULL) + count(*) FILTER (WHERE "late_invoice_count" IS NULL) + count(*) FILTER (WHERE "work_order_count" IS NULL) + count(*) FILTER (WHERE "overdue_work_order_count" IS NULL) + count(*) FILTER (WHERE "avg_estimated_cost" IS NULL) + count(*) FILTER (WHERE "income_variance" IS NULL) + count(*) FILTER (WHERE "expense_variance" IS NULL) + count(*) FILTER (WHERE "ai_prompt_ready_note" IS NULL) AS BIGINT) AS missing_cells,
           CAST(CASE WHEN count(*) FILTER (WHERE "month" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "portfolio_budget_income" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "portfolio_actual_income" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "portfolio_budget_expenses" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "portfolio_actual_expenses" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "portfolio_noi" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "portfolio_ebitda" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "avg_occupancy" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "total_ar_outstanding" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "critical_ar_count" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "high_ar_count" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "invoice_count" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "invoice_amount" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "invoice_exception_count" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "late_invoice_count" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "work_order_count" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "overdue_work_order_count" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "avg_estimated_cost" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "income_variance" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "expense_variance" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "ai_prompt_ready_note" IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS columns_with_missing
    FROM monthly_summary_inputs
UNION ALL
SELECT 'raw_comparables' AS table_name, count(*) AS row_count, CAST(12 AS INTEGER) AS column_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_comparables)) AS duplicate_rows,
           CAST(count(*) FILTER (WHERE "boro_block_lot" IS NULL) + count(*) FILTER (WHERE "address" IS NULL) + count(*) FILTER (WHERE "neighborhood" IS NULL) + count(*) FILTER (WHERE "building_classification" IS NULL) + count(*) FILTER (WHERE "total_units" IS NULL) + count(*) FILTER (WHERE "year_built" IS NULL) + count(*) FILTER (WHERE "gross_sqft" IS NULL) + count(*) FILTER (WHERE "estimated_gross_income" IS NULL) + count(*) FILTER (WHERE "estimated_expense" IS NULL) + count(*) FILTER (WHERE "net_operating_income" IS NULL) + count(*) FILTER (WHERE "full_market_value" IS NULL) + count(*) FILTER (WHERE "report_year" IS NULL) AS BIGINT) AS missing_cells,
           CAST(CASE WHEN count(*) FILTER (WHERE "boro_block_lot" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "address" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "neighborhood" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "building_classification" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "total_units" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "year_built" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "gross_sqft" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "estimated_gross_income" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "estimated_expense" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "net_operating_income" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "full_market_value" IS NULL) > 0 THEN 1 ELSE 0 END + CASE WHEN count(*) FILTER (WHERE "report_year" IS NULL) > 0 THEN 1 ELSE 0 END AS INTEGER) AS columns_with_missing
    FROM raw_comparables
