-- Leases ending within six months after the latest reporting month, with the latest balance.
WITH latest AS (
    SELECT max(try_cast(month AS DATE)) AS m FROM monthly_financials
), ar_latest AS (
    SELECT max(try_cast(month AS DATE)) AS m FROM accounts_receivable
), bal AS (
    SELECT tenant_id, CAST(sum(outstanding_balance) AS DECIMAL(18,2)) AS latest_outstanding_balance
    FROM accounts_receivable WHERE try_cast(month AS DATE) = (SELECT m FROM ar_latest)
    GROUP BY tenant_id
), l AS (
    SELECT *,
        CASE WHEN regexp_full_match(lease_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(lease_start_date AS DATE) END AS s,
        CASE WHEN regexp_full_match(lease_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(lease_end_date AS DATE) END AS e
    FROM tenants
)
SELECT l.tenant_id, l.tenant_name, l.tenant_status, l.property_id, p.address AS property_address,
       pm.property_manager_name, l.e AS lease_end_date,
       CAST(date_diff('month', date_trunc('month', (SELECT m FROM latest)), date_trunc('month', l.e)) AS INTEGER) AS months_to_expiry,
       l.monthly_rent, bal.latest_outstanding_balance
FROM l
LEFT JOIN property_base p ON l.property_id = p.property_id
LEFT JOIN property_managers pm ON p.property_manager_id = pm.property_manager_id
LEFT JOIN bal ON l.tenant_id = bal.tenant_id
WHERE l.s IS NOT NULL AND l.e IS NOT NULL AND l.e >= l.s
  AND l.e > last_day((SELECT m FROM latest))
  AND l.e <= last_day((SELECT m FROM latest) + INTERVAL 6 MONTH)
