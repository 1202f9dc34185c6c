-- Occupancy and probability within [0, 1]; valid lease dates where the end precedes the start.
WITH r AS (
    SELECT 'monthly_financials' AS area, 'occupancy_rate between 0 and 1' AS "check",
           count(*) FILTER (WHERE occupancy_rate < 0 OR occupancy_rate > 1) AS n, ' rows out of range' AS what FROM monthly_financials
    UNION ALL SELECT 'leasing_pipeline', 'probability between 0 and 1',
           count(*) FILTER (WHERE probability < 0 OR probability > 1), ' rows out of range' FROM leasing_pipeline
    UNION ALL SELECT 'tenants', 'lease_end_date on or after lease_start_date',
           count(*) FILTER (WHERE regexp_full_match(lease_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND regexp_full_match(lease_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND try_strptime(lease_end_date, '%Y-%m-%d') < try_strptime(lease_start_date, '%Y-%m-%d')),
           ' leases end before they start' FROM tenants
)
SELECT area, "check", CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(n AS BIGINT) AS failures,
       CAST(n AS VARCHAR) || what AS detail
FROM r
