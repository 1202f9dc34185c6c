-- Work orders per opening month.
WITH f AS (
    SELECT *,
        CASE WHEN regexp_full_match(substr(opened_date, 1, 7) || '-01', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(substr(opened_date, 1, 7) || '-01' AS DATE) END AS m
    FROM work_orders
)
SELECT
    m AS month,
    count(*) AS work_order_count,
    CAST(sum(CASE WHEN status IS NOT NULL AND status <> 'Closed' THEN 1 ELSE 0 END) AS BIGINT) AS active_work_order_count,
    CAST(sum(CASE WHEN lower(overdue_flag) IN ('true', '1', 'yes') THEN 1 ELSE 0 END) AS BIGINT) AS overdue_work_order_count,
    CAST(sum(CASE WHEN priority = 'Critical' THEN 1 ELSE 0 END) AS BIGINT) AS critical_work_order_count,
    CAST(CAST(sign(sum(estimated_cost)) * ((2 * abs(CAST(sum(estimated_cost) * 100 AS HUGEINT)) + count(estimated_cost))
        // nullif(2 * count(estimated_cost), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS average_estimated_work_order_cost
FROM f WHERE m IS NOT NULL
GROUP BY m
