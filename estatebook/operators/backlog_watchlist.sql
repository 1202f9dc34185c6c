-- The twelve properties with the heaviest overdue and active backlog.
WITH r AS (
WITH w AS (
    SELECT *,
        status IS NOT NULL AND status <> 'Closed' AS active,
        lower(overdue_flag) IN ('true', '1', 'yes') AS overdue
    FROM work_orders
), g AS (
    SELECT property_id,
        count(*) AS total_work_orders,
        CAST(sum(CASE WHEN active THEN 1 ELSE 0 END) AS BIGINT) AS active_backlog_count,
        CAST(sum(CASE WHEN status = 'Open' THEN 1 ELSE 0 END) AS BIGINT) AS open_work_orders,
        CAST(sum(CASE WHEN status = 'In Progress' THEN 1 ELSE 0 END) AS BIGINT) AS in_progress_work_orders,
        CAST(sum(CASE WHEN status = 'Closed' THEN 1 ELSE 0 END) AS BIGINT) AS closed_work_orders,
        CAST(sum(CASE WHEN overdue THEN 1 ELSE 0 END) AS BIGINT) AS overdue_work_orders,
        CAST(sum(CASE WHEN overdue AND active THEN 1 ELSE 0 END) AS BIGINT) AS overdue_active_backlog_count,
        CAST(sum(CASE WHEN priority = 'Critical' THEN 1 ELSE 0 END) AS BIGINT) AS critical_priority_count,
        CAST(sum(CASE WHEN priority = 'High' THEN 1 ELSE 0 END) AS BIGINT) AS high_priority_count,
        count(DISTINCT vendor_id) AS vendors_assigned,
        CAST(sum(estimated_cost) AS DECIMAL(18,2)) AS estimated_work_order_cost,
        sum(CASE WHEN status = 'Closed' THEN days_to_close END) AS dsum,
        count(CASE WHEN status = 'Closed' THEN days_to_close END) AS dn,
        max(CASE WHEN regexp_full_match(opened_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(opened_date AS DATE) END) AS latest_opened_date
    FROM w GROUP BY property_id
), c AS (
    SELECT property_id, work_order_category, count(*) AS n,
        row_number() OVER (PARTITION BY property_id ORDER BY count(*) DESC, work_order_category ASC NULLS FIRST) AS rn
    FROM w WHERE active GROUP BY property_id, work_order_category
)
SELECT
    g.property_id, p.address AS property_address, p.borough, p.neighborhood, p.asset_type, pm.property_manager_name,
    total_work_orders, active_backlog_count, open_work_orders, in_progress_work_orders, closed_work_orders,
    overdue_work_orders, overdue_active_backlog_count, critical_priority_count, high_priority_count,
    c.work_order_category AS largest_active_backlog_category,
    c.n AS largest_active_backlog_count,
    vendors_assigned, estimated_work_order_cost,
    CAST(CAST(sign(dsum) * ((2 * 10 * abs(dsum) + dn) // nullif(2 * dn, 0)) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(9,1)) AS average_days_to_close,
    latest_opened_date,
    CASE
        WHEN overdue_active_backlog_count > 0 OR critical_priority_count > 0 THEN 'Immediate backlog review'
        WHEN active_backlog_count >= 10 OR high_priority_count >= 5 THEN 'Elevated backlog monitoring'
        WHEN active_backlog_count > 0 THEN 'Routine backlog monitoring'
        ELSE 'No active backlog'
    END AS backlog_status
FROM g
JOIN property_base p ON g.property_id = p.property_id
LEFT JOIN property_managers pm ON p.property_manager_id = pm.property_manager_id
LEFT JOIN c ON g.property_id = c.property_id AND c.rn = 1
)
SELECT property_id, property_address, borough, property_manager_name, active_backlog_count, open_work_orders,
       in_progress_work_orders, overdue_work_orders, overdue_active_backlog_count, critical_priority_count,
       high_priority_count, largest_active_backlog_category, estimated_work_order_cost, backlog_status
FROM r
ORDER BY overdue_active_backlog_count DESC NULLS LAST, active_backlog_count DESC NULLS LAST,
         critical_priority_count DESC NULLS LAST, property_id ASC NULLS LAST
LIMIT 12
