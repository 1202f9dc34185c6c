WITH orders AS (
    SELECT DISTINCT ON (work_order_id) property_id, status, sla_days, days_to_close,
        CASE WHEN regexp_full_match(opened_date, '\d{4}-\d\d-\d\d') THEN TRY_CAST(opened_date AS DATE) END AS opened,
        CASE WHEN regexp_full_match(closed_date, '\d{4}-\d\d-\d\d') THEN TRY_CAST(closed_date AS DATE) END AS stated
    FROM work_orders
), spans AS (
    SELECT property_id, status, opened, sla_days, coalesce(stated, opened + days_to_close) AS closed FROM orders
), months AS (
    SELECT m::DATE AS month, last_day(m) AS month_end FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(m)
)
SELECT month, property_id,
    count(*) FILTER (opened >= month) AS opened_count,
    count(*) FILTER (closed BETWEEN month AND month_end) AS closed_count,
    count(*) FILTER (closed IS NULL OR closed > month_end) AS open_count,
    count(*) FILTER ((closed IS NULL OR closed > month_end) AND opened + sla_days < month_end) AS overdue_open_count
FROM spans JOIN months ON opened <= month_end AND (closed IS NULL OR closed >= month)
WHERE (closed IS NULL OR closed >= opened) AND NOT (closed IS NULL AND status IS NOT DISTINCT FROM 'Closed')
GROUP BY ALL
