-- Per property: the commonest category among active work orders, ties to the first name.
WITH c AS (
    SELECT property_id, work_order_category, count(*) AS n
    FROM work_orders
    WHERE status IS NOT NULL AND status <> 'Closed'
    GROUP BY property_id, work_order_category
), r AS (
    SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY n DESC, work_order_category ASC NULLS FIRST) AS rn
    FROM c
)
SELECT property_id, work_order_category AS largest_active_backlog_category, n AS largest_active_backlog_count
FROM r WHERE rn = 1
