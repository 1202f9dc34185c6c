-- Aging bucket and collection priority ranks; anything else ranks 0.
SELECT
    ar_id,
    CASE aging_bucket WHEN 'Current' THEN 1 WHEN '1-30' THEN 2 WHEN '31-60' THEN 3
        WHEN '61-90' THEN 4 WHEN '90+' THEN 5 ELSE 0 END AS aging_bucket_rank,
    CASE collection_priority WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3
        WHEN 'Critical' THEN 4 ELSE 0 END AS collection_priority_rank
FROM accounts_receivable
