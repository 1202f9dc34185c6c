-- Per property with unresolved findings: their number and the High ones.
SELECT property_id,
       count(*) AS property_open_finding_count,
       CAST(sum(CASE WHEN severity = 'High' THEN 1 ELSE 0 END) AS BIGINT) AS property_high_severity_open_count
FROM compliance_reviews
WHERE status IS NOT NULL AND status <> 'Resolved'
GROUP BY property_id
