-- Compliance reviews per review month.
SELECT
    CAST(month AS DATE) AS month,
    count(*) AS compliance_review_count,
    CAST(sum(CASE WHEN status IS NOT NULL AND status <> 'Resolved' THEN 1 ELSE 0 END) AS BIGINT) AS open_compliance_finding_count,
    CAST(sum(CASE WHEN status IS NOT NULL AND status <> 'Resolved' AND severity = 'High' THEN 1 ELSE 0 END) AS BIGINT) AS open_high_severity_finding_count
FROM compliance_reviews
GROUP BY 1
