-- uses: flagged_history
SELECT month, count(*) AS total_records, count(*) FILTER (orphan) AS orphan_records,
    orphan_records * 100 / total_records AS orphan_percentage
FROM flagged_history
GROUP BY month
