-- uses: flagged_history
SELECT month, count(*) AS distinct_orphan_ids, sum(n)::BIGINT AS orphan_records, sum(total)::BIGINT AS orphan_downloads
FROM (SELECT month, version_id, count(*) AS n, sum(downloads) AS total FROM flagged_history WHERE orphan GROUP BY ALL)
GROUP BY month
