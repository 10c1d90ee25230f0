-- uses: flagged_history
SELECT month, count(DISTINCT date) AS days, count(*) AS records, sum(downloads)::BIGINT AS total_downloads,
    coalesce(sum(downloads) FILTER (orphan), 0)::BIGINT AS orphan_downloads
FROM flagged_history
GROUP BY month
