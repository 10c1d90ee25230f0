-- uses: flagged_history
SELECT year(date) AS year,
    count(DISTINCT version_id) AS total_version_ids,
    count(*) FILTER (orphan) AS orphan_records,
    count(DISTINCT version_id) FILTER (orphan) AS orphan_version_ids,
    sum(downloads * orphan::INT)::BIGINT AS orphan_downloads,
    sum(downloads)::BIGINT AS total_downloads,
    round_even(orphan_version_ids / total_version_ids * 100 * 100, 0) / 100 AS orphan_id_pct,
    round_even(orphan_downloads / nullif(total_downloads, 0) * 100 * 10000, 0) / 10000 AS orphan_download_pct
FROM flagged_history
GROUP BY year(date)
