-- uses: flagged_history
SELECT *,
    IF(total_records > 0, orphan_records / total_records * 100, 0) AS pct_of_records,
    IF(total_downloads > 0, orphan_downloads / total_downloads * 100, 0) AS pct_of_downloads,
    IF(total_versions > 0, orphan_versions / total_versions * 100, 0) AS pct_of_versions,
    coalesce(latest - earliest, 0) AS span_days,
    IF(avg_orphan <> 0 AND avg_all > 0, (avg_orphan - avg_all) / avg_all * 100, NULL) AS pct_diff
FROM (
    SELECT (SELECT count(*) FROM raw_crates) AS total_crates,
        (SELECT count(*) FROM raw_versions) AS total_versions,
        count(*) AS total_records,
        coalesce(sum(downloads), 0)::BIGINT AS total_downloads,
        count(*) FILTER (orphan) AS orphan_records,
        coalesce(sum(downloads) FILTER (orphan), 0)::BIGINT AS orphan_downloads,
        count(DISTINCT version_id) FILTER (orphan) AS orphan_versions,
        min(date) FILTER (orphan) AS earliest,
        max(date) FILTER (orphan) AS latest,
        coalesce(avg(downloads) FILTER (orphan), 0) AS avg_orphan,
        coalesce(avg(downloads), 0) AS avg_all
    FROM flagged_history
)
