-- uses: flagged_history, stg_versions
WITH facts AS (
    SELECT h.*, v.crate_id, v.yanked FROM flagged_history h JOIN stg_versions v ON v.id = h.version_id
), newest AS (
    SELECT d.crate_id, d.date, first(v.id ORDER BY v.created_at DESC, v.id DESC) AS newest_id
    FROM (SELECT DISTINCT crate_id, date FROM facts) d
    JOIN stg_versions v ON v.crate_id = d.crate_id AND v.created_at::DATE <= d.date
    GROUP BY ALL
), monthly AS (
    SELECT crate_id, month, sum(downloads)::BIGINT AS downloads,
        sum(IF(version_id = newest_id, downloads, 0))::BIGINT AS newest_downloads,
        sum(IF(yanked, downloads, 0))::BIGINT AS yanked_downloads
    FROM facts LEFT JOIN newest USING (crate_id, date) GROUP BY ALL
)
SELECT *, IF(downloads > 0, newest_downloads / downloads * 100, NULL) AS newest_pct FROM monthly
