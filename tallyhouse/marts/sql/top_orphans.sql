-- uses: orphan_rows
SELECT version_id, count(*) AS record_count, sum(downloads)::BIGINT AS total_downloads,
    min(date) AS first_seen, max(date) AS last_seen, last_seen - first_seen AS days_active
FROM orphan_rows
GROUP BY version_id
QUALIFY row_number() OVER (ORDER BY total_downloads DESC, version_id) <= 30
