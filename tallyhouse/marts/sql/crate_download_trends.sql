-- uses: flagged_history
WITH monthly AS (
    SELECT v.crate_id, month, sum(h.downloads)::BIGINT AS downloads
    FROM flagged_history h JOIN raw_versions v ON v.id = h.version_id GROUP BY ALL
)
SELECT m.*, coalesce(p.downloads, 0) AS previous_downloads,
    IF(p.downloads > 0, (m.downloads - p.downloads) / p.downloads * 100, NULL) AS growth_pct,
    (sum(m.downloads) OVER (PARTITION BY m.crate_id ORDER BY m.month))::BIGINT AS cumulative_downloads,
    rank() OVER (PARTITION BY m.month ORDER BY m.downloads DESC) AS month_rank
FROM monthly m LEFT JOIN monthly p ON p.crate_id = m.crate_id AND p.month = m.month - INTERVAL 1 MONTH
