-- uses: flagged_history
SELECT *, IF(sum(downloads) OVER months > 0, downloads / sum(downloads) OVER months * 100, NULL) AS share_pct
FROM (
    SELECT month, coalesce(v.edition, 0) AS edition, count(DISTINCT v.id) AS versions,
        count(DISTINCT v.crate_id) AS crates, sum(h.downloads)::BIGINT AS downloads
    FROM flagged_history h JOIN raw_versions v ON v.id = h.version_id GROUP BY ALL
)
WINDOW months AS (PARTITION BY month)
