-- uses: flagged_history
WITH monthly AS (
    SELECT v.crate_id, month, sum(h.downloads) AS downloads
    FROM flagged_history h JOIN raw_versions v ON v.id = h.version_id
    GROUP BY ALL HAVING sum(h.downloads) > 0
), ranked AS (
    SELECT *, row_number() OVER largest_first AS place, sum(downloads) OVER largest_first - downloads AS before,
        sum(downloads) OVER (PARTITION BY month) AS total
    FROM monthly WINDOW largest_first AS (PARTITION BY month ORDER BY downloads DESC, crate_id)
)
SELECT month, count(*) AS crates, sum(downloads)::BIGINT AS downloads,
    count(*) FILTER (100 * before < 50 * total) AS crates_for_50_pct,
    count(*) FILTER (100 * before < 90 * total) AS crates_for_90_pct,
    1 + 1 / count(*) - 2 * sum(place * downloads) / (count(*) * sum(downloads)) AS gini
FROM ranked GROUP BY month
