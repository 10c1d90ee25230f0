-- uses: stg_versions
SELECT crate_id, count(*) AS releases, count(*) FILTER (yanked) AS yanked_releases,
    min(day) AS first_release, max(day) AS last_release, median(gap::DOUBLE) AS median_gap_days,
    max(gap) AS longest_gap_days, DATE '2025-02-17' - max(day) AS days_quiet
FROM (
    SELECT crate_id, yanked, created_at::DATE AS day, day - lag(day) OVER (PARTITION BY crate_id ORDER BY day) AS gap
    FROM stg_versions
)
GROUP BY crate_id
