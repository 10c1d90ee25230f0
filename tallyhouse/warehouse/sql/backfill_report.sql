-- uses: stg_version_downloads, archive_rows
WITH calendar AS (
    SELECT unnest(generate_series(DATE '2024-06-01', min(date) - 1, INTERVAL 1 DAY))::DATE AS date
    FROM stg_version_downloads
), files AS (
    SELECT date, count(*) AS row_count, 21 + sum(length(version_id || ',' || downloads) + 1) AS bytes
    FROM archive_rows WHERE date NOT IN ('2014-11-15', '2024-11-15') GROUP BY date
)
SELECT date,
    CASE WHEN date IN ('2014-11-15', '2024-11-15') THEN 'skipped' WHEN bytes > 0 THEN 'loaded' ELSE 'missing' END AS status,
    coalesce(row_count, 0) AS row_count,
    coalesce(bytes, 0)::BIGINT AS bytes,
    (sum(coalesce(bytes, 0)) OVER (ORDER BY date DESC))::BIGINT AS cumulative_bytes
FROM calendar LEFT JOIN files USING (date)
