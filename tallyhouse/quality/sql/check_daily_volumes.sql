-- uses: history
WITH days AS (
    SELECT date, count(*) AS records, sum(downloads)::BIGINT AS downloads FROM history GROUP BY date
), calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM days
), usual AS (
    SELECT c.date, median(d.records)::DOUBLE AS usual_records, median(d.downloads)::DOUBLE AS usual_downloads
    FROM calendar c LEFT JOIN days d ON c.date - d.date IN (7, 14, 21, 28)
    GROUP BY c.date
)
SELECT u.*, coalesce(d.records, 0) AS records, coalesce(d.downloads, 0) AS downloads,
    CASE
        WHEN d.records IS NULL THEN 'missing'
        WHEN usual_records IS NULL THEN 'unknown'
        WHEN 2 * d.records < usual_records OR 2 * d.downloads < usual_downloads THEN 'low'
        WHEN d.records > 2 * usual_records OR d.downloads > 2 * usual_downloads THEN 'high'
        ELSE 'normal'
    END AS status
FROM usual u LEFT JOIN days d USING (date)
