SELECT as_of, max_loaded_at, date_diff('second', max_loaded_at, as_of) AS age_seconds,
    CASE WHEN age_seconds <= 86400 THEN 'pass' WHEN age_seconds <= 3 * 86400 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT max(date)::TIMESTAMP AS max_loaded_at,
        unnest(['2025-02-18 00:00:00', '2025-02-18 06:00:00', '2025-02-20 00:00:00', '2025-02-20 06:00:00'])::TIMESTAMP AS as_of
    FROM raw_version_downloads
)
