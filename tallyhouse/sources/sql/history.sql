-- The dump's valid downloads and the archived days before them.
-- uses: stg_version_downloads, archive_rows
SELECT * FROM stg_version_downloads
UNION ALL
SELECT * FROM archive_rows WHERE date < (SELECT coalesce(min(date), 'infinity') FROM stg_version_downloads)
