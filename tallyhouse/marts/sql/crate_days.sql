-- The dump's valid downloads per package and day.
-- uses: stg_version_downloads
SELECT v.crate_id, d.date, sum(d.downloads)::BIGINT AS downloads
FROM stg_version_downloads d JOIN raw_versions v ON v.id = d.version_id
GROUP BY v.crate_id, d.date
