SELECT id AS crate_id, default_version_id AS version_id, num_versions
FROM raw_crates
WHERE default_version_id IS NOT NULL
