SELECT * EXCLUDE (downloads, default_version_id, num_versions) REPLACE (
    timezone('UTC', TRY_CAST(created_at || IF(regexp_matches(created_at, ':.*[+-]'), '', '+00') AS TIMESTAMPTZ)) AS created_at,
    timezone('UTC', TRY_CAST(updated_at || IF(regexp_matches(updated_at, ':.*[+-]'), '', '+00') AS TIMESTAMPTZ)) AS updated_at
)
FROM raw_crates
