WITH asked AS (
    SELECT d.crate_id, c.id AS dependent, trim(unnest(string_split(d.features[2:-2], ',')), ' ') AS feature
    FROM raw_dependencies d JOIN raw_crates c ON c.default_version_id = d.version_id
), defined AS (
    SELECT c.id AS crate_id, json_keys(TRY_CAST(v.features AS JSON)) AS names
    FROM raw_crates c JOIN raw_versions v ON v.id = c.default_version_id
)
SELECT crate_id, feature, count(DISTINCT dependent) AS dependents,
    coalesce(bool_or(list_contains(names, feature)), false) AS is_defined
FROM asked LEFT JOIN defined USING (crate_id)
WHERE feature <> ''
GROUP BY crate_id, feature
