WITH RECURSIVE edges AS (
    SELECT DISTINCT a.id AS src, b.id AS dst
    FROM raw_crates a
    JOIN raw_dependencies d ON d.version_id = a.default_version_id
    JOIN raw_crates b ON b.id = d.crate_id
    WHERE d.kind IN (0, 1) AND d.optional = 'f' AND d.target IS NULL
), reaches AS (
    SELECT id AS src, id AS dst FROM raw_crates UNION SELECT r.src, e.dst FROM reaches r JOIN edges e ON e.src = r.dst
), declared AS (
    SELECT c.id, TRY_CAST(string_split(rust_version || '.0.0', '.')[:3] AS BIGINT[]) AS numbers
    FROM raw_crates c JOIN raw_versions v ON v.id = c.default_version_id
    WHERE regexp_full_match(rust_version, '[0-9]{1,9}(\.[0-9]{1,9}){0,2}')
), highest AS (
    SELECT src AS id, max(numbers) AS required, first(dst ORDER BY numbers DESC, dst <> src, dst) AS cause_id
    FROM reaches JOIN declared ON declared.id = dst GROUP BY src
)
SELECT id AS crate_id, array_to_string(numbers, '.') AS declared_version,
    array_to_string(required, '.') AS required_version, cause_id, coalesce(numbers < required, false) AS understated
FROM raw_crates LEFT JOIN declared USING (id) LEFT JOIN highest USING (id)
