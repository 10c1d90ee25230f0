WITH now AS (
    SELECT d.crate_id, c.id AS dependent, kind
    FROM raw_dependencies d JOIN raw_crates c ON c.default_version_id = d.version_id AND c.id <> d.crate_id
), ever AS (
    SELECT d.crate_id, count(DISTINCT v.crate_id) AS n
    FROM raw_dependencies d JOIN raw_versions v ON v.id = d.version_id AND v.crate_id <> d.crate_id
    GROUP BY d.crate_id
)
SELECT c.id AS crate_id, count(DISTINCT dependent) AS dependents,
    count(DISTINCT dependent) FILTER (kind = 0) AS normal_dependents,
    count(DISTINCT dependent) FILTER (kind = 1) AS build_dependents,
    count(DISTINCT dependent) FILTER (kind = 2) AS dev_dependents,
    coalesce(max(n), 0) AS ever_dependents
FROM raw_crates c LEFT JOIN now ON now.crate_id = c.id LEFT JOIN ever ON ever.crate_id = c.id
GROUP BY c.id
