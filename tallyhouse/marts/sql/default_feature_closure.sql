WITH RECURSIVE defined AS (
    SELECT id, unnest(map_entries(TRY_CAST(TRY_CAST(features AS JSON) AS MAP(VARCHAR, VARCHAR[]))), max_depth := 2)
    FROM raw_versions
), entries AS (
    SELECT id, key, unnest(value) AS entry FROM defined
), reached AS (
    SELECT id, key FROM defined WHERE key = 'default'
    UNION
    SELECT id, entry FROM reached JOIN entries USING (id, key)
)
SELECT d.id AS version_id, count(*) - 1 AS defined_features, count(r.id) - 1 AS enabled_features,
    coalesce(string_agg(r.key, ',' ORDER BY r.key) FILTER (r.key <> 'default'), '') AS enabled_names
FROM defined d LEFT JOIN reached r ON r.id = d.id AND r.key = d.key
GROUP BY d.id
HAVING count(r.id) > 0
