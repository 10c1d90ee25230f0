-- uses: stg_versions
WITH steps AS (
    SELECT id AS version_id, crate_id, lag(id) OVER (PARTITION BY crate_id ORDER BY created_at, id) AS previous_version_id
    FROM stg_versions QUALIFY previous_version_id IS NOT NULL
), needs AS (
    SELECT version_id AS id, crate_id AS needed_crate_id, list_sort(list(DISTINCT req)) AS reqs
    FROM raw_dependencies WHERE kind = 0 GROUP BY version_id, crate_id
)
SELECT version_id, needed_crate_id, crate_id, previous_version_id,
    CASE WHEN earlier.reqs IS NULL THEN 'added' WHEN later.reqs IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM (FROM steps JOIN needs ON id = version_id) later
FULL JOIN (FROM steps JOIN needs ON id = previous_version_id) earlier
    USING (version_id, needed_crate_id, crate_id, previous_version_id)
WHERE later.reqs IS DISTINCT FROM earlier.reqs
