-- uses: resolve_requirements
WITH latest AS (
    SELECT crate_id, id, num FROM raw_versions
    WHERE yanked = 'f' AND regexp_full_match(num_no_build, '\d+\.\d+\.\d+')
    QUALIFY row_number() OVER (
        PARTITION BY crate_id ORDER BY TRY_CAST(string_split(num_no_build, '.') AS HUGEINT[]) DESC, id DESC
    ) = 1
)
SELECT DISTINCT c.id AS crate_id, d.crate_id AS needed_crate_id, d.req, v.num AS resolved_num, l.num AS latest_num
FROM raw_crates c
JOIN raw_dependencies d ON d.version_id = c.default_version_id
JOIN resolve_requirements r ON r.crate_id = d.crate_id AND r.req = d.req
JOIN raw_versions v ON v.id = r.version_id
JOIN latest l ON l.crate_id = d.crate_id AND l.id <> r.version_id
