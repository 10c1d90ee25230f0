WITH parts AS (
    SELECT *, string_split(split_part(num_no_build, '-', 1), '.') AS numbers,
        string_split(regexp_extract(num_no_build, '-(.*)', 1), '.') AS tags, contains(num_no_build, '-') AS tagged
    FROM raw_versions
    WHERE regexp_full_match(num_no_build, '\d+\.\d+\.\d+(-[0-9A-Za-z-]+(\.[0-9A-Za-z-]+)*)?')
), best AS (
    SELECT * FROM parts
    WHERE NOT list_bool_or([regexp_full_match(x, '0\d+') FOR x IN numbers || tags])
    QUALIFY row_number() OVER (
        PARTITION BY crate_id
        ORDER BY yanked, tagged, [lpad(x, 99, '0') FOR x IN numbers] DESC,
            [IF(regexp_full_match(x, '\d+'), '0' || lpad(x, 99, '0'), '1' || x) FOR x IN tags] DESC, id DESC
    ) = 1
)
SELECT c.id AS crate_id, b.id AS best_version_id, b.num AS best_num, c.default_version_id,
    coalesce(b.id = c.default_version_id, false) AS agrees
FROM raw_crates c LEFT JOIN best b ON b.crate_id = c.id
