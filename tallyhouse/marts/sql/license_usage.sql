WITH worded AS (
    SELECT c.downloads, regexp_extract_all(lower(coalesce(v.license, '')), '[^\s/()]+') AS words
    FROM raw_crates c JOIN raw_versions v ON v.id = c.default_version_id
), named AS (
    SELECT downloads, list_distinct(
        [w FOR w, i IN words IF w NOT IN ('or', 'and', 'with') AND (i = 1 OR words[i - 1] <> 'with')]
    ) AS names
    FROM worded
)
SELECT license, count(*) AS crates, count(*) FILTER (len(names) <= 1) AS sole_crates,
    coalesce(sum(downloads), 0)::BIGINT AS downloads
FROM (SELECT *, unnest(IF(len(names) = 0, ['(none)'], names)) AS license FROM named)
GROUP BY license
