WITH members AS (
    SELECT a.id, c.id AS crate_id, c.downloads, bool_or(d.id = a.id) AS direct
    FROM raw_categories a
    JOIN raw_categories d ON d.id = a.id OR starts_with(d.category, a.category || '::')
    JOIN raw_crates_categories l ON l.category_id = d.id
    JOIN raw_crates c ON c.id = l.crate_id
    GROUP BY ALL
)
SELECT id AS category_id, category, len(string_split(category, '::')) AS depth,
    count(*) FILTER (direct) AS direct_crates, count(crate_id) AS total_crates,
    coalesce(sum(downloads), 0)::BIGINT AS total_downloads
FROM raw_categories LEFT JOIN members USING (id)
GROUP BY id, category
