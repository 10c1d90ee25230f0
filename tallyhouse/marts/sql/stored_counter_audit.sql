WITH counters (counter, id, stored_value, recounted_value) AS (
    SELECT 'category_crates', id, crates_cnt,
        (SELECT count(DISTINCT crate_id) FROM raw_crates_categories WHERE category_id = id) FROM raw_categories
    UNION ALL SELECT 'keyword_crates', id, crates_cnt,
        (SELECT count(DISTINCT crate_id) FROM raw_crates_keywords WHERE keyword_id = id) FROM raw_keywords
    UNION ALL SELECT 'crate_versions', id, num_versions,
        (SELECT count(*) FROM raw_versions WHERE crate_id = c.id) FROM raw_crates c
    UNION ALL SELECT 'crate_downloads', id, downloads,
        (SELECT coalesce(sum(v.downloads), 0)::BIGINT FROM raw_versions v WHERE crate_id = c.id) FROM raw_crates c
)
SELECT *, stored_value - recounted_value AS difference
FROM counters
WHERE stored_value IS NULL OR stored_value <> recounted_value
