-- uses: crate_days
WITH aged AS (SELECT *, (SELECT max(date) FROM raw_version_downloads) - date AS age FROM crate_days)
SELECT keyword_id, k.keyword, count(DISTINCT crate_id) AS crates,
    sum(IF(age BETWEEN 1 AND 28, downloads, 0))::BIGINT AS recent_downloads,
    sum(IF(age BETWEEN 29 AND 56, downloads, 0))::BIGINT AS earlier_downloads,
    (recent_downloads - earlier_downloads) / nullif(earlier_downloads, 0) * 100 AS growth_pct
FROM (SELECT DISTINCT * FROM raw_crates_keywords)
JOIN raw_keywords k ON k.id = keyword_id
LEFT JOIN aged USING (crate_id)
GROUP BY keyword_id, k.keyword
