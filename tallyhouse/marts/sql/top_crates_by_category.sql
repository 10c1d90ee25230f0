-- uses: crate_days
SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY t.downloads DESC, crate_id) AS position,
    g.category, crate_id, c.name AS crate_name, t.downloads
FROM (SELECT DISTINCT * FROM raw_crates_categories)
JOIN (SELECT crate_id, sum(downloads)::BIGINT AS downloads FROM crate_days GROUP BY crate_id) t USING (crate_id)
JOIN raw_crates c ON c.id = crate_id
JOIN raw_categories g ON g.id = category_id
QUALIFY position <= 10
