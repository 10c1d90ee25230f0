-- All columns of the dictionary but the descriptions, which are prose.
-- uses: declared_rules, staged_cells
WITH measured AS (
    SELECT table_name, column_name, count(*) FILTER (value IS NULL) / count(*) * 100 AS null_pct
    FROM staged_cells GROUP BY table_name, column_name
), tests AS (
    SELECT table_name, column_name, string_agg(test, ',' ORDER BY test) AS rules FROM declared_rules GROUP BY ALL
)
SELECT table_name, column_name, coalesce(rules, '') AS rules, null_pct,
    CASE
        WHEN regexp_full_match(column_name, 'id|.*_(id|by|cnt|size)|.*kind|downloads|edition|max_features|num_versions') THEN 'bigint'
        WHEN column_name IN ('optional', 'default_features', 'yanked', 'has_lib') THEN 'boolean'
        WHEN column_name IN ('created_at', 'updated_at') THEN 'timestamp_ntz'
        WHEN column_name = 'date' THEN 'date'
        ELSE 'string'
    END AS data_type
FROM measured LEFT JOIN tests USING (table_name, column_name)
