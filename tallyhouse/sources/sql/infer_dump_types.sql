-- The outer joins give an empty table one row of nulls, so that its columns are listed too.
WITH cells AS (
    SELECT 'raw_crates' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN raw_crates t ON true)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_versions' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN raw_versions t ON true)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_dependencies' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN raw_dependencies t ON true)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_version_downloads' AS table_name, *
    FROM (SELECT COLUMNS(t.*)::VARCHAR FROM (SELECT 1) LEFT JOIN raw_version_downloads t ON true)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(v) AS present_values,
    CASE
        WHEN bool_and(lower(v) IN ('t', 'f', 'true', 'false')) THEN 'boolean'
        WHEN bool_and(regexp_full_match(v, '[+-]?\d+')) AND count(TRY_CAST(v AS BIGINT)) = count(v) THEN 'bigint'
        WHEN bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
        WHEN bool_and(regexp_full_match(v, '\d{4}-\d\d-\d\d')) THEN 'date'
        WHEN bool_and(regexp_full_match(v, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?([+-]\d\d(:\d\d)?)?')) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM (SELECT *, nullif(value, '') AS v FROM cells)
GROUP BY table_name, column_name
