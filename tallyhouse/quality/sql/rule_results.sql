-- Each data test with its failures and, for a constraint, its violations.
-- uses: declared_rules, staged_cells
WITH counted AS (SELECT table_name, column_name, value, count(*) AS n FROM staged_cells GROUP BY ALL)
SELECT r.table_name, r.column_name, test, severity, is_constraint, arguments,
    coalesce(sum(CASE test
        WHEN 'not_null' THEN IF(c.value IS NULL, c.n, 0)
        WHEN 'unique' THEN IF(c.value IS NOT NULL AND c.n > 1, 1, 0)
        WHEN 'relationships' THEN IF(c.value IS NOT NULL AND parent.value IS NULL, c.n, 0)
        WHEN 'accepted_values' THEN IF(NOT list_contains(arguments, c.value), 1, 0)
        WHEN 'forbidden_name' THEN IF(list_contains(arguments, lower(c.value)), c.n, 0)
    END), 0)::BIGINT AS failures,
    IF(test = 'unique', coalesce(sum(c.n - 1) FILTER (c.value IS NOT NULL), 0), failures)::BIGINT AS violations,
    count(*) FILTER (test = 'not_null' AND c.value = '') > 0 AS has_empty_text
FROM declared_rules r
LEFT JOIN counted c ON (c.table_name, c.column_name) = (r.table_name, r.column_name)
LEFT JOIN counted parent ON parent.table_name = arguments[1] AND parent.column_name = 'id' AND parent.value = c.value
GROUP BY r.table_name, r.column_name, test, severity, is_constraint, arguments
