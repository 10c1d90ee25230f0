-- uses: declared_rules, staged_cells
SELECT child.*
FROM (
    SELECT table_name, column_name, arguments[1] AS parent_table, TRY_CAST(value AS BIGINT) AS value
    FROM declared_rules JOIN staged_cells USING (table_name, column_name)
    WHERE test = 'relationships' AND value IS NOT NULL
) child
ANTI JOIN staged_cells p ON p.table_name = parent_table AND p.column_name = 'id' AND p.value = child.value::VARCHAR
