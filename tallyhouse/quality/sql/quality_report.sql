-- uses: rule_results
SELECT table_name, column_name, test, severity, failures,
    CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM rule_results
