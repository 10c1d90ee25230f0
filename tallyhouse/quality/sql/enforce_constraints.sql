-- uses: rule_results
SELECT table_name, column_name, test AS rule, violations,
    max(violations) OVER (PARTITION BY table_name) > 0 AS table_blocked
FROM rule_results
WHERE is_constraint
