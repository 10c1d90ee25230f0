-- uses: monthly_orphan_rate
SELECT arg_max(orphan_percentage, month) AS current_rate, avg(orphan_percentage) AS avg_rate,
    max(orphan_percentage) AS peak_rate
FROM monthly_orphan_rate
