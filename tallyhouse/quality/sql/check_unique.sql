-- uses: history
SELECT version_id, date, count(*) AS n_records FROM history GROUP BY version_id, date HAVING count(*) > 1
