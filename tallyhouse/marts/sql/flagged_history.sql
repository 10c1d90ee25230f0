-- uses: history
SELECT *, date_trunc('month', date)::DATE AS month, version_id NOT IN (SELECT id FROM raw_versions) AS orphan
FROM history
