-- uses: crate_days
SELECT d.crate_id, d.date, d.downloads, coalesce(sum(p.downloads), 0) / 28 AS baseline,
    d.downloads / nullif(baseline, 0) AS ratio
FROM crate_days d LEFT JOIN crate_days p ON p.crate_id = d.crate_id AND p.date BETWEEN d.date - 28 AND d.date - 1
WHERE d.downloads >= 100 AND d.date >= (SELECT min(date) + 28 FROM raw_version_downloads)
GROUP BY d.crate_id, d.date, d.downloads
HAVING d.downloads > 5 * baseline
