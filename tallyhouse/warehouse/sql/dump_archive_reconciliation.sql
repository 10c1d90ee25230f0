-- uses: stg_version_downloads, archive_rows
SELECT date,
    count(*) FILTER (d = a) AS matching,
    count(*) FILTER (d <> a) AS differing,
    count(*) FILTER (a IS NULL) AS dump_only,
    count(*) FILTER (d IS NULL) AS archive_only,
    (sum(d) - sum(a))::BIGINT AS download_difference
FROM (SELECT version_id, date, sum(downloads) AS d FROM stg_version_downloads GROUP BY ALL)
FULL JOIN (SELECT version_id, date, sum(downloads) AS a FROM archive_rows GROUP BY ALL) USING (version_id, date)
GROUP BY date
HAVING count(d) > 0 AND count(a) > 0
