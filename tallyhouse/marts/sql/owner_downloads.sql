-- uses: crate_days
WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY crate_id) = 1 AS sole
    FROM (SELECT DISTINCT crate_id, owner_kind, owner_id FROM raw_crate_owners WHERE owner_kind IN (0, 1))
)
SELECT owner_kind, owner_id, count(DISTINCT crate_id) AS crates, coalesce(sum(d.downloads), 0)::BIGINT AS downloads,
    count(DISTINCT crate_id) FILTER (sole) AS sole_crates,
    coalesce(sum(d.downloads) FILTER (sole), 0)::BIGINT AS sole_downloads
FROM owned LEFT JOIN crate_days d USING (crate_id)
GROUP BY owner_kind, owner_id
