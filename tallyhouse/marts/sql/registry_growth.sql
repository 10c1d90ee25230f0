-- uses: stg_versions
WITH releases AS (
    SELECT id, crate_id, published_by, date_trunc('month', created_at)::DATE AS month,
        month = min(month) OVER (PARTITION BY crate_id) AS crate_debut,
        month = min(month) OVER (PARTITION BY published_by) AS publisher_debut
    FROM stg_versions
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM releases
)
SELECT month, count(id) AS new_versions, count(DISTINCT crate_id) FILTER (crate_debut) AS new_crates,
    count(DISTINCT published_by) AS active_publishers,
    count(DISTINCT published_by) FILTER (publisher_debut) AS new_publishers,
    (sum(new_crates) OVER (ORDER BY month))::BIGINT AS total_crates
FROM calendar LEFT JOIN releases USING (month)
GROUP BY month
