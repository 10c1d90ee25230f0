-- uses: monthly_orphan_ids
SELECT max(distinct_orphan_ids) AS peak_ids, avg(distinct_orphan_ids) AS avg_ids,
    sum(orphan_records) / sum(distinct_orphan_ids) AS records_per_id
FROM monthly_orphan_ids
