-- uses: flagged_history
SELECT month,
    sum(downloads * orphan::INT)::BIGINT AS orphan_downloads,
    sum(downloads * (NOT orphan)::INT)::BIGINT AS valid_downloads,
    sum(downloads)::BIGINT AS total_downloads,
    round_even(orphan_downloads / nullif(total_downloads, 0) * 100 * 1000, 0) / 1000 AS orphan_pct
FROM flagged_history
GROUP BY month
