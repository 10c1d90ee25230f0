-- uses: runtime_edges
WITH used AS (SELECT *, count(*) OVER (PARTITION BY dst) AS users FROM runtime_edges)
SELECT a.dst AS crate_a, b.dst AS crate_b, count(*) AS both_users, a.users AS a_users, b.users AS b_users,
    count(*) * (SELECT count(DISTINCT src) FROM runtime_edges) / (a.users * b.users) AS lift
FROM used a JOIN used b ON a.src = b.src AND a.dst < b.dst
GROUP BY a.dst, b.dst, a.users, b.users
HAVING count(*) >= 5
