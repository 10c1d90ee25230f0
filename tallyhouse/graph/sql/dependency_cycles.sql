-- uses: shortest_paths
SELECT there.src AS crate_id, min(there.dst) AS cycle_id, count(*) AS cycle_size
FROM shortest_paths there JOIN shortest_paths back ON back.src = there.dst AND back.dst = there.src
GROUP BY there.src
HAVING count(*) > 1
