-- uses: shortest_paths
SELECT *
FROM (SELECT dst AS crate_id, count(*) - 1 AS transitive_dependents FROM shortest_paths GROUP BY dst)
JOIN (
    SELECT src AS crate_id, count(*) - 1 AS transitive_dependencies, max(distance) AS max_distance
    FROM shortest_paths GROUP BY src
) USING (crate_id)
