-- uses: shortest_paths
SELECT src AS crate_id, distance, dst AS nearest_source_id
FROM shortest_paths
JOIN raw_crates c ON c.id = dst
JOIN raw_versions v ON v.id = c.default_version_id AND v.yanked = 't'
QUALIFY row_number() OVER (PARTITION BY src ORDER BY distance, dst) = 1
