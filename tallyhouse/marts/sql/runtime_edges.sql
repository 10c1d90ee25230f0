SELECT DISTINCT a.id AS src, b.id AS dst
FROM raw_crates a
JOIN raw_dependencies d ON d.version_id = a.default_version_id AND d.kind = 0
JOIN raw_crates b ON b.id = d.crate_id AND b.id <> a.id
