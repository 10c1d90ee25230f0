WITH RECURSIVE edges AS (
    SELECT DISTINCT a.id AS src, b.id AS dst
    FROM raw_crates a
    JOIN raw_dependencies d ON d.version_id = a.default_version_id AND d.kind IN (0, 1) AND d.optional = 'f'
    JOIN raw_crates b ON b.id = d.crate_id AND b.id <> a.id
), reaches AS (
    SELECT * FROM edges UNION SELECT r.src, e.dst FROM reaches r JOIN edges e ON e.src = r.dst
), stuck AS (
    SELECT src AS id FROM reaches WHERE dst IN (SELECT src FROM reaches WHERE src = dst)
), chains AS (
    SELECT id, 0::BIGINT AS length FROM raw_crates ANTI JOIN stuck USING (id)
    UNION
    SELECT src, length + 1 FROM chains JOIN edges ON dst = chains.id ANTI JOIN stuck ON stuck.id = src
)
SELECT c.id AS crate_id, (SELECT max(length) FROM chains WHERE chains.id = c.id) AS level,
    (SELECT count(*) FROM edges WHERE src = c.id) AS required_crates
FROM raw_crates c
