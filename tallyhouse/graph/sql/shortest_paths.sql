-- Every package with each one that it reaches, itself included, and the fewest edges between them.
-- uses: runtime_edges
WITH RECURSIVE paths (src, dst, distance) USING KEY (src, dst) AS (
    SELECT id, id, 0::BIGINT FROM raw_crates
    UNION ALL
    SELECT DISTINCT p.src, e.dst, p.distance + 1
    FROM paths p JOIN runtime_edges e ON e.src = p.dst
    ANTI JOIN recurring.paths known ON known.src = p.src AND known.dst = e.dst
)
SELECT * FROM paths
