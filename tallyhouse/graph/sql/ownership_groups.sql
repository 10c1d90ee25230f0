WITH RECURSIVE owned AS (
    SELECT DISTINCT crate_id, owner_kind || ':' || owner_id AS owner
    FROM raw_crate_owners WHERE owner_kind IN (0, 1) AND crate_id IN (SELECT id FROM raw_crates)
), labels (crate_id, group_id) USING KEY (crate_id) AS (
    SELECT id, id FROM raw_crates
    UNION ALL
    SELECT o.crate_id, min(offer)
    FROM (SELECT owner, min(group_id) AS offer FROM labels JOIN owned USING (crate_id) GROUP BY owner)
    JOIN owned o USING (owner)
    JOIN recurring.labels known ON known.crate_id = o.crate_id AND offer < known.group_id
    GROUP BY o.crate_id
)
SELECT *
FROM labels
JOIN (
    SELECT group_id, count(DISTINCT crate_id) AS group_crates, count(DISTINCT owner) AS group_owners
    FROM labels LEFT JOIN owned USING (crate_id) GROUP BY group_id
) USING (group_id)
