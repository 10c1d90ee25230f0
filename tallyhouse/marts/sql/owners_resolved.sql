-- uses: stg_crate_owners
SELECT o.crate_id, o.owner_kind, o.owner_id, c.name AS crate_name,
    CASE WHEN u.id IS NOT NULL THEN 'user' WHEN t.id IS NOT NULL THEN 'team' ELSE 'unknown' END AS owner_type,
    coalesce(u.gh_login, t.login) AS login, string_split(t.login, ':')[2] AS org,
    coalesce(u.gh_id IN (-1, 0), false) AS deleted_account, min(o.created_at) AS owner_since
FROM stg_crate_owners o
LEFT JOIN raw_crates c ON c.id = o.crate_id
LEFT JOIN raw_users u ON u.id = o.owner_id AND o.owner_kind = 0
LEFT JOIN raw_teams t ON t.id = o.owner_id AND o.owner_kind = 1
GROUP BY ALL
