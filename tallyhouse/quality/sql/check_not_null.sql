SELECT 'stg_crates' AS table_name, 'created_at' AS column_name, id FROM raw_crates WHERE created_at IS NULL
UNION ALL SELECT 'stg_crates', 'updated_at', id FROM raw_crates WHERE updated_at IS NULL
UNION ALL SELECT 'stg_teams', 'org_id', id FROM raw_teams WHERE org_id IS NULL
UNION ALL SELECT 'stg_teams', 'name', id FROM raw_teams WHERE name IS NULL
UNION ALL SELECT 'stg_teams', 'avatar', id FROM raw_teams WHERE avatar IS NULL
UNION ALL SELECT 'stg_users', 'gh_avatar', id FROM raw_users WHERE gh_avatar IS NULL
