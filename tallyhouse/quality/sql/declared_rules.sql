-- The data tests, one row each. In the lists, ~ marks a warning.
WITH constraints (source, not_null, is_unique) AS (VALUES
    ('categories', 'id category slug path~ created_at~', 'id slug path'),
    ('crate_downloads', 'crate_id downloads~', 'crate_id'),
    ('crate_owners', 'crate_id owner_id owner_kind created_at~', NULL),
    ('crates', 'id name', 'id name'),
    ('crates_categories', 'crate_id category_id', NULL),
    ('crates_keywords', 'crate_id keyword_id', NULL),
    ('default_versions', 'crate_id version_id num_versions~', 'crate_id'),
    ('dependencies', 'id version_id crate_id req kind optional default_features features~', 'id~'),
    ('keywords', 'id keyword crates_cnt~ created_at~', 'id keyword'),
    ('reserved_crate_names', 'name', 'name'),
    ('teams', 'id login github_id org_id~ name~ avatar~', 'id login github_id'),
    ('users', 'id gh_id gh_login gh_avatar~', 'id'),
    ('version_downloads', 'version_id downloads date', NULL),
    ('versions', 'id crate_id num num_no_build yanked created_at~ updated_at~ downloads~', 'id')
), others (source, entry, test, arguments) AS (VALUES
    ('crate_downloads', 'crate_id', 'relationships', ['stg_crates']),
    ('crate_owners', 'crate_id', 'relationships', ['stg_crates']),
    ('crate_owners', 'owner_kind', 'accepted_values', ['0', '1']),
    ('crates', 'created_at~', 'not_null', NULL),
    ('crates', 'updated_at~', 'not_null', NULL),
    ('crates', 'name', 'forbidden_name', ['claude-bot']),
    ('crates_categories', 'crate_id', 'relationships', ['stg_crates']),
    ('crates_categories', 'category_id', 'relationships', ['stg_categories']),
    ('crates_keywords', 'crate_id', 'relationships', ['stg_crates']),
    ('crates_keywords', 'keyword_id', 'relationships', ['stg_keywords']),
    ('default_versions', 'crate_id', 'relationships', ['stg_crates']),
    ('default_versions', 'version_id', 'relationships', ['stg_versions']),
    ('dependencies', 'version_id', 'relationships', ['stg_versions']),
    ('dependencies', 'crate_id', 'relationships', ['stg_crates']),
    ('dependencies', 'kind', 'accepted_values', ['0', '1', '2']),
    ('version_downloads', 'version_id~', 'relationships', ['stg_versions']),
    ('versions', 'crate_id', 'relationships', ['stg_crates'])
), rules AS (
    SELECT *, false AS is_constraint FROM others
    UNION ALL SELECT source, unnest(string_split(not_null, ' ')), 'not_null', NULL, true FROM constraints
    UNION ALL SELECT source, unnest(string_split(is_unique, ' ')), 'unique', NULL, true FROM constraints
)
SELECT 'stg_' || source AS table_name, rtrim(entry, '~') AS column_name, test, arguments, is_constraint,
    IF(entry LIKE '%~', 'warn', 'error') AS severity
FROM rules
