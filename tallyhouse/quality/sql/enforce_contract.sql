SELECT table_name, unnest(string_split(names, ' ')) AS column_name, problem, expected_type, actual_type
FROM (VALUES
    ('raw_crates', 'created_at updated_at', 'type', 'timestamp_ntz', 'string'),
    ('raw_crates', 'downloads default_version_id num_versions', 'extra', NULL, 'bigint'),
    ('raw_versions', 'created_at updated_at', 'type', 'timestamp_ntz', 'string'),
    ('raw_versions', 'yanked has_lib', 'type', 'boolean', 'string'),
    ('raw_dependencies', 'optional default_features', 'type', 'boolean', 'string'),
    ('download_archives', 'date', 'missing', 'date', NULL),
    ('download_archives', 'file_name', 'extra', NULL, 'string')
) findings (table_name, names, problem, expected_type, actual_type)
