-- Every value of every staged model, as text.
-- uses: stg_categories, stg_crate_downloads, stg_crate_owners, stg_crates, stg_crates_categories
-- uses: stg_crates_keywords, stg_default_versions, stg_dependencies, stg_keywords, stg_reserved_crate_names
-- uses: stg_teams, stg_users, stg_version_downloads, stg_versions
SELECT 'stg_categories' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_categories)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_crate_downloads', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_crate_downloads)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_crate_owners', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_crate_owners)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_crates', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_crates)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_crates_categories', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_crates_categories)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_crates_keywords', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_crates_keywords)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_default_versions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_default_versions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_dependencies', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_dependencies)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_keywords', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_keywords)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_reserved_crate_names', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_reserved_crate_names)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_teams', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_teams)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_users', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_users)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_version_downloads', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_version_downloads)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'stg_versions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_versions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
