SELECT * REPLACE (
    timezone('UTC', TRY_CAST(created_at || IF(regexp_matches(created_at, ':.*[+-]'), '', '+00') AS TIMESTAMPTZ)) AS created_at
)
FROM raw_categories
