SELECT 'stg_dependencies' AS table_name, 'kind' AS column_name, kind AS value, count(*) AS n_records
FROM raw_dependencies WHERE kind NOT IN (0, 1, 2) GROUP BY kind
UNION ALL
SELECT 'stg_crate_owners', 'owner_kind', owner_kind, count(*)
FROM raw_crate_owners WHERE owner_kind NOT IN (0, 1) GROUP BY owner_kind
