SELECT * REPLACE (
    CASE optional WHEN 't' THEN true WHEN 'f' THEN false END AS optional,
    CASE default_features WHEN 't' THEN true WHEN 'f' THEN false END AS default_features
)
FROM raw_dependencies
