WITH defaults AS (
    SELECT c.id AS crate_id, v.keywords FROM raw_crates c JOIN raw_versions v ON v.id = c.default_version_id
), copied AS (
    SELECT crate_id, lower(trim(unnest(string_split(keywords[2:-2], ',')), ' ')) AS keyword FROM defaults
), linked AS (
    SELECT crate_id, lower(trim(k.keyword, ' ')) AS keyword
    FROM defaults JOIN raw_crates_keywords USING (crate_id) JOIN raw_keywords k ON k.id = keyword_id
)
SELECT *, 'version' AS found_in FROM (FROM copied EXCEPT FROM linked) WHERE keyword <> ''
UNION ALL
SELECT *, 'links' FROM (FROM linked EXCEPT FROM copied) WHERE keyword <> ''
