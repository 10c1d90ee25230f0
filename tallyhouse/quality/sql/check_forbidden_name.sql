-- uses: stg_crates
SELECT id, name, created_at, 'Found a crate named Claude!' AS failure_reason
FROM stg_crates
WHERE lower(name) = 'claude-bot'
