SELECT id AS crate_id, downloads FROM raw_crates WHERE downloads IS NOT NULL
