SELECT * FROM raw_crates_categories
