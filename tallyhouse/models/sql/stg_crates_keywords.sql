SELECT * FROM raw_crates_keywords
