SELECT version_id, downloads, date FROM raw_version_downloads WHERE downloads >= 0
