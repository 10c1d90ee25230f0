SELECT version_id, downloads, file_name[:10]::DATE AS date FROM download_archives
