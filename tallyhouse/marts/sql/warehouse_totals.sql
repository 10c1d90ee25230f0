-- uses: orphan_report
SELECT total_crates, total_versions, total_downloads, total_records FROM orphan_report
