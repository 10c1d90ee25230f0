-- uses: orphan_report
SELECT orphan_versions, pct_of_versions FROM orphan_report
