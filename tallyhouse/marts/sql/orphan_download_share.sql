-- uses: orphan_report
SELECT orphan_downloads, pct_of_downloads FROM orphan_report
