-- uses: orphan_report
SELECT avg_orphan, avg_all, pct_diff FROM orphan_report
