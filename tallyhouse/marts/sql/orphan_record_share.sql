-- uses: orphan_report
SELECT orphan_records, pct_of_records FROM orphan_report
