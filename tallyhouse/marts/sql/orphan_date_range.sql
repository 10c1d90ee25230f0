-- uses: orphan_report
SELECT earliest, latest, span_days FROM orphan_report
