-- uses: flagged_history
SELECT version_id, downloads, date FROM flagged_history WHERE orphan
