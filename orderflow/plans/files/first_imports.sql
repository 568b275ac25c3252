-- uses: log_acknowledgements
SELECT submission_id, min(logged_at) AS imported_at
FROM (SELECT DISTINCT submission_id, submission_id || unnest(['-F', '-D']) AS po_no FROM list_submissions)
JOIN log_acknowledgements USING (po_no)
GROUP BY submission_id
