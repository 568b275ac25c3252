-- uses: accepted_order_lines, latest_submissions
SELECT l.*, submitted_at FROM accepted_order_lines l JOIN latest_submissions USING (row_id)
