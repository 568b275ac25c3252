-- uses: latest_submissions
SELECT submission_id, row_id, fetched_at, first_fetched_at, workbook, sheet, delivery_date, outlet, products, remark
FROM latest_submissions
