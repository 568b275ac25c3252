-- uses: sales_report_backfill
SELECT * EXCLUDE (report_month) FROM sales_report_backfill WHERE report_month = DATE '2025-03-01'
