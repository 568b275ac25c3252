WITH days AS (
    SELECT workbook, sheet, fetched_at::DATE AS day FROM list_submissions
    UNION
    SELECT workbook, sheet, fetched_at::DATE FROM matrix_submissions
), gaps AS (
    SELECT *, lead(day) OVER (PARTITION BY workbook, sheet ORDER BY day) - day AS gap_days
    FROM days
    WHERE day <= DATE '2025-03-31'
)
SELECT workbook, sheet, count(*) AS active_days, max(day) AS last_active_day,
    max(gap_days)::INT AS longest_gap_days, (DATE '2025-03-31' - max(day))::INT AS silent_days
FROM gaps
GROUP BY workbook, sheet
HAVING active_days >= 3 AND silent_days > longest_gap_days
