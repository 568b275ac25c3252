WITH cells AS (
    SELECT * EXCLUDE (cells), unnest(cells, recursive := true),
        coalesce(array_to_string(
            [c.value FOR c IN cells IF contains(c.header, 'Outlet') AND c.value IS NOT NULL], ' '), '') AS outlet
    FROM matrix_submissions
), typed AS (
    SELECT fetched_at, workbook, sheet, submission_id,
        CASE WHEN regexp_full_match(submission_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
            AND submission_date NOT LIKE '0000%' THEN TRY_CAST(submission_date AS TIMESTAMP) END AS submitted_at,
        access_code, delivery_date, remark, outlet, header,
        TRY_CAST(regexp_extract(value, '^[\t-\r\x{85}\p{Z}]*([+-]?(\d+\.?\d*|\.\d+))[\t-\r\x{85}\p{Z}]*$', 1)
            AS DECIMAL(18,4)) AS quantity,
        CASE WHEN quantity IS NULL THEN value END AS bad_value
    FROM cells
    WHERE NOT contains(header, 'Outlet') AND value <> ''
)
SELECT * FROM typed
