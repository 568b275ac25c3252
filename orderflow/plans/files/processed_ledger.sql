-- uses: log_acknowledgements
SELECT DISTINCT po_no FROM log_acknowledgements
