-- uses: processed_ledger
SELECT * FROM processed_ledger
