"""Jobs that process landed files: workbook downloads, importer logs and the ledger derived from those logs."""
