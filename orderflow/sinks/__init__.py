"""Writers for hand-off batches, report tables, versioned tables and workbooks."""
