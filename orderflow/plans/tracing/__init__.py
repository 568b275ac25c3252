"""Trace orders from hand-off through the logs to the ERP."""
