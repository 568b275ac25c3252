"""Invoiced sales: the fact table, brand owner reports and report audits."""
