"""Intake jobs that transform form rows into batches of purchase-order lines for the importer."""
