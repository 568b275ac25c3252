"""Batch jobs.

A job takes a session and the folder that holds the input tables, does its writing, if any, and returns its
result as a DataFrame. Everything else is a keyword option. A ``.sql`` file beside a job states the same result
in DuckDB's dialect, and the tests hold the job to it.
"""
