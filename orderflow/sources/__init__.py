"""Readers for tables, folders of files, workbooks and relational databases."""
