"""Batch jobs that load raw tables, build the mart subject to data quality checks, and refresh tables."""
