"""Data sources and sinks: providers, CSV files, catalog tables and databases."""
