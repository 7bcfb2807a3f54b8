"""Data quality checks on files, records and keys, and analysis of how the issues affect the KPIs."""
