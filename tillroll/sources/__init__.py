"""Data sources: CSV folders, the landing archive and typed Parquet tables."""
