"""Output sinks: keyed Parquet tables, append-only tables and key-value stores."""
