SELECT unnest(['parquet', 'csv']) AS file_format, * FROM ({{plans/kpi_job}})
