SELECT unnest(['parquet', 'csv']) AS file_format, * FROM extract_monthly
