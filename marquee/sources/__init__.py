"""Table readers, landed-line parsers and Parquet sinks."""
