"""DataFrame operators: template mapping, pattern matching, series and ingest."""
