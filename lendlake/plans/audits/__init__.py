"""Read-only data quality audits for stored tables and incoming batches."""
