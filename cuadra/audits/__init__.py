"""Read-only data quality and access control audits of the extracts."""
