"""Native column expressions (no UDFs) for strings, exact arithmetic, dates and format masks."""
