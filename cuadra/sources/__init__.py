"""Data sources and sinks: raw extracts, warehouse tables, views and text files."""
