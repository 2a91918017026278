"""Print-ready business reports, one module per domain.

Each report is a function that takes DataFrames and parameters and returns a DataFrame. It filters,
joins and sorts on typed values and applies formatting last. Its `run_` function reads the extracts from
a directory and persists the result if the report is published as a table. The three reports published
as views take table names and return SQL, because the catalog stores view definitions as SQL text.
"""
