"""Operators that turn a text corpus into training data for language models.

Documents are DataFrames with an integer `doc_id` and a string `text`. Unless documented otherwise,
null text is treated as an empty string, text is never truncated, empty input produces empty output,
and other columns are neither read nor modified, regardless of their names.
"""
