"""Structured Streaming jobs that incrementally update warehouse tables as extract files land.

Rows can be arbitrarily late or redelivered, so no watermark is used. Each `stream_` function
processes the available data and stops. Each `run_` function does so for the files added to
`landing_dir` (default: `data_dir`) since its last run on the same `warehouse_dir`; schedule it to
meet the table's freshness requirement. All state is kept in warehouse tables, none on executors.
"""
