"""Multi-step jobs that load, update and publish warehouse tables.

Each job takes a `warehouse_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
To resume an interrupted job, rerun it with the same directory.
"""
