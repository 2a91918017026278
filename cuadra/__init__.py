"""Business reports and data-integrity jobs on Spark DataFrames."""

__version__ = "0.1.0"
