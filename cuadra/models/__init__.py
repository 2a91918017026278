"""Models built with Spark ML.

Each model first aggregates training rows with identical features into weighted samples, so the table
is scanned once and training iterates only over the aggregates. Categorical values use feature hashing
with a fixed dimension, so no vocabulary is collected and unseen values need no special handling.
"""
