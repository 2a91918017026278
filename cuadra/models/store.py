"""Persist trained models and their evaluation metrics in a warehouse."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame

from cuadra.sources.folders import generate_unique_name
from cuadra.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

NUM_HASHED_FEATURES = 2**16


def build_feature_hasher(*columns: str) -> FeatureHasher:
    """Build a stage that hashes the columns into `features`, treating strings as categorical and numbers as numeric."""
    return FeatureHasher(
        inputCols=list(columns), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a model, replacing the previous version only after the write completes."""
    folder = generate_unique_name("model")
    model.save(warehouse.path(name, folder))
    warehouse.record(name, "model").write({"folder": folder})


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model saved under `name`."""
    metadata = warehouse.record(name, "model").read()
    if metadata is None:
        raise FileNotFoundError(f"there is no model {name} in {warehouse.root}")
    return PipelineModel.load(warehouse.path(name, metadata["folder"]))


def metrics_table_name(table: str) -> str:
    """Return the name of the single-row metrics table for a predictions table."""
    return f"{table}_assessment"


def report_metrics(warehouse: Warehouse, table: str, metrics_df: DataFrame) -> None:
    """Write the evaluation metrics for a predictions table to its metrics table, and log them."""
    warehouse.replace(metrics_table_name(table), metrics_df)
    log.info(
        "assessment of %s: %s",
        table,
        warehouse.read(metrics_table_name(table)).first().asDict(),
    )
