"""Estimate a property's rent from its type, district and number of bedrooms."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import is_true
from cuadra.functions.text import text_or_default
from cuadra.models.store import (
    build_feature_hasher,
    load_model,
    report_metrics,
    save_model,
)
from cuadra.operators.lineage import measured_snapshot
from cuadra.sources.extracts import read_extract
from cuadra.sources.warehouse import Warehouse

RENT_MODEL = "rent_model"
RENT_TABLE = "rent_estimates"
TRAINING_CUTOFF = date(2023, 1, 1)

_FEATURES = ("kind", "district", "bedrooms")
_MAX_LOG_RENT = 50.0


def build_property_features(properties: DataFrame, trained_until: date) -> DataFrame:
    """Build property features. `is_training` flags leases with a positive rent starting before `trained_until`."""
    is_training = (F.col("valor_arriendo") > 0) & (
        F.col("fecini_arriendo") < trained_until.isoformat()
    )
    return properties.select(
        "nro_propiedad",
        "valor_arriendo",
        is_true(is_training).alias("is_training"),
        text_or_default(F.upper(F.trim("id_tipo_propiedad")), "unknown").alias("kind"),
        text_or_default("id_comuna", "unknown").alias("district"),
        text_or_default("nro_dormitorios", "unknown").alias("bedrooms"),
    )


def train_rent_model(properties: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression on log rent, so effects are multiplicative. Return None if there are no training rows.

    Training rows with identical features are aggregated into one sample, weighted by row count. Its label
    is the log of the median rent, which is robust to data entry errors.
    """
    training_df = (
        properties.filter("is_training")
        .groupBy(*_FEATURES)
        .agg(
            F.log(F.percentile_approx("valor_arriendo", 0.5, 1000)).alias("label"),
            F.count("*").alias("count"),
        )
    )
    training_df, num_samples = measured_snapshot(training_df, F.count("*"))
    regression = LinearRegression(
        weightCol="count", regParam=0.005, solver="l-bfgs", maxIter=50, tol=1e-5
    )
    return (
        Pipeline(stages=[build_feature_hasher(*_FEATURES), regression]).fit(training_df)
        if num_samples
        else None
    )


def estimate_rents(model: PipelineModel | None, properties: DataFrame) -> DataFrame:
    """Return each property's actual and estimated rent. The estimate is null only when `model` is None."""
    if model is None:
        estimates = properties.withColumn("estimated_rent", F.lit(None).cast("double"))
    else:
        clipped_log_rent = F.greatest(
            F.least("prediction", F.lit(_MAX_LOG_RENT)), F.lit(-_MAX_LOG_RENT)
        )
        estimates = model.transform(properties).withColumn(
            "estimated_rent", F.exp(clipped_log_rent)
        )
    return estimates.select(
        "nro_propiedad", "valor_arriendo", "is_training", "estimated_rent"
    )


def evaluate_rent_estimates(estimates: DataFrame) -> DataFrame:
    """Compute the median relative error on holdout rows, for the model and a median-rent baseline."""
    rent = F.col("valor_arriendo")
    errors_df = estimates.filter(~F.col("is_training") & (rent > 0)).select(
        F.abs(F.col("estimated_rent") / rent - 1).alias("model_error"),
        F.abs(_median_training_rent(estimates) / rent - 1).alias("baseline_error"),
    )
    median_errors = (
        F.percentile_approx(name, 0.5).alias(name) for name in errors_df.columns
    )
    return errors_df.agg(F.count("*").alias("properties"), *median_errors)


def _median_training_rent(properties: DataFrame) -> Column:
    return (
        properties.filter("is_training")
        .agg(F.percentile_approx("valor_arriendo", 0.5))
        .scalar()
    )


def run_rent_estimates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trained_until: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on older leases, estimate the rent of every property, and evaluate on the holdout rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    properties = build_property_features(
        read_extract(spark, data_dir, "propiedad"), trained_until
    )
    if model := train_rent_model(properties):
        save_model(warehouse, RENT_MODEL, model)
        model = load_model(warehouse, RENT_MODEL)
    warehouse.replace(RENT_TABLE, estimate_rents(model, properties))
    report_metrics(
        warehouse, RENT_TABLE, evaluate_rent_estimates(warehouse.read(RENT_TABLE))
    )
    return warehouse.read(RENT_TABLE)
