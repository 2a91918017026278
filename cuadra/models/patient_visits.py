"""Forecast yearly visits per patient for the clinic's budget."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.models.store import report_metrics
from cuadra.operators.joins import union_by_name, with_totals
from cuadra.operators.lineage import snapshot
from cuadra.policy import get_run_date
from cuadra.sources.extracts import Extracts
from cuadra.sources.literals import create_literal_df
from cuadra.sources.warehouse import Warehouse

FORECAST_TABLE = "visit_forecast"

_FEATURES = ["last_year", "year_before"]


def visits_column_name(year: int) -> str:
    """Return the name of the visit count column for a year."""
    return f"visits_{year}"


def count_yearly_visits(
    patients: DataFrame, vouchers: DataFrame, years: range
) -> DataFrame:
    """Count distinct vouchers for every patient, with one column per year."""
    visits = (
        vouchers.filter(
            F.col("fecha_bono").between(date(years[0], 1, 1), date(years[-1], 12, 31))
        )
        .select(
            "id_bono",
            F.col("pac_run").alias("numrun"),
            F.year("fecha_bono").alias("year"),
        )
        .distinct()
    )
    yearly_counts = {
        visits_column_name(year): F.count_if(F.col("year") == year) for year in years
    }
    return with_totals(patients.select("numrun"), visits, "numrun", **yearly_counts)


def train_visit_model(history: DataFrame, year: int) -> PipelineModel:
    """Fit a linear regression of a year's visits on the visits in the previous two years.

    The model shrinks each patient's counts towards the mean and captures the clinic's growth. Frequent
    visitors are down-weighted because the variance of a count grows with its size.
    """
    weight = F.count("*") / (F.col("last_year") + F.col("year_before") + 1)
    grouped = _with_lags(history, year).groupBy(_FEATURES)
    training_df = grouped.agg(
        F.avg(visits_column_name(year)).alias("label"), weight.alias("weight")
    )
    # Add one synthetic patient with no visits so the model can be fitted even when there are no patients.
    prior_df = create_literal_df(
        history.sparkSession, [(0, 0, 0.0, 1.0)], [*_FEATURES, "label", "weight"]
    )
    regression = LinearRegression(weightCol="weight", regParam=1e-6, solver="normal")
    stages = [VectorAssembler(inputCols=_FEATURES, outputCol="features"), regression]
    return Pipeline(stages=stages).fit(snapshot(union_by_name([training_df, prior_df])))


def forecast_visits(patients: DataFrame, vouchers: DataFrame, year: int) -> DataFrame:
    """Return each patient's `forecast` for a year with the actual counts, training only on earlier years."""
    history = snapshot(
        count_yearly_visits(patients, vouchers, range(year - 3, year + 1))
    )
    predictions = train_visit_model(history, year - 1).transform(
        _with_lags(history, year)
    )
    forecast = F.greatest("prediction", F.lit(0.0)).alias("forecast")
    return predictions.select(
        "numrun", visits_column_name(year - 1), visits_column_name(year), forecast
    )


def evaluate_forecast(forecasts: DataFrame, year: int) -> DataFrame:
    """Compute the RMSE of the forecast and of a previous-year baseline, plus total forecast and actual visits."""

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(
            F.avg((F.col(prediction_col) - F.col(visits_column_name(year))) ** 2)
        )

    return forecasts.agg(
        rmse("forecast").alias("model_error"),
        rmse(visits_column_name(year - 1)).alias("baseline_error"),
        F.sum("forecast").alias("forecast_visits"),
        F.sum(visits_column_name(year)).alias("actual_visits"),
    )


def _with_lags(history: DataFrame, year: int) -> DataFrame:
    return history.withColumns(
        {
            name: F.col(visits_column_name(year - lag))
            for lag, name in enumerate(_FEATURES, start=1)
        }
    )


def run_visit_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Forecast each patient's visits for a year, and write the forecasts and backtest metrics."""
    year = year or get_run_date().year - 1
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace(
        FORECAST_TABLE,
        forecast_visits(extracts["persona"], extracts["bono_consulta"], year),
    )
    report_metrics(
        warehouse,
        FORECAST_TABLE,
        evaluate_forecast(warehouse.read(FORECAST_TABLE), year),
    )
    return warehouse.read(FORECAST_TABLE)
