"""Predict which vouchers will go unpaid, so that collections can prioritize the riskiest."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.dates import in_last_year, minute_of_day
from cuadra.functions.text import text_or_default
from cuadra.models.store import (
    build_feature_hasher,
    load_model,
    report_metrics,
    save_model,
)
from cuadra.operators.joins import union_by_name
from cuadra.operators.lineage import snapshot
from cuadra.operators.skew import skew_aware_join
from cuadra.policy import get_run_date
from cuadra.sources.extracts import Extracts
from cuadra.sources.literals import create_literal_df
from cuadra.sources.warehouse import Warehouse

RISK_MODEL = "voucher_risk_model"
RISK_TABLE = "voucher_risk"

_FEATURES = ("specialty", "plan", "hour", "is_priced", "log_cost")
_UNKNOWN = "unknown"


def build_visit_features(
    vouchers: DataFrame, payments: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return one row per voucher with the features available at visit time and the `unpaid` label."""
    visits = vouchers.select(
        "id_bono",
        "pac_run",
        "esp_id",
        "costo",
        minute_of_day("hr_consulta").alias("minute"),
    )
    plans = patients.select(F.col("numrun").alias("pac_run"), "sal_id")
    paid_vouchers = (
        payments.select("id_bono").distinct().withColumn("paid", F.lit(True))
    )
    labelled_df = visits.dropDuplicates(["id_bono"]).join(
        paid_vouchers, "id_bono", "left"
    )
    return skew_aware_join(labelled_df, plans, "pac_run", source=vouchers).select(
        "id_bono",
        F.isnull("paid").alias("unpaid"),
        text_or_default("esp_id", _UNKNOWN).alias("specialty"),
        text_or_default("sal_id", _UNKNOWN).alias("plan"),
        text_or_default(F.floor(F.col("minute") / 60), _UNKNOWN).alias("hour"),
        text_or_default(F.col("costo") > 0, _UNKNOWN).alias("is_priced"),
        F.round(F.log(F.greatest("costo", F.lit(1))), 1).alias("log_cost"),
    )


def train_risk_model(visits: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts `unpaid` from the visit features."""
    # Add one synthetic row with null features per class so the model can be fitted even when a class is empty.
    prior_df = create_literal_df(
        visits.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count bigint"
    )
    training_df = visits.groupBy(
        *_FEATURES, F.col("unpaid").cast("double").alias("label")
    ).count()
    regression = LogisticRegression(
        weightCol="count", regParam=0.0005, maxIter=50, tol=1e-5
    )
    return Pipeline(stages=[build_feature_hasher(*_FEATURES), regression]).fit(
        snapshot(union_by_name([training_df, prior_df]))
    )


def score_risk(model: PipelineModel, visits: DataFrame) -> DataFrame:
    """Predict each voucher's probability of going unpaid."""
    return model.transform(visits).select(
        "id_bono", "unpaid", vector_to_array("probability")[1].alias("risk")
    )


def evaluate_risk_scores(scores: DataFrame) -> DataFrame:
    """Compute the unpaid rate, the mean predicted risk and the area under the ROC curve (`auc`)."""
    labelled_df = scores.withColumn("label", F.col("unpaid").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled_df)
    return labelled_df.agg(
        F.count("*").alias("vouchers"),
        F.avg("label").alias("unpaid_share"),
        F.avg("risk").alias("mean_risk"),
        F.when(F.min("label") < F.max("label"), auc).alias("auc"),
    )


def run_voucher_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Train the risk model on earlier years, then score and evaluate last year's vouchers."""
    as_of = as_of or get_run_date()
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    vouchers = extracts["bono_consulta"]
    payments = extracts["pago"]
    patients = extracts["persona"]
    training_vouchers = vouchers.filter(
        F.col("fecha_bono") < date(as_of.year - 1, 1, 1)
    )
    save_model(
        warehouse,
        RISK_MODEL,
        train_risk_model(build_visit_features(training_vouchers, payments, patients)),
    )
    last_year_features = build_visit_features(
        vouchers.filter(in_last_year("fecha_bono", as_of)), payments, patients
    )
    warehouse.replace(
        RISK_TABLE, score_risk(load_model(warehouse, RISK_MODEL), last_year_features)
    )
    report_metrics(
        warehouse, RISK_TABLE, evaluate_risk_scores(warehouse.read(RISK_TABLE))
    )
    return warehouse.read(RISK_TABLE)
