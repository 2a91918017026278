"""K-means segmentation of debtors by instalment count, mean instalment value and available credit limit."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.dates import in_last_year
from cuadra.functions.numbers import widen_to_decimal
from cuadra.operators.lineage import measured_snapshot, snapshot
from cuadra.policy import get_run_date
from cuadra.session import run_concurrently
from cuadra.sources.extracts import Extracts

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("instalments", "mean_value", "top_limit")

# Centroids are fitted on features quantized to this grid resolution, using this many random initializations.
_CELLS_PER_STDDEV = 20
_NUM_KMEANS_RUNS = 3


def build_debtor_features(
    instalments: DataFrame, cards: DataFrame, people: DataFrame, as_of: date
) -> DataFrame:
    """Return each known cardholder's count and mean of last year's positive instalments, and those cards' max limit."""
    return (
        instalments.filter(
            in_last_year("fecha_venc_cuota", as_of) & (F.col("valor_cuota") > 0)
        )
        .groupBy("nro_tarjeta")
        .agg(
            F.count("*").alias("count"),
            F.sum(widen_to_decimal("valor_cuota")).alias("total"),
        )
        .join(cards, "nro_tarjeta")
        .groupBy("numrun")
        .agg(
            F.sum("count").alias("instalments"),
            (F.sum("total").cast("double") / F.sum("count")).alias("mean_value"),
            F.greatest(F.max("cupo_disp_compra"), F.lit(0)).alias("top_limit"),
        )
        .join(people, "numrun", "left_semi")
    )


def assign_segments(debtors: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a `segment` column by running k-means on the standardized, log-transformed features."""
    debtors = snapshot(debtors)
    log_features = [F.log1p(column) for column in FEATURE_COLUMNS]
    means, stddevs = debtors.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    scaled_features = [
        (feature - mean) / stddev if (stddev or 0) > 1e-12 else F.lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    grid_cell = F.array(
        *(
            F.round(feature * _CELLS_PER_STDDEV) / _CELLS_PER_STDDEV
            for feature in scaled_features
        )
    )
    training_df, num_cells = measured_snapshot(
        debtors.groupBy(grid_cell.alias("cell")).count(), F.count("*")
    )
    if num_cells < 2:
        return debtors.withColumn("segment", F.lit(0))
    training_df = training_df.withColumn("features", array_to_vector(F.col("cell")))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=segments,
            weightCol="count",
            predictionCol="segment",
            seed=seed,
            maxIter=50,
            tol=0.01,
        )
        return kmeans.fit(training_df)

    best_model = min(
        run_concurrently(debtors.sparkSession, fit_kmeans, range(_NUM_KMEANS_RUNS)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(
        debtors.withColumn("features", array_to_vector(F.array(*scaled_features)))
    ).drop("features")


def run_debtor_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Group debtors into segments by last year's instalments and their available limit."""
    as_of = as_of or get_run_date()
    extracts = Extracts(spark, data_dir)
    return assign_segments(
        build_debtor_features(
            extracts["cuota"], extracts["tarjeta"], extracts["persona"], as_of
        ),
        segments,
    )
