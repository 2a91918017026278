"""Test the models for holdout performance, edge-case handling and label leakage."""

from datetime import date, datetime

import numpy as np
import pytest

from cuadra.models import debtor_segments, patient_visits, rent, voucher_risk
from cuadra.models import duckdb_sql as sql
from cuadra.models.store import metrics_table_name, load_model
from tests.hostile import generate_edge_case_tables
from tests.support import assert_matches_sql, create_df, write_extracts


@pytest.mark.parametrize(
    ("job", "rows", "score", "low", "high"),
    [
        (voucher_risk.run_voucher_risk, sql.SCORED_VOUCHERS, "risk", 0, 1),
        (
            rent.run_rent_estimates,
            sql.ESTIMATED_PROPERTIES,
            "estimated_rent",
            1e-30,
            1e30,
        ),
        (patient_visits.run_visit_forecast, sql.FORECAST_PATIENTS, "forecast", 0, 1e9),
        (debtor_segments.run_debtor_segments, sql.SEGMENTED_DEBTORS, "segment", 0, 4),
    ],
    ids=["risk", "rent", "visits", "segments"],
)
def test_expected_rows_are_scored_within_range(
    spark, data_dir, job, rows, score, low, high
):
    scored_df = job(spark, data_dir)
    assert_matches_sql(scored_df.drop(score), rows, data_dir)
    assert all(low <= row[score] <= high for row in scored_df.collect())


def test_risk_model_auc_and_calibration_on_holdout_year(spark, sample_dir, warehouse):
    scores_pdf = voucher_risk.run_voucher_risk(
        spark, sample_dir, warehouse.root
    ).toPandas()
    unpaid_scores = scores_pdf.risk[scores_pdf.unpaid].to_numpy()
    paid_scores = scores_pdf.risk[~scores_pdf.unpaid].to_numpy()
    auc = (np.sign(unpaid_scores[:, None] - paid_scores).mean() + 1) / 2
    assert auc >= 0.65
    assert scores_pdf.risk.mean() == pytest.approx(scores_pdf.unpaid.mean(), abs=0.04)
    assert warehouse.read(
        metrics_table_name(voucher_risk.RISK_TABLE)
    ).first().auc == pytest.approx(auc, abs=0.001)
    assert len(load_model(warehouse, voucher_risk.RISK_MODEL).stages) == 2


def test_rent_model_beats_median_baseline_on_holdout(spark, sample_dir, warehouse):
    estimates_pdf = rent.run_rent_estimates(
        spark, sample_dir, warehouse.root
    ).toPandas()
    holdout_pdf = estimates_pdf[
        ~estimates_pdf.is_training & (estimates_pdf.valor_arriendo > 0)
    ]
    model_error = (
        (holdout_pdf.estimated_rent / holdout_pdf.valor_arriendo - 1).abs().median()
    )
    baseline_error = (
        (
            estimates_pdf.valor_arriendo[estimates_pdf.is_training].median()
            / holdout_pdf.valor_arriendo
            - 1
        )
        .abs()
        .median()
    )
    assert model_error <= 0.6 * baseline_error
    assert warehouse.read(
        metrics_table_name(rent.RENT_TABLE)
    ).first().model_error == pytest.approx(model_error, rel=0.05)


def test_rent_model_keeps_outliers_in_training_data(spark):
    rows = [(n, 100_000, True, "A", "1", "2") for n in range(3)] + [
        (3, 100_000_000, True, "B", "2", "9")
    ]
    feature_schema = "kind string, district string, bedrooms string"
    properties_df = create_df(
        spark,
        f"nro_propiedad long, valor_arriendo long, is_training boolean, {feature_schema}",
        rows,
    )
    estimates = rent.estimate_rents(
        rent.train_rent_model(properties_df), properties_df
    ).collect()
    assert all(
        row.estimated_rent == pytest.approx(row.valor_arriendo, rel=0.1)
        for row in estimates
    )


def test_visit_forecast_beats_previous_year_baseline(spark, sample_dir, warehouse):
    forecast_pdf = patient_visits.run_visit_forecast(
        spark, sample_dir, warehouse.root
    ).toPandas()
    rmses = [
        ((prediction - forecast_pdf.visits_2024) ** 2).mean() ** 0.5
        for prediction in (forecast_pdf.forecast, forecast_pdf.visits_2023)
    ]
    assert rmses[0] <= 0.95 * rmses[1]
    assert forecast_pdf.forecast.sum() == pytest.approx(
        forecast_pdf.visits_2024.sum(), rel=0.15
    )
    metrics = warehouse.read(metrics_table_name(patient_visits.FORECAST_TABLE)).first()
    assert [metrics.model_error, metrics.baseline_error] == pytest.approx(rmses)


def test_segments_are_compact(spark, sample_dir):
    debtors_pdf = debtor_segments.run_debtor_segments(spark, sample_dir).toPandas()
    log_features = np.log1p(
        debtors_pdf[list(debtor_segments.FEATURE_COLUMNS)].to_numpy(float)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = debtors_pdf.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), segments].sum()
        <= 0.35 * (points**2).sum()
    )


def test_identical_debtors_share_one_segment(spark):
    debtors_df = create_df(
        spark,
        "instalments bigint, mean_value double, top_limit bigint",
        [(3, 0.1, 7)] * 9,
    )
    assert {
        row.segment for row in debtor_segments.assign_segments(debtors_df).collect()
    } == {0}


def test_holdout_labels_do_not_leak_into_scores(spark, hostile_dir, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    holdout_ids = {
        row[0]
        for row in tables["bono_consulta"]
        if row[4] and row[4] >= date(2024, 1, 1)
    }
    modified_payments = {
        "pago": [row for row in tables["pago"] if row[2] not in holdout_ids]
    }
    modified_visits = {
        "bono_consulta": [
            row for row in tables["bono_consulta"] if row[0] not in holdout_ids
        ]
    }
    modified_rents = {
        "propiedad": [
            row if row[8] and row[8] < datetime(2023, 1, 1) else (*row[:5], 7, *row[6:])
            for row in tables["propiedad"]
        ]
    }
    for job, overrides in (
        (voucher_risk.run_voucher_risk, modified_payments),
        (patient_visits.run_visit_forecast, modified_visits),
        (rent.run_rent_estimates, modified_rents),
    ):
        modified_dir = write_extracts(tmp_path / job.__name__, **tables | overrides)
        before, after = (
            {row[0]: row[-1] for row in job(spark, input_dir).collect()}
            for input_dir in (hostile_dir, modified_dir)
        )
        assert after == pytest.approx(before, rel=1e-9)
