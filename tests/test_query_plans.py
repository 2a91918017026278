"""Check physical plans for predicate pushdown, repeated scans and operators that only work on small tables."""

import inspect
import re

import pytest

from cuadra.jobs import find_jobs
from tests.support import get_executed_plan, settings

JOBS = find_jobs()
READ_ONLY_JOBS = [
    name
    for name, job in find_jobs(["reports", "audits", "analysis", "listings"]).items()
    if not inspect.signature(job).parameters.keys() & {"warehouse_dir", "keyword"}
]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("after_hours_costs", "LessThan(fecha_bono,2025-01-01)"),
        ("lapsed_patients", "GreaterThanOrEqual(fecha_bono,2023-01-01)"),
        ("debtor_exposure", "GreaterThanOrEqual(fecha_venc_cuota,2025-09-15)"),
        ("property_fees", "LessThan(valor_arriendo,600000)"),
        ("clustered_amount_search", "LessThanOrEqual(monto_total_transaccion,300000)"),
        ("address_search", "StringStartsWith(search_key,A)"),
    ],
)
def test_filter_is_pushed_down_to_scan(spark, hostile_dir, name, pushed):
    assert pushed in get_executed_plan(JOBS[name](spark, hostile_dir))


@pytest.mark.parametrize(
    ("name", "table"),
    [("debtor_analysis", "cuota"), ("monthly_ledger", "bono_consulta")],
)
@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_reused_table_is_scanned_once(spark, hostile_dir, name, table, broadcast_limit):
    non_adaptive_conf = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, non_adaptive_conf):
        assert (
            get_executed_plan(JOBS[name](spark, hostile_dir)).count(f"/{table}.parquet")
            == 1
        )


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_forced_broadcast_cross_join_python_udf_or_global_window(
    spark, hostile_dir, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            JOBS[name](spark, hostile_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert not re.search(
        r"Broadcast|CartesianProduct|Python|Sort .*\n.*Exchange SinglePartition", plan
    )
