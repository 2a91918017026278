"""Run rental reports by name with string parameters from a form or a scheduler."""

import inspect
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.operators.lineage import observe_metric
from cuadra.parameters import ParameterError, parse_parameters
from cuadra.reports import rentals
from cuadra.session import run_concurrently
from cuadra.sources.literals import create_literal_df
from cuadra.sources.warehouse import Warehouse

REPORTS = {
    report.__name__: report
    for report in (rentals.property_fees, rentals.lease_tenure, rentals.rent_by_type)
}


@dataclass(frozen=True)
class Request:
    """A report name and its raw string arguments, keyed by parameter name."""

    report: str
    values: Mapping[str, str]


def build_requested_report(
    properties: DataFrame, request: Request, as_of: date
) -> DataFrame:
    """Build the requested report. Request values are parsed into typed literals, never interpolated into SQL.

    Raises `ParameterError` for an unknown report or a missing, unknown or malformed parameter.
    """
    if request.report not in REPORTS:
        raise ParameterError(f"there is no report {request.report!r}")
    report_fn = REPORTS[request.report]
    fixed_args = {"properties": properties} | (
        {"as_of": as_of} if "as_of" in inspect.signature(report_fn).parameters else {}
    )
    return report_fn(**parse_parameters(report_fn, request.values, fixed_args))


def process_report_requests(
    properties: DataFrame,
    requests: Sequence[Request],
    warehouse: Warehouse,
    as_of: date,
) -> DataFrame:
    """Write each valid request's report to the table `call_<number>` and return one status row per request.

    An invalid request writes nothing and doesn't block the others.
    """

    def process_request(numbered_request: tuple[int, Request]) -> tuple:
        call_no, request = numbered_request
        try:
            report_df = build_requested_report(properties, request, as_of)
        except ParameterError:
            return call_no, request.report, "refused", None
        report_df, get_row_count = observe_metric(report_df, F.count("*"))
        warehouse.replace(f"call_{call_no}", report_df)
        return call_no, request.report, "ok", get_row_count()

    status_rows = run_concurrently(
        warehouse.spark, process_request, enumerate(requests, start=1)
    )
    return create_literal_df(
        warehouse.spark,
        status_rows,
        "call_no int, report string, status string, row_count bigint",
    )
