"""Test the command-line interface."""

from datetime import date

import pytest

from cuadra import cli
from cuadra.jobs import find_jobs
from cuadra.policy import RUN_DATE_VARIABLE
from cuadra.sources.delimited import read_delimited
from tests.support import to_multiset, write_extracts


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_shows_all_jobs_with_parameters(capsys):
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert all(f"  {name}" in stdout for name in find_jobs())
    assert "lease_tenure [as_of=...] [min_days=365]" in stdout


def test_run_parses_typed_parameters_and_writes_output(spark, hostile_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    cli.main(
        [
            "run",
            "cards_requested_last_year",
            hostile_dir,
            "as_of=2024-06-01",
            "--output",
            output_dir,
        ]
    )
    assert {
        row.fecha_solic_tarjeta.year for row in spark.read.parquet(output_dir).collect()
    } == {2023}


def test_text_format_preserves_headers_and_padding(spark, hostile_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    report_df = find_jobs()["doctor_raise"](spark, hostile_dir)
    cli.main(
        ["run", "doctor_raise", hostile_dir, "--output", output_dir, "--format", "text"]
    )
    written_df = read_delimited(
        spark, output_dir, ["RUT_MEDICO", "CARGO", "SUELDO_ACTUAL", "SUELDO_AUMENTADO"]
    )
    assert to_multiset(written_df.select("SUELDO_ACTUAL")) == to_multiset(
        report_df.select("salary")
    )


def test_run_date_defaults_to_today(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(RUN_DATE_VARIABLE)
    cards = [
        (years_ago, None, date(date.today().year - years_ago, 6, 1), None)
        for years_ago in range(3)
    ]
    output_dir = str(tmp_path / "out")
    cli.main(
        [
            "run",
            "cards_requested_last_year",
            write_extracts(tmp_path, tarjeta=cards),
            "--output",
            output_dir,
        ]
    )
    assert [row.nro_tarjeta for row in spark.read.parquet(output_dir).collect()] == [1]


def test_tables_command_describes_job_output_tables(hostile_dir, warehouse, capsys):
    cli.main(
        [
            "run",
            "typed_order_lines",
            hostile_dir,
            f"warehouse_dir={warehouse.root}",
            "--rows",
            "1",
        ]
    )
    cli.main(["tables", warehouse.root])
    assert "mantencion_tipada_quarantine:" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["unheard_of", "folder"], "no job"),
        (
            ["stock_alerts", "folder", "keyword=bota"],
            "missing parameter exchange_rate, low, high",
        ),
        (["lease_tenure", "folder", "as_of=2025-02-30"], "must be a date"),
        (["lease_tenure", "folder", "days=3"], "unknown parameter days"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])
    assert message in capsys.readouterr().err
