"""Tests that the CLI passes typed options to jobs and reports errors in a single line."""

from __future__ import annotations

import pytest

from skyledger.cli import available_jobs, build_parser, main
from skyledger.plans.dashboard import analysis_on_request


def test_help_lists_every_job_with_description():
    help_text = build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in available_jobs().items()
    )


def test_options_are_parsed_as_job_parameter_types():
    command = "analysis_on_request in --section classifier --test-share 0.3 --seed 7 --predictors passengers"
    parsed_args = vars(build_parser().parse_args(command.split()))
    expected = {
        "job": analysis_on_request,
        "test_share": 0.3,
        "seed": 7,
        "predictors": ["passengers"],
    }
    assert parsed_args.items() >= expected.items() and "c_value" not in parsed_args


def test_prints_and_exports_result(spark, awkward_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("skyledger.cli.build_session", lambda master: spark)
    export_path = str(tmp_path / "summary")

    assert (
        main(
            [
                "numeric_summary",
                awkward_dir,
                "--measures",
                "seat_capacity",
                "--export",
                "csv",
                export_path,
            ]
        )
        == 0
    )

    assert "seat_capacity" in capsys.readouterr().out
    assert [
        row.measure for row in spark.read.csv(export_path, header=True).collect()
    ] == ["seat_capacity"]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["route_summary", "void"], "flights is missing"),
        (["delay_classifier", "in", "--predictors"], "at least one"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, capsys, monkeypatch, arguments, complaint
):
    monkeypatch.setattr("skyledger.cli.build_session", lambda master: spark)
    assert main(arguments) == 1
    assert complaint in capsys.readouterr().err
