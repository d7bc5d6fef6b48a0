"""Tests for the command-line interface."""

from datetime import date

import pytest

from starmart.cli import build_parser, main
from tests.tables import sample_extracts, collect_sorted_rows, write_extracts


def test_arguments_are_converted_to_parameter_types():
    parse_args = build_parser().parse_args
    etl_args = parse_args(
        "run-etl in --target out --effective-date 2025-01-01 --no-resume".split()
    )
    assert (etl_args.source, etl_args.effective_date, etl_args.resume) == (
        "in",
        date(2025, 1, 1),
        False,
    )
    report_args = parse_args(
        "sales-by-period mart --by city supplier --years 2024".split()
    )
    assert (report_args.grain, report_args.by, report_args.years) == (
        "month",
        ["city", "supplier"],
        [2024],
    )
    with pytest.raises(SystemExit):
        parse_args("dormant-products mart --as-of yesterday".split())


def test_report_is_printed_or_written_to_parquet(spark, tmp_path, capsys):
    source_dir = write_extracts(tmp_path / "shop", **sample_extracts())
    assert main(["sales-by-period", source_dir, "--grain", "year"]) == 0
    assert "166.97" in capsys.readouterr().out
    assert (
        main(
            [
                "payments-by-period",
                source_dir,
                "--grain",
                "year",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (2024, 4, "174.97")
    ]


def test_failed_checks_and_missing_input_return_exit_code_1(
    spark, odd, tmp_path, capsys
):
    assert main(["audit-customer-history", odd]) == 1
    assert main(["back-up", str(tmp_path), f"{tmp_path}/backup"]) == 1
    assert "nothing is published" in capsys.readouterr().err
