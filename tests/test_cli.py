"""Tests for the command-line interface."""

import pytest

from halfstar.cli import main
from halfstar.sources.store import TableStore
from tests.support import create_zip_archive


def test_list(capsys):
    main(["list"])
    assert "model_comparison" in capsys.readouterr().out


def test_run_prints_or_writes_result(spark, odd_data, tmp_path, capsys):
    main(["run", "distinct_counts", odd_data])
    assert "count_users" in capsys.readouterr().out
    main(
        [
            "run",
            "sample_users",
            odd_data,
            "--set",
            "size=3",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_job_accepts_positional_input_and_output_paths(spark, tmp_path):
    (tmp_path / "1.zip").write_bytes(create_zip_archive({"ratings.dat": "1::2::3::4"}))
    main(["ingest-archives", str(tmp_path), f"{tmp_path}/out"])
    assert TableStore(spark, f"{tmp_path}/out").read("ratings").count() == 1


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "best_guess", "data"], "unknown query"),
        (
            ["run", "sample_users", "data", "--set", "colour=red"],
            "no parameter 'colour'",
        ),
        (["run", "sample_users", "data", "--set", "size"], "expected NAME=VALUE"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err
