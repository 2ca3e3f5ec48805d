"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from earshot.cli import main
from earshot.jobs import all_jobs
from earshot.operators.models import FactorModel
from earshot.settings import ModelConfig


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_job_requires_input(capsys):
    with pytest.raises(SystemExit):
        main(["preview_rows"])
    assert "--data" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_preview_accepts_any_plays_file(messy, capsys):
    main(
        [
            "preview_rows",
            "--plays-train",
            f"{messy}/plays_test.parquet",
            "--n-rows",
            "2",
        ]
    )
    stdout = capsys.readouterr().out
    assert "stranger" in stdout and stdout.count("\n|") == 3


def test_flags_are_passed_to_job_and_result_is_saved(messy, output):
    options = [
        "--fraction",
        "1",
        "--no-single-plays-only",
        "--save",
        output.path("result"),
    ]
    main(
        [
            "stratified_sample_run",
            "--data",
            messy,
            "--output-dir",
            output.folder,
            *options,
        ]
    )
    assert output.read("result").count() == output.read("plays_train_100").count()
    assert not output.read("result").filter("count > 1").isEmpty()


def test_model_config_fields_can_be_overridden_individually(messy, output):
    options = ["--rank", "3", "--iterations", "1", "--output-dir", output.folder]
    main(["explicit_factors", "--data", messy, *options])
    assert FactorModel.load(output.child("model")).setting == ModelConfig(
        3, 0.4, None, 1
    )


def test_option_accepts_multiple_values(messy, output):
    options = ["--cutoffs", "3", "7", "--save", output.path("result")]
    main(["ranking_metrics_by_cutoff", "--data", messy, *options])
    assert sorted(row.k for row in output.read("result").collect()) == [3, 7]
