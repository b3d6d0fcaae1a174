"""Tests for running jobs from the command line."""

import pytest

from tallyworks.cli import JOBS, main
from tallyworks.sources.tables import table_path
from tests.support import read_csv_folder

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("job", JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_job_settings_are_exposed_as_cli_options(tmp_path, capsys, caplog):
    main(
        [
            "recover-line",
            str(tmp_path / "out"),
            "--count",
            "20",
            "--slope",
            "-3",
            "--noise",
            "0",
        ]
    )
    assert (
        "y = -3.00x + -1.00" in capsys.readouterr().out
        and "y = -3.00x + -1.00" in caplog.text
    )


def test_unfilled_brackets_are_reported(awkward_dir, tmp_path):
    main(
        [
            "resolve-brackets",
            table_path(awkward_dir, "candidates"),
            str(tmp_path),
            "--size",
            "8",
        ]
    )
    assert sorted(
        int(row["entrants"]) for row in read_csv_folder(tmp_path / "unfilled_brackets")
    ) == [0, 1, 3, 7]


def test_untrained_series_are_reported(spark, awkward_dir, tmp_path):
    main(["train-lines", table_path(awkward_dir, "line_points"), str(tmp_path)])
    untrained_df = spark.read.parquet(f"{tmp_path}/untrained_series").select(
        "series_id", "reason"
    )
    assert sorted(untrained_df.collect()) == [
        (1, "could_diverge"),
        (2, "could_diverge"),
        (8, "no_usable_points"),
    ]


def test_missing_input_path_exits_with_clear_error(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["load-squads", str(tmp_path / "absent")])
    assert f"tallyworks: No CSV input at {tmp_path}/absent" in capsys.readouterr().err
