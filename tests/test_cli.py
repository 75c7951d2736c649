import pytest

from cohortpay import cli
from tests.support import collect_tuples, write_graduates


def test_runs_job_with_string_and_json_parameters(spark, folder, output_dir):
    rows = [
        ("77", "U", "a", 2023, 1.0),
        ("77", "U", "b", 2023, 2.0),
        ("78", "U", "c", 2023, 3.0),
    ]
    write_graduates(folder, rows)
    param_args = ["--set", "region=77", "--set", "top_n=1", "--set", "years=[2023]"]
    cli.main(["top_specialties_matrix", folder, "--result", output_dir, *param_args])
    assert collect_tuples(spark.read.parquet(output_dir)) == [("77", 1, "b (U)", 2.0)]


def test_unknown_parameter_exits_with_error(capsys, folder):
    with pytest.raises(SystemExit):
        cli.main(["year_range", folder, "--set", "top_n=1"])
    assert "has no parameter 'top_n'" in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
