"""End-to-end CLI tests, from argument parsing to written output."""

import shutil

import pytest
from tests.odd_tables import POSTCODE_LINES
from tillwatch.cli import main
from tillwatch.plans import sql
from tillwatch.plans.catalog import JOBS


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert (
        set(sql.list_job_names()) <= set(JOBS) <= set(capsys.readouterr().out.split())
    )


def test_job_uses_paths_and_thresholds_from_cli_args(spark, odd_dir, tmp_path):
    path_args = [
        "--data",
        odd_dir,
        "--out",
        str(tmp_path / "out"),
        "--result",
        str(tmp_path / "result"),
    ]
    main(["run", "score_backlog", *path_args, "--min-score", "1000"], spark)
    for output_path in ("out/verdicts", "result"):
        reasons = {
            row.reason
            for row in spark.read.parquet(str(tmp_path / output_path))
            .select("reason")
            .collect()
        }
        assert reasons == {"unknown_card", "new_card", "bad_profile", "low_score"}
