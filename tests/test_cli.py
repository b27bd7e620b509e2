from datetime import date

import pytest

from lendlake import cli
from lendlake.jobs import all_jobs
from tests.support.compare import assert_same_rows


def test_runs_job_with_options(spark, export, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    due_date = date(2020, 5, 5)
    source = export(users=[(1, "Ana")], book_loans=[(1, None, 1, due_date, due_date)])
    cli.main(
        ["current_borrowers", source, "--as-of", "2020-05-05", "--save-to", output]
    )
    assert_same_rows(spark.read.parquet(output), [("Ana",)])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_write_job_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["admit_loans", "tables"])
    assert "--output" in capsys.readouterr().err
