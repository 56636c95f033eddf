"""The command-line entry point finds every job and runs one."""

from __future__ import annotations

from strata.__main__ import main
from tests.conftest import data


def test_run_prints_a_job(spark, capsys):
    assert main(["run", "count_invalid", data("sf0.001"), "--show", "3"]) == 0
    assert "n_invalid" in capsys.readouterr().out


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", data("sf0.001")]) == 2


def test_explain_prints_the_plan(spark, capsys):
    assert main(["explain", "city_totals", data("sf0.001")]) == 0
    assert "Physical Plan" in capsys.readouterr().out
