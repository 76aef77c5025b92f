"""The command line runs a job by name."""

from __future__ import annotations

import glob

from hearth.__main__ import job_names, main
from tests.compare import data_dir


def test_list_and_write(spark, scratch, capsys):
    assert main(["--list"]) == 0
    assert "least_affordable_states" in capsys.readouterr().out.split()
    assert "stream_clean_income" in job_names()
    assert main(["zip_gross_gap", data_dir("sf0.001"), "--output", scratch]) == 0
    assert glob.glob(f"{scratch}/zip_gross_gap/*/part-*")


def test_parameters(spark, capsys):
    assert main(["state_zipcodes", data_dir("sf0.01"), "--set", "state=CA", "--set", "n=3"]) == 0
    printed = capsys.readouterr().out
    assert printed.count("|9") == 3
