"""The command line lists the jobs and runs one, showing or writing its result."""

from __future__ import annotations

import tempfile

from tabflow.__main__ import jobs, main


def test_job_list_holds_only_dataframe_jobs():
    names = set(jobs())
    assert {"latest_record_version", "parse_feed_lines", "batch_classification_study"} <= names
    assert "train_scoring_model" not in names and "scoring_model_dir" not in names


def test_run_writes_or_shows(spark, tables_small, capsys):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    assert main(["pass_fail_after_outliers", tables_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() >= 2
    assert main(["table_shape", tables_small, "--show", "3"]) == 0
    assert "column_name" in capsys.readouterr().out
