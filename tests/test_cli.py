"""The command-line runner writes a job's result as Parquet."""

import os
import tempfile

import pytest

from shelfprice import cli


def test_cli_writes_the_job_result(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "summary")
    cli.main(["basket_summary", os.path.join(data_dir, "sf0.001"), out])
    written = spark.read.parquet(out)
    assert written.columns == ["store", "pick", "base", "extra", "full", "n_base", "n_extra"]
    assert written.count() > 0


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")
