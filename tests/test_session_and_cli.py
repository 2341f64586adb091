"""Session helpers and the command-line job runner."""

import os

import pytest

from galena import __main__ as cli
from galena.session import checkpoint_dir, cluster_conf, job_folder
from tests.conftest import data_dir


def test_cluster_conf_scales_with_cores():
    small, large = cluster_conf(8), cluster_conf(8000)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert large["spark.sql.shuffle.partitions"] == "24000"
    assert large["spark.sql.files.maxPartitionBytes"] == "256m"


def test_job_folder_is_stable_per_input(spark):
    a = job_folder(spark, "job", "/data/one")
    assert a == job_folder(spark, "job", "/data/one") != job_folder(spark, "job", "/data/two")
    assert a.startswith(checkpoint_dir(spark))


def test_cli_runs_a_job(spark, tmp_path):
    root = os.path.join(data_dir(), "sf0.001")
    assert cli.main(["warehouse", "customer_segments", root, str(tmp_path / "seg")]) == 0
    assert spark.read.parquet(str(tmp_path / "seg")).count() >= 1
    assert cli.main(["warehouse", "no_such_query", root, str(tmp_path / "x")]) == 2
    assert cli.main([]) == 2
