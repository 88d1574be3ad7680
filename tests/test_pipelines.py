"""The composite pipelines agree with the jobs' SQL on the irregular data set."""

from __future__ import annotations
from recfeed.plans import  pipelines


def test_command_line_lists_and_runs_jobs(spark, data_dir, capsys, tmp_path):
    from recfeed.cli import jobs, main

    names = set(jobs())
    assert {"latest_product_per_user", "aligned_train", "streaming_order_ingest", "model_input_refresh"} <= names
    assert main(["list"]) == 0
    assert "latest_product_per_user:" in capsys.readouterr().out
    before = spark.conf.get("recfeed.output.dir")
    try:
        assert main(["run", "product_catalog", str(data_dir / "sf0.001"), "--output", str(tmp_path)]) == 0
    finally:
        spark.conf.set("recfeed.output.dir", before)
    assert "product_catalog:" in capsys.readouterr().out
    assert (tmp_path / "product_catalog" / "text").exists()
