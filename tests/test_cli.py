"""The command-line runner finds every batch job."""

from __future__ import annotations

import pytest

from cargolake.cli import main


def test_list_prints_jobs(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert "delayed_by_origin" in out and "Delay report" in out


def test_run_writes_output(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/cli-out"
    main(["run", "origin_baseline", sf001, "--output", out])
    assert spark.read.parquet(out).count() > 0


def test_run_passes_job_parameters(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/cli-top"
    main(["run", "top_delayed_lanes", sf001, "--set", "k=3", "--output", out])
    assert spark.read.parquet(out).count() == 3
    with pytest.raises(SystemExit):
        main(["run", "top_delayed_lanes", sf001, "--set", "depth=3"])


def test_load_fills_a_table(spark, sf001, scratch_dir):
    rows = spark.read.parquet(f"{sf001}/shipment_history.parquet")
    rows.write.option("header", "true").csv(f"{scratch_dir}/cli-csv")
    main(["load", f"{scratch_dir}/cli-csv", "shipping.cli_loaded", "--location", f"{scratch_dir}/cli-loaded"])
    assert spark.table("shipping.cli_loaded").count() == rows.count()
