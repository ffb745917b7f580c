"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from tillroll import __main__ as cli


def test_jobs_are_the_dataframe_jobs():
    jobs = cli.jobs()
    assert {"top_percent_customers", "customers_etl", "rfm_segmentation", "customers_upsert"} <= set(jobs)
    assert "apply_customer_files" not in jobs and "features_table" in jobs


def test_runner_writes_the_result(spark, sf001, scratch_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    monkeypatch.setattr(spark, "stop", lambda: None)
    cli.main(["top_category_of_year", sf001, "--out", f"{scratch_dir}/top"])
    rows = spark.read.parquet(f"{scratch_dir}/top").collect()
    assert len(rows) == 1 and rows[0]["category"]
