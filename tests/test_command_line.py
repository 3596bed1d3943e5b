from emberline.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    for name in ("nyc_incident_load", "la_incident_load", "city_period_comparison", "fire_report_build", "incremental_ingest", "feed_scan_equality"):
        assert name in names
    assert "nyc.avg_response_by_period" in names and "la.avg_response_by_period" in names
    assert "records" not in names and "load_nyc" not in names


def test_runs_a_job_and_stores_its_result(spark, data_root, scratch):
    out = f"{scratch}/means"
    assert main(["nyc.avg_response_by_period", f"{data_root}/sf0.001", out]) == 0
    stored = spark.read.parquet(out)
    assert stored.columns == ["period", "avg_response_time"]
    assert stored.count() > 0
