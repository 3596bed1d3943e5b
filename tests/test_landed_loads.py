"""Landed responses to stored tables, against results worked out by hand. All rows are made up."""

import json

import pytest

from emberline.operators import landing
from emberline.plans import landed_loads
from emberline.sources.schemas import FEED_PAGES
from tests.fixtures import sorted_rows


def fire(seconds, borough, at="2021-01-04T02:00:30.000", flag="Y"):
    return {
        "incident_classification_group": "Structural Fires", "valid_incident_rspns_time_indc": flag,
        "first_activation_datetime": at, "incident_response_seconds_qy": seconds, "incident_borough": borough,
    }


def unit(created, on_scene):
    return {"incident_creation_time_gmt": created, "on_scene_time_gmt": on_scene}


def write_pages(spark, folder, files):
    rows = [dict(zip(("file_id", "city", "fetch_no", "http_status", "body"), f, strict=True)) for f in files]
    spark.createDataFrame([tuple(r.get(f.name) for f in FEED_PAGES.fields) for r in rows], FEED_PAGES).write.parquet(f"{folder}/feed_pages.parquet")


def test_nyc_run(spark, scratch):
    late = json.dumps([[fire("300", "NORTH"), fire("x", "EAST")], [], [fire("120", "SOUTH", "2021-01-05T23:10:00")]])
    early = json.dumps([[fire("60", "SOUTH"), fire("90", "SOUTH", flag="N")]])
    write_pages(spark, scratch, [(1, "nyc", 9, 200, late), (2, "nyc", 3, 200, early), (2, "nyc", 3, 200, early), (3, "nyc", 4, 200, "[[{"), (4, "la", 1, 200, "")])
    out = f"{scratch}/out"
    for _ in range(2):  # a rerun leaves the same tables
        facts = sorted_rows(landed_loads.nyc_landing_load(spark, scratch, out))
        assert facts == [(1, "2021-01-04", "02:00", 1.0), (2, "2021-01-04", "02:00", 5.0), (3, "2021-01-05", "23:10", 2.0)]
        assert sorted_rows(spark.read.parquet(f"{out}/rejects").select("city", "reason")) == [("nyc", "bad_seconds")]
        assert sorted_rows(spark.read.parquet(f"{out}/skipped_files").select("city", "file_id", "reason")) == [("nyc", 3, "corrupt")]


def test_la_run_appends(spark, scratch):
    body = json.dumps([unit("10:00:00.000", "10:04:30.000"), unit("10:00:00.000", None), unit("23:59:00.000", "00:01:00.000")])
    write_pages(spark, scratch, [(1, "la", 2, 200, body), (2, "la", 1, 200, "[]"), (3, "la", 3, 503, body)])
    out = f"{scratch}/out"
    assert sorted_rows(landed_loads.la_landing_load(spark, scratch, out)) == [(1, "10:00", 4.5), (2, "23:59", -1438.0)]
    assert sorted_rows(landed_loads.la_landing_load(spark, scratch, out)) == [(3, "10:00", 4.5), (4, "23:59", -1438.0)]
    assert spark.read.parquet(f"{out}/rejects").count() == 2


def test_nothing_landed(spark, scratch):
    assert landed_loads.nyc_landing_load(spark, scratch, f"{scratch}/nyc").count() == 0
    assert landed_loads.la_landing_load(spark, scratch, f"{scratch}/la").count() == 0


@pytest.mark.parametrize("body", ["[{'a': 1}]", '[{"a": 1}],"w":[1]', '[{"a": 1}]},{"v":[1]', '[{"a": 1}], [1]', '[{"a": 1}]]'])
def test_bodies_that_are_not_one_json_array_are_corrupt(spark, scratch, body):
    write_pages(spark, scratch, [(1, "la", 1, 200, body)])
    assert [r.outcome for r in landing.audit(spark.read.parquet(f"{scratch}/feed_pages.parquet")).collect()] == ["corrupt"]
