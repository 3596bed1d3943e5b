"""Measures against results worked out by hand. All rows are made up."""

import datetime

import pytest
from tests.fixtures import nyc_rows, sorted_rows

from emberline.plans import measures, nyc
from emberline.sources.schemas import FEED_PAGES, LA_INCIDENTS, NYC_INCIDENTS


def rows_of(schema, rows):
    return [tuple(r.get(f.name) for f in schema.fields) for r in rows]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("measures"))
    fire = {"incident_classification_group": "Structural Fires", "valid_incident_rspns_time_indc": "Y", "page_no": 0, "pos": 0}
    nyc = [
        ("a", "2021-01-04T00:10:00.000", "2021-01-04T00:09:00", "2021-01-04T00:14:00.000", "240", "NORTH"),
        ("b", "2021-01-04T01:10:00.000", "2021-01-04T01:09:00", "2021-01-04T01:08:30", "360", "NORTH"),
        ("c", "2021-01-04T23:50:00", "2021-02-30T00:00:00", "2021-01-04T23:55:00", "300", "NORTH"),
        ("d", "2021-01-05T00:20:00.000", None, None, "300", "NORTH"),
        ("d", "2021-01-05T00:20:00.000", None, None, "420", "NORTH"),
        ("e", "2021-01-07T12:00:00.000", None, None, "60", "SOUTH"),
        ("f", "2021-13-07T12:00:00.000", None, None, "60", "SOUTH"),
    ]
    names = ("starfire_incident_id", "first_activation_datetime", "incident_datetime", "first_on_scene_datetime", "incident_response_seconds_qy", "incident_borough")
    nyc = [fire | {"seq": i} | dict(zip(names, r, strict=True)) for i, r in enumerate(nyc)]
    spark.createDataFrame(rows_of(NYC_INCIDENTS, nyc), NYC_INCIDENTS).write.parquet(f"{folder}/nyc_incidents.parquet")

    day = datetime.datetime(2021, 3, 1, 23, 30)
    names = ("incident_number", "dispatch_sequence", "incident_creation_time_gmt", "on_scene_time_gmt", "station", "fetched_at")
    la = [
        ("x", "1", "23:58:00.000", "00:03:00.000", "S1", day),
        ("x", "2", "23:59:00.000", "00:02:00.000", "S1", day),
        ("x", "1", "23:58:00.000", "00:03:00.000", "S2", day + datetime.timedelta(days=1)),
        ("y", "1", "10:00:00.000", "10:04:30.000", "S1", day + datetime.timedelta(days=1)),
        ("z", "1", "10:00:00.000", None, "S1", day),
    ]
    la = [{"seq": i} | dict(zip(names, r, strict=True)) for i, r in enumerate(la)]
    spark.createDataFrame(rows_of(LA_INCIDENTS, la), LA_INCIDENTS).write.parquet(f"{folder}/la_incidents.parquet")

    names = ("file_id", "city", "fetch_no", "http_status", "body")
    pages = [
        (1, "nyc", 5, 200, '[[{"p": "1", "q": null}], [], [{"p": ""}]]'),
        (1, "nyc", 5, 200, '[[{"p": "1", "q": null}], [], [{"p": ""}]]'),
        (2, "nyc", 7, 200, '[[{"P": {"q": 1}}]]'),
        (3, "nyc", 8, 500, '[[{"r": 1}]]'),
        (4, "la", 6, 200, '[{"p": 1}]'),
    ]
    spark.createDataFrame(rows_of(FEED_PAGES, [dict(zip(names, r, strict=True)) for r in pages]), FEED_PAGES).write.parquet(f"{folder}/feed_pages.parquet")
    return folder


def test_histogram(spark, data_dir):
    got = sorted_rows(measures.response_histogram_by_city(spark, data_dir))
    assert got == [
        ("la", "10:00 - 11:59", 4, 1), ("la", "22:00 - 23:59", 3, 1), ("la", "22:00 - 23:59", 5, 2),
        ("nyc", "00:00 - 01:59", 4, 1), ("nyc", "00:00 - 01:59", 5, 1), ("nyc", "00:00 - 01:59", 6, 1), ("nyc", "00:00 - 01:59", 7, 1),
        ("nyc", "12:00 - 13:59", 1, 2), ("nyc", "22:00 - 23:59", 5, 1),
    ]


def test_time_of_day_effect(spark, data_dir):
    la, nyc = sorted_rows(measures.time_of_day_effect(spark, data_dir))
    # LA: 4.5 | 5, 3, 5. Mean 4.375; between 1/64 + 3 * (1/24)^2, within 8/3.
    between, within = 1 / 64 + 3 / 576, 8 / 3
    assert la[:3] == ("la", 4, 2) and la[3:] == pytest.approx((between / (between + within), between / (within / 2)))
    # NYC: 4, 6, 5, 7 | 1, 1 | 5. Mean 29/7.
    between, within = 4 * (5.5 - 29 / 7) ** 2 + 2 * (1 - 29 / 7) ** 2 + (5 - 29 / 7) ** 2, 5
    assert nyc[:3] == ("nyc", 7, 3) and nyc[3:] == pytest.approx((between / (between + within), between / 2 / (within / 4)))


def test_constant_times_have_no_variation_to_explain(spark, scratch):
    same = nyc_rows(spark, [(i, "Y", f"2021-01-04T0{i}:00:00", "130", "B") for i in range(6)])
    same.write.parquet(f"{scratch}/nyc_incidents.parquet")
    spark.createDataFrame([], LA_INCIDENTS).write.parquet(f"{scratch}/la_incidents.parquet")
    assert sorted_rows(measures.time_of_day_effect(spark, scratch)) == [("nyc", 6, 3, None, None)]


def test_station_load_counts_each_unit_once(spark, data_dir):
    one, two = datetime.date(2021, 3, 1), datetime.date(2021, 3, 2)
    assert sorted_rows(measures.station_daily_load(spark, data_dir)) == [("S1", one, 2, 4.0), ("S1", two, 1, 4.5)]


def test_first_arrival(spark, data_dir):
    assert sorted_rows(measures.first_arrival(spark, data_dir)) == [("x", "23:59", 3.0, 2), ("y", "10:00", 4.5, 1)]


def test_daily_fires_count_quiet_days(spark, data_dir):
    # Four days: 3, 1, 0 and 0 fires in the north; 0, 0, 0 and 1 in the south.
    north, south = sorted_rows(measures.avg_daily_fires_by_borough(spark, data_dir))
    assert north == ("NORTH", 4, 1.0, pytest.approx(1.5**0.5))
    assert south == ("SOUTH", 1, 0.25, pytest.approx(0.1875**0.5))


def test_call_to_arrival(spark, data_dir):
    assert sorted_rows(measures.call_to_arrival(spark, data_dir)) == [("00:00 - 01:59", 2, 5.0, 2.25)]


def test_recent_fires_reach_across_midnight(spark, data_dir):
    # b follows a by exactly an hour; d follows c by half an hour, on the next day.
    assert sorted_rows(measures.response_by_recent_fires(spark, data_dir)) == [(0, 3, pytest.approx(10 / 3)), (1, 2, 6.5)]


def test_field_profile(spark, data_dir):
    assert sorted_rows(measures.feed_field_profile(spark, data_dir)) == [
        ("la", "p", 1, 0, 0, 6, 6), ("nyc", "P", 1, 0, 2, 7, 7), ("nyc", "p", 2, 0, 1, 5, 5), ("nyc", "q", 1, 1, 2, 5, 5),
    ]


def test_repeated_incidents_are_found_without_copying_records(spark, tmp_path):
    seen = [("a", "60", "Y"), ("a", "60", "Y"), ("b", "60", None), ("b", None, "Y"), ("b", "70", "Y"), ("c", None, None), ("c", None, None), ("d", "60", "Y"), ("e", "60", "Y"), ("e", "060", "N")]
    names = ("starfire_incident_id", "incident_response_seconds_qy", "valid_incident_rspns_time_indc")
    rows = [{"seq": i} | dict(zip(names, r, strict=True)) for i, r in enumerate(seen)]
    spark.createDataFrame(rows_of(NYC_INCIDENTS, rows), NYC_INCIDENTS).write.parquet(f"{tmp_path}/nyc_incidents.parquet")
    found = nyc.repeated_incident_audit(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [("a", 2, 0, 1, 1, False), ("b", 3, 2, 4, 3, True), ("c", 2, 5, 6, 1, False), ("e", 2, 8, 9, 2, True)]
    # A copy of each record for each value counted, kept by incident, would fill a task's memory.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "HashAggregate" not in plan
