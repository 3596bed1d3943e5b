"""The decisions on NYC and LA loads, on small invented inputs."""

from pyspark.sql import functions as F

from emberline.operators import analytics, clean, model
from emberline.plans import la as la_jobs
from emberline.plans import nyc as nyc_jobs
from tests.fixtures import LA_FIXTURE, NYC_FIXTURE, la_rows, nyc_rows, sorted_rows


def test_nyc_facts_and_dimension(spark):
    recs = nyc_rows(spark, NYC_FIXTURE)
    facts = nyc_jobs.numbered_facts(recs)
    assert sorted_rows(nyc_jobs.fact_columns(facts)) == [
        (1, "2021-01-04", "00:00", 3.45),
        (2, "2021-01-04", "01:59", 1.67),
        (3, "2021-01-05", "02:00", 4.08),
        (4, "2021-01-05", "23:59", 6.0),
    ]
    assert sorted_rows(model.dimension_first_seen(recs)) == [(1, "BRONX"), (2, "BROOKLYN"), (3, "MANHATTAN"), (4, "QUEENS")]
    means = {r.period: r.avg_response_time for r in analytics.period_means(facts).collect()}
    assert means == {"00:00 - 01:59": 2.56, "02:00 - 03:59": 4.08, "22:00 - 23:59": 6.0}


def test_nyc_limits_filter_then_limit(spark):
    recs = nyc_rows(spark, NYC_FIXTURE)
    assert [r.seq for r in nyc_jobs.numbered_facts(recs, limit=3).orderBy("seq").collect()] == [1, 3, 5]


def test_bridges_and_counts(spark):
    recs = nyc_rows(spark, NYC_FIXTURE)
    facts = nyc_jobs.numbered_facts(recs, ["incident_borough"])
    dim = model.dimension_first_seen(recs)
    lookup = model.bridge_lookup(facts, dim)
    assert sorted_rows(lookup) == [(1, 1), (2, 2), (3, 1), (4, 4)]
    positional = model.bridge_positional(recs, dim)
    assert sorted_rows(positional) == [(1, 1), (3, 2), (4, 3), (5, 1), (6, 4)]
    counts = dict(model.count_per_member(dim, model.left_join_chain(dim, lookup, facts)).collect())
    assert counts == {"BRONX": 2, "BROOKLYN": 1, "MANHATTAN": 0, "QUEENS": 1}
    assert dict(model.fires_per_member(dim, facts).collect()) == counts
    positional_counts = dict(model.count_per_member(dim, model.left_join_chain(dim, positional, facts)).collect())
    assert positional_counts == {"BRONX": 1, "BROOKLYN": 1, "MANHATTAN": 1, "QUEENS": 0}


def test_null_borough_keeps_fact_but_adds_no_member(spark):
    recs = nyc_rows(spark, NYC_FIXTURE + [(7, "Y", "2021-01-06T03:00:00.000", "60", None)])
    facts = nyc_jobs.numbered_facts(recs, ["incident_borough"])
    assert facts.count() == 5
    dim = model.dimension_first_seen(recs)
    assert dim.count() == 4
    assert model.bridge_lookup(facts, dim).count() == 4


def test_nyc_rejects_with_reasons(spark):
    # Made-up malformed records.
    recs = nyc_rows(
        spark,
        [
            (1, "Y", "2021-01-04T00:00:10.000", "abc", "BRONX"),
            (2, "Y", "2021-01-04T00:00:10.000", "NaN", "BRONX"),
            (3, "Y", "2021-01-04T00:00:10.000", None, "BRONX"),
            (4, "Y", "2021-01-04 00:00:10", "60", "BRONX"),
            (5, "Y", None, "60", "BRONX"),
            (6, "y", "2021-01-04T00:00:10.000", "60", "BRONX"),
            (7, "Y", "2021-01-04T00:00:10.000", "60", "BRONX", "Medical Calls"),
            (8, None, "2021-01-04T00:00:10.000", "60", "BRONX"),
        ],
    )
    got = sorted_rows(clean.nyc_rejects(recs))
    assert got == [
        ("nyc", 1, "bad_seconds"),
        ("nyc", 2, "bad_seconds"),
        ("nyc", 3, "missing_seconds"),
        ("nyc", 4, "bad_datetime"),
        ("nyc", 5, "missing_datetime"),
    ]
    assert clean.nyc_facts(recs).count() == 0


def test_la_facts_means_and_rejects(spark):
    recs = la_rows(spark, LA_FIXTURE)
    facts = la_jobs.numbered_facts(recs)
    assert sorted_rows(la_jobs.fact_columns(facts)) == [
        (1, "00:10", 5.5),
        (2, "01:59", 4.02),
        (3, "23:58", -1435.0),
        (4, "07:05", 5.0),
        (5, "10:00", 0.12),
    ]
    assert sorted_rows(clean.la_rejects(recs)) == [("la", 4, "bad_creation"), ("la", 5, "missing_on_scene")]
    means = {r.period: round(r.avg_response_time, 6) for r in analytics.period_means(facts).collect()}
    assert means == {"00:00 - 01:59": 4.76, "06:00 - 07:59": 5.0, "10:00 - 11:59": 0.12, "22:00 - 23:59": -1435.0}
    wrapped = {r.period: r.avg_response_time for r in analytics.period_means(clean.la_facts(recs, wrap_midnight=True)).collect()}
    assert wrapped["22:00 - 23:59"] == 5.0


def test_la_limit_then_filter(spark):
    recs = la_rows(spark, LA_FIXTURE)
    assert [r.seq for r in la_jobs.numbered_facts(recs, limit=5).orderBy("seq").collect()] == [1, 2, 3]


def test_la_loading_twice_continues_ids(spark, scratch):
    recs = la_rows(spark, LA_FIXTURE)
    first = la_jobs.load_la(spark, recs, scratch)
    second = la_jobs.load_la(spark, recs, scratch)
    assert sorted(r.fire_id for r in first.collect()) == [1, 2, 3, 4, 5]
    assert sorted(r.fire_id for r in second.collect()) == [6, 7, 8, 9, 10]
    table = spark.read.parquet(f"{scratch}/la_fires")
    a = sorted_rows(table.where(F.col("fire_id") <= 5).select("time", "response_time"))
    b = sorted_rows(table.where(F.col("fire_id") > 5).select("time", "response_time"))
    assert a == b
