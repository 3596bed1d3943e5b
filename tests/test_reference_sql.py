"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from emberline.plans import compare, feed, la, landing, nyc, reports, sql, streams
from tests.compare import duckdb_result, rows_of, same_rows

JOBS = {
    "avg_response_by_period_nyc": nyc.avg_response_by_period,
    "avg_response_by_period_la": la.avg_response_by_period,
    "avg_response_by_period_la_wrapped": la.avg_response_by_period_wrapped,
    "incremental_ingest": streams.incremental_ingest,
    "incremental_ingest_la": streams.incremental_ingest_la,
    "nyc_fires": nyc.nyc_fires,
    "nyc_incident_load": nyc.nyc_incident_load,
    "la_fires": la.la_fires,
    "la_incident_load": la.la_incident_load,
    "surrogate_fire_id": nyc.surrogate_fire_id,
    "first_n_accepted": nyc.first_n_accepted,
    "first_n_scanned": la.first_n_scanned,
    "period_bucket": nyc.period_bucket_job,
    "iso_date_part": nyc.iso_date_part_job,
    "iso_time_part": nyc.iso_time_part_job,
    "seconds_to_minutes": nyc.seconds_to_minutes,
    "parse_clock": la.parse_clock,
    "format_clock": la.format_clock_job,
    "clock_diff_minutes": la.clock_diff_minutes_job,
    "round_minutes": la.round_minutes,
    "filter_valid_flag": nyc.filter_valid_flag,
    "filter_required_fields": compare.filter_required_fields,
    "reject_malformed": compare.reject_malformed,
    "streaming_quarantine": streams.streaming_quarantine,
    "rejects_by_reason": compare.rejects_by_reason,
    "dimension_first_seen": nyc.dimension_first_seen,
    "bridge_lookup": nyc.bridge_lookup,
    "bridge_positional": nyc.bridge_positional,
    "left_join_chain": nyc.left_join_chain,
    "fires_per_neighborhood": nyc.fires_per_neighborhood,
    "streaming_borough_counts": streams.streaming_borough_counts,
    "fires_per_neighborhood_reference": nyc.fires_per_neighborhood_positional,
    "bridge_orphans": nyc.bridge_orphans,
    "response_by_borough_and_period": nyc.response_by_borough_and_period,
    "fires_per_day_by_borough": nyc.fires_per_day_by_borough,
    "fires_per_period": compare.fires_per_period,
    "monthly_period_means": nyc.monthly_period_means,
    "fires_per_zipcode": nyc.fires_per_zipcode,
    "midnight_crossings_la": la.midnight_crossings,
    "repeated_incident_audit": nyc.repeated_incident_audit,
    "response_quantiles_exact": nyc.response_quantiles_exact,
    "city_period_comparison": compare.city_period_comparison,
    "nyc_fires_upsert": nyc.nyc_fires_upsert,
    "la_fires_merge": la.la_fires_merge,
    "dimension_new_members": nyc.dimension_new_members,
    "dimension_growth_by_batch": nyc.dimension_growth_by_batch,
    "table_append": la.table_append,
    "la_repeated_runs": la.la_repeated_runs,
    "table_overwrite": nyc.table_overwrite,
    "period_series": nyc.period_series,
    "neighborhood_series": nyc.neighborhood_series,
    "format_report_line": nyc.format_report_line,
    "response_by_station_la": la.response_by_station,
    "landing_delay_nyc": nyc.landing_delay,
    "report_section_scan": reports.report_section_scan,
    "report_period_scan": reports.report_period_scan,
    "report_validation": reports.report_validation,
    "fire_report_build": reports.fire_report_build,
    "report_overwrite": reports.report_overwrite,
    "report_append": reports.report_append,
    "landing_file_audit": landing.landing_file_audit,
    "scan_or_empty": landing.scan_or_empty,
    "nyc_landing_ingest": landing.nyc_landing_ingest,
    "la_landing_ingest": landing.la_landing_ingest,
    "flatten_pages": landing.flatten_pages,
    "landing_append_page": landing.landing_append_page,
    "landing_append_records": landing.landing_append_records,
    "feed_scan_equality": feed.readable_structural_fires,
    "feed_scan_not_null": feed.readable_arrivals,
    "streaming_landing_files": streams.streaming_landing_files,
    "travel_share_nyc": nyc.travel_share,
    "unit_type_means_la": la.unit_type_means,
    "engines_vs_response_nyc": nyc.engines_vs_response,
    "fires_by_classification_nyc": nyc.fires_by_classification,
}


def test_every_statement_has_a_job():
    assert set(sql.BY_QUERY) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = JOBS[name](spark, data_dir).toPandas()
    want = duckdb_result(data_dir, sql.BY_QUERY[name])
    cols = list(got.columns)
    ok, msg = same_rows(rows_of(got, cols), rows_of(want, cols))
    assert ok, msg


def test_approximate_distinct_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r.neighborhood: (r.fires, r.incidents) for r in nyc.approx_distinct_incidents(spark, data_dir).collect()}
    want = duckdb_result(data_dir, sql.APPROXIMATE["approx_distinct_incidents"])
    assert len(got) == len(want)
    for r in want.itertuples():
        fires, incidents = got[r.neighborhood]
        assert fires == r.fires
        assert abs(incidents - r.incidents) <= 0.05 * r.incidents


def test_approximate_quantiles_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    facts = duckdb_result(
        data_dir,
        sql.NYC_PERIOD_MEANS.replace(
            "select (case", "select response_time, (case", 1
        ).replace("avg(response_time) as avg_response_time from nyc_facts group by 1", "1 as one from nyc_facts"),
    )
    by_period = {}
    for r in facts.itertuples():
        by_period.setdefault(r.period, []).append(r.response_time)
    for r in nyc.approx_response_quantiles(spark, data_dir).collect():
        values = sorted(by_period[r.period])
        n = len(values)
        assert r.fires == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
