"""Landed response files against a plain Python reading of the same bodies."""

import json

import pytest
from pyspark.sql import functions as F

from emberline.operators import landing
from emberline.plans import landing as landing_jobs
from emberline.sources.schemas import FEED_PAGES


def python_pages(body, city):
    """Pages of records of a body, or None; the plain reading the jobs must match."""
    text = body.strip() if body else ""
    if not text:
        return None
    try:
        doc = json.loads(text, parse_float=str, parse_int=str, parse_constant=str)
    except ValueError:
        return None
    pages = doc if city == "nyc" else [doc]
    if not isinstance(doc, list) or not all(isinstance(p, list) for p in pages):
        return None
    if not all(isinstance(r, dict) for p in pages for r in p):
        return None
    return pages


def text_of(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def expected_audit(rows):
    out = {}
    for r in rows:
        if r.file_id in out:
            continue
        pages = python_pages(r.body, r.city)
        if r.http_status != 200:
            outcome = "http_error"
        elif not r.body or not r.body.strip():
            outcome = "empty"
        elif pages is None:
            outcome = "corrupt"
        else:
            outcome = "ok"
        ok = outcome == "ok"
        n_pages = (len(pages) if r.city == "nyc" else 1) if ok else 0
        n_records = sum(len(p) for p in pages) if ok else 0
        out[r.file_id] = (r.city, r.http_status, outcome, n_pages, n_records)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_python_reading(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = landing_jobs.feed_pages(spark, data_dir).collect()
    want = expected_audit(rows)
    got = {r.file_id: (r.city, r.http_status, r.outcome, r.pages, r.records) for r in landing_jobs.landing_file_audit(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nyc_records_match_python_reading(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = set()
    seen = set()
    for r in landing_jobs.feed_pages(spark, data_dir).where(F.col("city") == "nyc").collect():
        if r.file_id in seen or r.http_status != 200:
            continue
        seen.add(r.file_id)
        for page_no, page in enumerate(python_pages(r.body, "nyc") or []):
            for pos, rec in enumerate(page):
                want.add((r.file_id, page_no, pos) + tuple(text_of(rec.get(c)) for c in landing.NYC_FIELDS_OUT))
    got = {tuple(r) for r in landing_jobs.nyc_landing_ingest(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_record_maps_tell_absent_from_null(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = set()
    seen = set()
    for r in landing_jobs.feed_pages(spark, data_dir).where(F.col("city") == "la").collect():
        if r.file_id in seen or r.http_status != 200:
            continue
        seen.add(r.file_id)
        for page in python_pages(r.body, "la") or []:
            for pos, rec in enumerate(page):
                want.add((r.file_id, pos, tuple(sorted((k, text_of(v)) for k, v in rec.items()))))
    got = {(r.file_id, r.pos, tuple(sorted(r.record.items()))) for r in landing_jobs.scan_json_records(spark, data_dir).collect()}
    assert got == want


def invented_pages(spark):
    # Made-up landed bodies covering the awkward layouts.
    bodies = [
        (1, "nyc", 0, 200, '[[{"starfire_incident_id": "a"}, {"starfire_incident_id": "b"}], [], [{"starfire_incident_id": "c"}, {"x": 1}]]'),
        (2, "nyc", 1, 200, '[[{"starfire_incident_id": "d"}]] trailing'),
        (3, "nyc", 2, 200, '[[{"starfire_incident_id": "e"}, null]]'),
        (4, "nyc", 3, 200, '[[{"starfire_incident_id": "f"'),
        (5, "nyc", 4, 503, "<html>503</html>"),
        (6, "nyc", 5, 200, "   "),
        (7, "nyc", 6, 200, "[]"),
        (8, "la", 7, 200, '{"incident_creation_time_gmt": "01:00:00.0"}'),
        (9, "la", 8, 200, '[{"incident_creation_time_gmt": "01:00:00.0", "on_scene_time_gmt": null}, {"unit_type": 5}]'),
        (9, "la", 8, 200, '[{"incident_creation_time_gmt": "01:00:00.0", "on_scene_time_gmt": null}, {"unit_type": 5}]'),
        (10, "nyc", 9, 200, '[[{"starfire_incident_id": "g"}]] ]'),
        (11, "la", 10, 200, '[{"unit_type": "Engine"}] [{"unit_type": "Engine"}]'),
    ]
    rows = [(fid, city, fetch, status, None, "f", "v", f"p{fid}", body) for fid, city, fetch, status, body in bodies]
    return spark.createDataFrame(rows, FEED_PAGES)


def test_invented_layouts(spark):
    pages = invented_pages(spark)
    audit = {r.file_id: (r.outcome, r.pages, r.records) for r in landing.audit(pages).collect()}
    assert audit == {
        1: ("ok", 3, 4),
        2: ("corrupt", 0, 0),
        3: ("corrupt", 0, 0),
        4: ("corrupt", 0, 0),
        5: ("http_error", 0, 0),
        6: ("empty", 0, 0),
        7: ("ok", 0, 0),
        8: ("corrupt", 0, 0),
        9: ("ok", 1, 2),
        10: ("corrupt", 0, 0),
        11: ("corrupt", 0, 0),
    }
    flat = [tuple(r) for r in landing.flattened_pages(pages).select("page_no", "pos", "seq", "rec.starfire_incident_id").orderBy("seq").collect()]
    assert flat == [(0, 0, 0, "a"), (0, 1, 1, "b"), (2, 0, 2, "c"), (2, 1, 3, None)]
    recs = {r.pos: r.rec for r in landing.la_records(pages, landing.TEXT_MAP).collect()}
    assert recs == {0: {"incident_creation_time_gmt": "01:00:00.0", "on_scene_time_gmt": None}, 1: {"unit_type": "5"}}


def test_missing_landing_folder_reads_empty(spark, scratch):
    from emberline.sources.landing_files import read_landing_or_empty
    from emberline.sources.schemas import LA_BODY_RECORD

    df = read_landing_or_empty(spark, f"{scratch}/nowhere", LA_BODY_RECORD)
    assert df.count() == 0
    assert "incident_creation_time_gmt" in df.columns


def test_landing_appends_continue_numbering(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    first = landing_jobs.landing_append_records(spark, data_dir, scratch).count()
    both = landing_jobs.landing_append_records(spark, data_dir, scratch)
    seqs = sorted(r.seq for r in both.collect())
    assert seqs == list(range(2 * first))
    once = landing_jobs.landing_append_page(spark, data_dir, scratch + "/p").collect()
    index = spark.read.json(scratch + "/p/nyc_landing/_pages")
    n_pages = index.count()
    twice = landing_jobs.landing_append_page(spark, data_dir, scratch + "/p").collect()
    assert len(twice) == 2 * len(once)
    assert sorted((r.page_no + n_pages, r.pos) for r in once) == sorted((r.page_no, r.pos) for r in twice if r.page_no >= n_pages)


def test_page_offsets_count_empty_pages(spark, scratch):
    pages = invented_pages(spark)
    from emberline.operators import landing as ops

    files = ops.nyc_files_with_offsets(pages)
    assert sorted((r.file_id, r.first_page) for r in files.collect()) == [(1, 0), (7, 3)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_record_maps_match_python_reading(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = set()
    seen = set()
    for r in landing_jobs.feed_pages(spark, data_dir).where(F.col("city") == "nyc").collect():
        if r.file_id in seen or r.http_status != 200:
            continue
        seen.add(r.file_id)
        for page_no, page in enumerate(python_pages(r.body, "nyc") or []):
            for pos, rec in enumerate(page):
                want.add((r.file_id, page_no, pos, tuple(sorted((k, text_of(v)) for k, v in rec.items()))))
    got = {(r.file_id, r.page, r.pos, tuple(sorted(r.record.items()))) for r in landing_jobs.scan_json_pages(spark, data_dir).collect()}
    assert got == want
