"""The text report: format, write, append and reading saved reports back."""

from pyspark.sql import functions as F

from emberline.operators import reports as rep
from emberline.plans import reports
from emberline.sources import report_files
from emberline.sources.schemas import SAVED_REPORTS

# A saved report in the project's format (values made up for the test).
SAVED = """Average number of fires per neighborhood:
EAST HARBOUR: 4
NORTH MILL: 12
OLD TOWN / ISLE: 103

Average response time per 2-hour period in NYC:
00:00 - 01:59: 7.20 minutes
02:00 - 03:59: 6.05 minutes
22:00 - 23:59: 8.31 minutes
"""


def test_format_round_trip(spark):
    saved = spark.createDataFrame([(1, SAVED)], "report_id long, body string")
    lines = rep.report_lines(saved)
    counts = rep.section_count_rows(lines).select(F.col("neighborhood"), F.col("num_fires"))
    periods = rep.section_period_rows(lines).select("period", F.col("avg_minutes").alias("avg_response_time"))
    sections = rep.section(rep.count_section_rows(counts), rep.COUNTS_TITLE, 1, False).unionByName(
        rep.section(rep.period_section_rows(periods), rep.NYC_TITLE, 2, True)
    )
    text = "\n".join(r.line for r in rep.number_lines(sections).orderBy("line_no").collect()) + "\n"
    assert text == SAVED


def test_dirty_saved_reports(spark):
    # Made-up dirty report: CRLF, a note line, a float count, a null name, no final newline.
    body = "Average number of fires per neighborhood:\r\nA: 12.0\r\nnull: 3\r\nsee chart\r\n\r\nAverage response time per 2-hour period in LA:\r\n00:00 - 01:59: x minutes\r\n02:00 - 03:59: 4.10 minutes"
    saved = spark.createDataFrame([(7, body)], "report_id long, body string")
    lines = rep.report_lines(saved)
    assert [tuple(r) for r in rep.section_count_rows(lines).orderBy("line_no").collect()] == [(7, 2, "A", None), (7, 3, "null", 3)]
    assert [tuple(r) for r in rep.section_period_rows(lines).orderBy("line_no").collect()] == [
        (7, 7, "LA", "00:00 - 01:59", None),
        (7, 8, "LA", "02:00 - 03:59", 4.1),
    ]


def test_write_then_append(spark, scratch):
    path = f"{scratch}/report"
    counts = spark.createDataFrame([("B", 2), ("A", 1)], "neighborhood string, num_fires long")
    means = spark.createDataFrame([("02:00 - 03:59", 2.675), ("00:00 - 01:59", -1435.0)], "period string, avg_response_time double")
    report_files.start_report(rep.number_lines(rep.section(rep.count_section_rows(counts), rep.COUNTS_TITLE, 1, False)), path)
    report_files.append_to_report(
        spark, rep.number_lines(rep.section(rep.period_section_rows(means), rep.LA_TITLE, 3, True), 4), path
    )
    text = "".join(
        r.value for r in spark.read.text(path, wholetext=True).orderBy(report_files.BATCH).collect()
    )
    assert text == (
        "Average number of fires per neighborhood:\nA: 1\nB: 2\n\n"
        "Average response time per 2-hour period in LA:\n00:00 - 01:59: -1435.00 minutes\n02:00 - 03:59: 2.67 minutes\n"
    )
    assert [r.line_no for r in report_files.read_report(spark, path).collect()] == list(range(1, 8))


def test_fire_report_build_sections(spark, data_root, scratch):
    got = reports.fire_report_build(spark, f"{data_root}/sf0.001", scratch).orderBy("line_no").collect()
    titles = {r.line: r.section_no for r in got if r.line.startswith("Average ")}
    assert titles == {rep.COUNTS_TITLE: 1, rep.NYC_TITLE: 2, rep.LA_TITLE: 3}
    assert [r.line_no for r in got] == list(range(1, len(got) + 1))
    blanks = [r for r in got if r.line == ""]
    assert [r.section_no for r in blanks] == [2, 3]
    text = "".join(r.value for r in spark.read.text(f"{scratch}/report", wholetext=True).collect())
    assert text == "\n".join(r.line for r in got) + "\n"


def test_reading_saved_reports_needs_no_shuffle(spark):
    lines = rep.report_lines(spark.createDataFrame([(1, SAVED)], "report_id long, body string"))
    for rows in (rep.section_count_rows(lines), rep.section_period_rows(lines)):
        assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_validation_counts_lines_of_each_report(spark, scratch):
    # Reports made up for the test: all sections with a bad count, no counts section, and no body.
    full = "Average number of fires per neighborhood:\nA: 3\nB: 1.5\nnote\n\nAverage response time per 2-hour period in NYC:\n00:00 - 01:59: 2.00 minutes"
    periods = "Average response time per 2-hour period in LA:\n00:00 - 01:59: 2.00 minutes\n02:00 - 03:59: ? minutes\n"
    rows = [(1, None, "a", full), (2, None, "b", periods), (3, None, "c", None), (4, None, "d", "")]
    spark.createDataFrame(rows, SAVED_REPORTS).write.parquet(f"{scratch}/saved_reports.parquet")
    got = reports.report_validation(spark, scratch)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, got.collect())) == [
        (1, True, True, False, 2, 1, 1, False),
        (2, False, False, True, 0, 0, 2, True),
        (3, None, None, None, 0, 0, 0, None),
        (4, False, False, False, 0, 0, 0, False),
    ]
