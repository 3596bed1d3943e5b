from pyspark.sql import functions as F

from emberline.functions import (
    clock_diff_minutes,
    clock_micros,
    decimal_value,
    format_clock,
    iso_date_part,
    iso_time_part,
    minutes_text,
    period_bucket,
    round2,
)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_period_bucket_text_comparison(spark):
    got = one_col(spark, ["00:00", "01:59", "00:75", "02:00", "23:59", "24:00", "01:60", "9:30", "", None], period_bucket)
    assert got == ["00:00 - 01:59"] * 3 + ["02:00 - 03:59", "22:00 - 23:59"] + ["Unknown"] * 5


def test_every_valid_minute_falls_in_exactly_one_period(spark):
    minutes = [f"{h:02d}:{m:02d}" for h in range(24) for m in range(60)]
    got = one_col(spark, minutes, period_bucket)
    for t, p in zip(minutes, got):
        h = int(t[:2])
        assert p == f"{h - h % 2:02d}:00 - {h - h % 2 + 1:02d}:59"


def test_round2_on_exact_binary_value(spark):
    got = one_col(spark, [2.675, 0.125, 4.1, -1435.0, 0.005, 1.005], round2, "double")
    assert got == [round(x, 2) for x in [2.675, 0.125, 4.1, -1435.0, 0.005, 1.005]]


def test_round2_agrees_with_python_on_many_durations(spark):
    values = [k / 60000 for k in range(0, 200000, 7)]
    got = one_col(spark, values, round2, "double")
    assert got == [round(v, 2) for v in values]


def test_minutes_text(spark):
    assert one_col(spark, [2.675, 0.125, 4.1, -1435.0, 1234567.5], minutes_text, "double") == [
        "2.67",
        "0.12",
        "4.10",
        "-1435.00",
        "1234567.50",
    ]


def test_decimal_value(spark):
    got = one_col(spark, ["245.5", " 300 ", "abc", "NaN", "", None, "300d", "1e999", "+7", ".5", "Infinity"], decimal_value)
    assert got == [245.5, 300.0, None, None, None, None, None, None, 7.0, 0.5, None]


def test_iso_parts(spark):
    values = ["2021-01-04T08:14:58.000", "unknown", "", None, "2023-01-02 18:13:19", "2021-01-04T8:1", "aTbTc"]
    assert one_col(spark, values, iso_date_part) == ["2021-01-04", "unknown", "", None, "2023-01-02 18:13:19", "2021-01-04", "a"]
    assert one_col(spark, values, iso_time_part) == ["08:14", None, None, None, None, "8:1", "b"]


def test_clock_parsing(spark):
    values = ["00:10:00.000", "7:5:9.1", "23:59:59.123456", "07:05:09.", "07:05:09.1234567", "24:00:00.0", "23:59:60.0", "12:00:00", "n/a", "", None, " 1:00:00.0"]
    assert one_col(spark, values, clock_micros) == [
        600_000_000,
        (7 * 3600 + 5 * 60 + 9) * 1_000_000 + 100_000,
        (23 * 3600 + 59 * 60 + 59) * 1_000_000 + 123456,
        None, None, None, None, None, None, None, None, None,
    ]
    assert one_col(spark, values[:3], format_clock) == ["00:10", "07:05", "23:59"]


def test_clock_difference_signed_and_wrapped(spark):
    df = spark.createDataFrame([("23:58:00.000", "00:03:00.000"), ("10:00:00.000", "10:00:07.500")], "a string, b string")
    signed = [r[0] for r in df.select(clock_diff_minutes(F.col("a"), F.col("b"))).collect()]
    wrapped = [r[0] for r in df.select(clock_diff_minutes(F.col("a"), F.col("b"), True)).collect()]
    assert signed == [-1435.0, 0.125]
    assert wrapped == [5.0, 0.125]
