"""Further measures of both cities: distributions, load, arrivals and what explains response times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.numbers import hundredths, mean_of_rounded
from emberline.functions.text import UNKNOWN_PERIOD, iso_instant
from emberline.operators import analytics, clean, landing
from emberline.operators.merge import keep_latest
from emberline.plans import la, nyc
from emberline.plans.landing import feed_pages
from emberline.session import materialize

MINUTE, DAY = 60_000_000, 86_400_000_000  # in microseconds


def both_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """(city, period, response_time) of every fact, LA minutes read across midnight."""
    facts = {
        clean.NYC: clean.nyc_facts(nyc.records(spark, data_dir)),
        clean.LA: clean.la_facts(la.records(spark, data_dir), wrap_midnight=True),
    }
    one, two = (analytics.with_period(f).select(F.lit(city).alias("city"), "period", "response_time") for city, f in facts.items())
    return one.unionByName(two)


def incidents(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    """NYC facts with each incident once, in its latest accepted version."""
    facts = clean.nyc_facts(nyc.records(spark, data_dir), ["starfire_incident_id", *keep])
    return keep_latest(facts, ["starfire_incident_id"], "seq", largest=True)


def response_histogram_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts per city, period and whole minute of response time; empty bins are absent."""
    minute = F.floor("response_time").cast("long").alias("minute")
    return both_cities(spark, data_dir).groupBy("city", "period", minute).agg(F.count("*").alias("fires"))


def time_of_day_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the variation in response times that the period explains, per city.

    share_explained is the variation between period means over all variation;
    f_value is the F statistic of a one-way analysis of variance. Both come
    from exact sums of hundredths of minutes, so that constant times give
    exactly no variation; a city with times too large for that is summed in
    doubles. Facts without a period are left out.
    """
    h, rough = hundredths(F.col("response_time")).cast("decimal(19,0)"), F.col("response_time") * 100
    cells = both_cities(spark, data_dir).groupBy("city", "period").agg(
        F.count("*").alias("n"), F.sum(h).cast("decimal(19,0)").alias("s"), F.sum(h * h).alias("q"),
        F.count(h).alias("exact"), F.sum(rough).alias("rs"), F.sum(rough * rough).alias("rq"),
    )
    # Stored before the filter, which Spark would otherwise push down to the facts and parse each clock once more for.
    cells = materialize(cells).where(F.col("period") != UNKNOWN_PERIOD)
    city = Window.partitionBy("city")  # twelve rows
    n, s = F.col("n").cast("decimal(18,0)"), F.col("s")
    all_n, all_s = F.sum("n").over(city).cast("decimal(18,0)"), F.sum("s").over(city).cast("decimal(19,0)")
    exact = F.sum(F.col("n") - F.col("exact")).over(city) == 0
    apart = F.when(exact, (s * all_n - all_s * n).cast("double") / all_n.cast("double")).otherwise(
        F.col("rs") - F.sum("rs").over(city) * F.col("n") / F.sum("n").over(city)
    )
    within = F.when(exact, (n * F.col("q") - s * s).cast("double") / F.col("n")).otherwise(F.col("rq") - F.col("rs") * F.col("rs") / F.col("n"))
    sums = (
        cells.select("city", "n", (apart * apart / F.col("n")).alias("b"), within.alias("w"))
        .groupBy("city")
        .agg(F.sum("n").alias("facts"), F.count("*").alias("periods"), F.sum("b").alias("b"), F.sum("w").alias("w"))
    )
    between, rest = F.try_divide("b", F.col("periods") - 1), F.try_divide("w", F.col("facts") - F.col("periods"))
    return sums.select(
        "city", "facts", "periods", F.try_divide("b", F.col("b") + F.col("w")).alias("share_explained"), F.try_divide(between, rest).alias("f_value")
    )


def station_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """LA units and their mean response per station and landing day, each unit once."""
    keys = ["incident_number", "dispatch_sequence"]
    facts = clean.la_facts(la.records(spark, data_dir), [*keys, "station", "fetched_at"], wrap_midnight=True)
    return (
        keep_latest(facts, keys, "seq", largest=False)
        .groupBy("station", F.to_date("fetched_at").alias("day"))
        .agg(F.count("*").alias("units"), mean_of_rounded(F.col("response_time")).alias("avg_response_time"))
    )


def first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest response among the units of each LA incident, with its creation time."""
    facts = clean.la_facts(la.records(spark, data_dir), ["incident_number", "dispatch_sequence"], wrap_midnight=True)
    return (
        facts.groupBy("incident_number")
        .agg(F.min(F.struct("response_time", "seq", "time")).alias("first"), F.count_distinct("dispatch_sequence").alias("units"))
        .select("incident_number", "first.time", "first.response_time", "units")
    )


def avg_daily_fires_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires per day in each borough and their standard deviation, quiet days included.

    Days run from the first to the last fire of the whole city. Fires whose
    date is no calendar date are left out.
    """
    day = F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("date").try_cast("date"))
    daily = incidents(spark, data_dir, ["incident_borough"]).groupBy("incident_borough", day.alias("day")).agg(F.count("*").alias("n"))
    daily = materialize(daily.where(F.col("day").isNotNull()))
    days = F.lit(daily.agg(F.date_diff(F.max("day"), F.min("day")) + 1).first()[0]).cast("double")
    fires, squares = F.sum("n"), F.sum(F.col("n") * F.col("n"))
    return (
        daily.where(F.col("incident_borough").isNotNull())
        .groupBy(F.col("incident_borough").alias("neighborhood"))
        .agg(fires.alias("fires"), (fires / days).alias("avg_per_day"), (F.sqrt(days * squares - fires * fires) / days).alias("sd_per_day"))
    )


def call_to_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported NYC response time beside the time from call to first arrival, per period.

    Only facts with both times readable count. A pair in reverse order counts as negative.
    """
    facts = clean.nyc_facts(nyc.records(spark, data_dir), ["incident_datetime", "first_on_scene_datetime"])
    took = iso_instant(F.col("first_on_scene_datetime")) - iso_instant(F.col("incident_datetime"))
    return (
        analytics.with_period(facts).select("period", "response_time", took.alias("took")).where(F.col("took").isNotNull())
        .groupBy("period")
        .agg(
            F.count("*").alias("fires"),
            mean_of_rounded(F.col("response_time")).alias("avg_response_time"),
            (F.avg("took") / MINUTE).alias("avg_call_to_arrival"),
        )
    )


def response_by_recent_fires(spark: SparkSession, data_dir: str, window_minutes: int = 60) -> DataFrame:
    """Mean NYC response by the number of fires in the same borough in the `window_minutes` before.

    Each borough's fires are cut into spans of a day or more, so that a large
    borough is many tasks; fires near a span's end also go to the next one,
    where they are only counted.
    """
    reach = window_minutes * MINUTE
    span = max(reach, DAY)
    fires = incidents(spark, data_dir, ["incident_borough", "first_activation_datetime"])
    fires = fires.select("incident_borough", "response_time", iso_instant(F.col("first_activation_datetime")).alias("at"))
    fires = fires.where(F.col("incident_borough").isNotNull() & F.col("at").isNotNull())

    def span_of(at: Column) -> Column:
        return F.floor(at / span)

    spans = F.array_distinct(F.array(span_of(F.col("at")), span_of(F.col("at") + reach)))
    before = Window.partitionBy("incident_borough", "span").orderBy("at").rangeBetween(-reach, -1)
    return (
        fires.withColumn("span", F.explode(spans))
        .withColumn("recent_fires", F.count("*").over(before))
        .where(F.col("span") == span_of(F.col("at")))
        .groupBy("recent_fires")
        .agg(F.count("*").alias("fires"), mean_of_rounded(F.col("response_time")).alias("avg_response_time"))
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each field of the landed records is there, null or absent, and in which fetches."""
    pages = feed_pages(spark, data_dir)
    found = [
        read(pages, landing.TEXT_MAP).select(F.lit(city).alias("city"), "fetch_no", "rec")
        for city, read in ((clean.NYC, landing.nyc_records), (clean.LA, landing.la_records))
    ]
    # One more entry for each record, without a name, counts the records themselves.
    record = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    fields = (
        found[0].unionByName(found[1])
        .select("city", "fetch_no", F.explode(F.concat(record, F.map_entries("rec"))).alias("entry"))
        .groupBy("city", F.col("entry.key").alias("field"))
        .agg(
            F.count("*").alias("present"),
            F.count_if(F.col("entry.value").isNull()).alias("nulls"),
            F.min("fetch_no").alias("first_fetch_no"),
            F.max("fetch_no").alias("last_fetch_no"),
        )
    )
    records = F.max(F.when(F.col("field").isNull(), F.col("present"))).over(Window.partitionBy("city"))
    return (
        fields.withColumn("absent", records - F.col("present")).where(F.col("field").isNotNull())
        .select("city", "field", "present", "nulls", "absent", "first_fetch_no", "last_fetch_no")
    )
