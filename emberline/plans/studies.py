"""Studies of NYC fires: how many wait at once, how long unreached ones wait, when a borough's load
changed, how the service level moves, how sure the difference between the cities is, and how boroughs are spelt."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.text import iso_instant, iso_time_part, period_bucket
from emberline.operators import analytics, clean, names
from emberline.operators.merge import keep_latest
from emberline.plans import measures, nyc
from emberline.session import materialize, new_workspace
from emberline.sources.tables import overwrite

CALL, ARRIVAL = "incident_datetime", "first_on_scene_datetime"
#: Items that a quantile sketch keeps; the rank error is then about 0.3 in 100.
SKETCH_ITEMS = 1000
#: Redraws of the incidents behind each confidence interval.
REDRAWS = 4000


def calendar_day(date: Column) -> Column:
    """A real calendar date written yyyy-MM-dd, else null."""
    return F.when(date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), date.try_cast("date"))


def fires_waiting_at_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """For how many minutes 1, 2, ... fires of a borough waited for their first unit at the same time.

    Calls and arrivals are put in order of time, and each changes the number
    of waiting fires by one. Every day of a borough is counted in a task of its own.
    """
    fires = measures.incidents(spark, data_dir, ["incident_borough", CALL, ARRIVAL])
    fires = fires.select("incident_borough", iso_instant(F.col(CALL)).alias("call"), iso_instant(F.col(ARRIVAL)).alias("arrival"))
    fires = fires.where(F.col("incident_borough").isNotNull() & (F.col("arrival") > F.col("call")))
    step = F.array(F.struct(F.col("call").alias("at"), F.lit(1).alias("step")), F.struct(F.col("arrival").alias("at"), F.lit(-1).alias("step")))
    steps = fires.select("incident_borough", F.inline(step)).groupBy("incident_borough", "at").agg(F.sum("step").alias("step"))
    steps = materialize(steps)
    day = F.floor(F.col("at") / measures.DAY)
    level = analytics.running_sums(steps, ["incident_borough"], "at", day, {"waiting": F.col("step")}).withColumn("day", day)
    # The last change of a day holds until the first one of the next day that has any.
    days = steps.groupBy("incident_borough", day.alias("day")).agg(F.min("at").alias("first"))
    after = F.lead("first").over(Window.partitionBy("incident_borough").orderBy("day"))
    until = F.coalesce(F.lead("at").over(Window.partitionBy("incident_borough", "day").orderBy("at")), F.col("next"))
    return (
        level.join(days.select("incident_borough", "day", after.alias("next")), ["incident_borough", "day"])
        .withColumn("until", until).where(F.col("waiting") > 0)
        .groupBy(F.col("incident_borough").alias("neighborhood"), "waiting")
        .agg((F.sum(F.col("until") - F.col("at")) / measures.MINUTE).alias("minutes"))
    )


def arrival_with_unreached_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile time from call to first arrival, with fires that were still waiting.

    A Kaplan-Meier estimate: a fire that no unit had reached when its record
    landed counts as waiting up to then, and as unknown after. Rows are first
    reduced to distinct times, and these are summed in ranges of an hour.
    """
    recs = nyc.records(spark, data_dir).where(clean.nyc_is_structural())
    last = keep_latest(recs.select("starfire_incident_id", "seq", CALL, ARRIVAL, "fetched_at"), ["starfire_incident_id"], "seq")
    call, arrival = iso_instant(F.col(CALL)), iso_instant(F.col(ARRIVAL))
    # Landing times have no zone and count as UTC, like the readings.
    landed = F.unix_micros(F.concat(F.col("fetched_at").cast("string"), F.lit("Z")).cast("timestamp"))
    took = F.when(F.col(ARRIVAL).isNull(), landed).otherwise(arrival) - call
    waits = last.select(period_bucket(iso_time_part(F.col(CALL))).alias("period"), took.alias("took"), F.col(ARRIVAL).isNotNull().cast("long").alias("reached"))
    times = materialize(waits.where(F.col("took") >= 0).groupBy("period", "took").agg(F.count("*").alias("n"), F.sum("reached").alias("r")))
    hour = F.floor(F.col("took") / (60 * measures.MINUTE))
    totals = times.groupBy("period").agg(F.sum("n").alias("fires"), (F.sum("n") - F.sum("r")).alias("unreached"))
    upto = analytics.running_sums(times, ["period"], "took", hour, {"passed": F.col("n")}).join(totals, "period")
    left = F.col("fires") - F.col("passed") + F.col("n")
    falls = F.when(F.col("r") == left, F.lit(float("-inf"))).otherwise(F.log1p(-F.col("r") / left))
    falls = materialize(upto.where(F.col("r") > 0).select("period", "took", falls.alias("fall")))
    share = F.exp(F.col("log_share"))
    marks = analytics.running_sums(falls, ["period"], "took", hour, {"log_share": F.col("fall")}).groupBy("period").agg(
        *((F.min(F.when(share <= q + 1e-9, F.col("took"))) / measures.MINUTE).alias(c) for c, q in (("p50", 0.5), ("p90", 0.1)))
    )
    return totals.join(marks, "period", "left").select("period", "fires", "unreached", "p50", "p90")


def cut_series(counts: np.ndarray, min_days: int) -> list[int]:
    """First positions of the stretches into which the cheapest cutting divides daily counts.

    A stretch of n days with s events costs -2 s ln(s / n), each cut 3 ln(D).
    Of equally cheap cuttings the one with fewest cuts is taken, then the earliest.
    """
    days, sums = len(counts), np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    if days < 2 * min_days:
        return [0]
    # From the end: the least cost of the days from i on, the number of cuts in it, and where the next stretch starts.
    cost, cuts, following = np.full(days + 1, np.inf), np.zeros(days + 1), np.full(days + 1, days)
    cost[days] = 0.0
    for i in range(days - min_days, -1, -1):
        ends = np.concatenate([np.arange(i + min_days, days - min_days + 1), [days]])
        s, n = sums[ends] - sums[i], ends - i
        own = np.where(s > 0, -2 * s * np.log(np.maximum(s, 1) / n), 0.0)
        total = own + cost[ends] + 3 * np.log(days) * (ends < days)
        number = cuts[ends] + (ends < days)
        near = np.flatnonzero(total <= total.min() + 1e-12 * max(1.0, abs(total.min())))
        best = near[np.lexsort((ends[near], number[near]))[0]]
        cost[i], cuts[i], following[i] = total[best], number[best], ends[best]
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def daily_fire_shifts(spark: SparkSession, data_dir: str, min_days: int = 28) -> DataFrame:
    """Stretches of days over which a borough had a steady number of fires, and their daily mean.

    Each borough's days, quiet ones included, are cut where its number of
    fires changed for good; see `cut_series`. A task gets one borough's counts
    by day, so its work depends on the length of time and not on the fires.
    """
    fires = measures.incidents(spark, data_dir, ["incident_borough"]).select("incident_borough", calendar_day(F.col("date")).alias("day"))
    daily = materialize(fires.where(F.col("day").isNotNull()).groupBy("incident_borough", "day").agg(F.count("*").alias("fires")))
    first, last = daily.agg(F.min("day"), F.max("day")).first()

    def stretches(borough: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((last - first).days + 1, np.int64)
        np.add.at(counts, [(d - first).days for d in borough["day"]], borough["fires"])
        starts = cut_series(counts, min_days)
        ends = [*starts[1:], len(counts)]
        totals = [int(counts[a:b].sum()) for a, b in zip(starts, ends, strict=True)]
        day = [first + pd.Timedelta(days=k).to_pytimedelta() for k in (*starts, *(e - 1 for e in ends))]
        return pd.DataFrame({
            "neighborhood": borough["incident_borough"].iloc[0], "first_day": day[: len(starts)], "last_day": day[len(starts) :],
            "fires": totals, "avg_per_day": [t / (b - a) for t, a, b in zip(totals, starts, ends, strict=True)],
        })

    named = daily.where(F.col("incident_borough").isNotNull())
    return named.groupBy("incident_borough").applyInPandas(stretches, "neighborhood string, first_day date, last_day date, fires long, avg_per_day double")


def rolling_response_percentiles(spark: SparkSession, data_dir: str, days: int = 28, out: str | None = None) -> DataFrame:
    """Median and 90th percentile response time of the last `days` days, for every day and borough.

    A quantile sketch per borough and day is stored under `out`. Sketches
    merge, so any range of dates is answered without reading the fires again.
    Up to SKETCH_ITEMS fires in a range the answer is exact.
    """
    fires = measures.incidents(spark, data_dir, ["incident_borough"]).withColumn("day", calendar_day(F.col("date")))
    path = f"{out or new_workspace(spark, 'daily-sketches')}/daily_response"
    daily = fires.where(F.col("day").isNotNull() & F.col("incident_borough").isNotNull()).groupBy(F.col("incident_borough").alias("neighborhood"), "day")
    overwrite(daily.agg(F.count("*").alias("fires"), F.kll_sketch_agg_double("response_time", SKETCH_ITEMS).alias("sketch")), path)
    stored = spark.read.parquet(path)
    last = F.lit(stored.agg(F.max("day")).first()[0]).cast("date")
    windows = stored.withColumn("day", F.explode(F.sequence("day", F.least(F.date_add("day", days - 1), last))))
    merged = windows.groupBy("neighborhood", "day").agg(F.sum("fires").alias("fires"), F.kll_merge_agg_double("sketch", SKETCH_ITEMS).alias("sketch"))
    # Slightly under the rank, so that rounding never asks for the value after it.
    quantiles = (F.kll_sketch_get_quantile_double("sketch", F.lit(q - 1e-12)).alias(c) for c, q in (("p50", 0.5), ("p90", 0.9)))
    return merged.select("neighborhood", "day", "fires", *quantiles)


def city_difference_interval(spark: SparkSession, data_dir: str, redraws: int = REDRAWS, least: int = 20) -> DataFrame:
    """The difference between the cities' mean response times per period, with a 95% confidence interval.

    A bootstrap: every redraw counts each incident a Poisson number of times.
    Incidents with one response time are drawn together, seeded by that time,
    so the same incidents give the same interval however they are spread.
    """
    first = analytics.with_period(measures.first_arrival(spark, data_dir)).select(F.lit(clean.LA).alias("city"), "period", "response_time")
    latest = analytics.with_period(measures.incidents(spark, data_dir, [])).select(F.lit(clean.NYC).alias("city"), "period", "response_time")
    values = materialize(first.unionByName(latest).groupBy("city", "period", "response_time").agg(F.count("*").alias("n")))

    def redrawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, str], np.ndarray] = {}
        for b in batches:
            for city, period, minutes, n, seed in zip(*(c.to_pylist() for c in b.columns), strict=True):
                times = np.random.default_rng(seed % 2**64).poisson(n, redraws)
                total = sums.setdefault((city, period), np.zeros((2, redraws)))
                total += times, times * np.round(minutes * 100)  # whole numbers, whose sums don't depend on their order
        for (city, period), (n, total) in sums.items():
            cells = [pa.array([city] * redraws), pa.array([period] * redraws), pa.array(np.arange(redraws)), pa.array(n), pa.array(total)]
            yield pa.RecordBatch.from_arrays(cells, names=["city", "period", "redraw", "n", "total"])

    def by_city(df: DataFrame, keys: list[str], total: Column) -> DataFrame:
        of = {c: F.col("city") == c for c in (clean.NYC, clean.LA)}
        return df.groupBy(*keys).agg(
            *(F.sum(F.when(t, F.col("n"))).alias(f"{c}_incidents") for c, t in of.items()),
            *(F.try_divide(F.sum(F.when(t, total)), F.sum(F.when(t, F.col("n"))) * 100).alias(f"{c}_avg") for c, t in of.items()),
        ).withColumn("diff", F.col("nyc_avg") - F.col("la_avg"))

    seeded = values.select("city", "period", "response_time", "n", F.xxhash64("city", "period", "response_time").alias("seed"))
    draws = seeded.mapInArrow(redrawn, "city string, period string, redraw long, n double, total double")
    bounds = by_city(draws, ["period", "redraw"], F.col("total")).groupBy("period").agg(F.percentile("diff", F.array(F.lit(0.025), F.lit(0.975))).alias("q"))
    exact = by_city(values, ["period"], F.round(F.col("response_time") * 100) * F.col("n")).where(F.col("diff").isNotNull())
    enough = F.least("nyc_incidents", "la_incidents") >= least
    return exact.join(bounds, "period").select(
        "period", "nyc_incidents", "la_incidents", "diff", F.when(enough, F.col("q")[0]).alias("low"), F.when(enough, F.col("q")[1]).alias("high")
    )


def borough_spellings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every borough name as written, with the spelling under which its fires can be counted together.

    The mapping is stored under `out` for review; stored facts keep their names.
    """
    facts = clean.nyc_facts(nyc.records(spark, data_dir), ["incident_borough"]).where(F.col("incident_borough").isNotNull())
    written = facts.groupBy(F.col("incident_borough").alias("neighborhood")).agg(F.count("*").alias("fires"))
    written = materialize(written.withColumn("name", names.clean_form(F.col("neighborhood"))))
    forms = materialize(written.groupBy("name").agg(F.sum("fires").alias("n")))
    grouped = forms.join(names.name_groups(forms), "name")
    best = grouped.groupBy("root").agg(F.min(F.struct((-F.col("n")).alias("most"), "name")).alias("best"), F.sum("n").alias("standard_fires"))
    mapping = written.join(grouped.select("name", "root"), "name").join(best, "root")
    path = f"{out or new_workspace(spark, 'spellings')}/borough_spellings"
    overwrite(mapping.select("neighborhood", "fires", F.col("best.name").alias("standard"), "standard_fires"), path)
    return spark.read.parquet(path)
