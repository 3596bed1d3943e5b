"""NYC jobs: the structural-fire fact table, borough dimension and bridge,
and the measures built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.numbers import beyond, decimal_value, hundredths, mean_of_rounded, round2, total_hundredths
from emberline.functions.text import iso_date_part, iso_time_part, period_bucket
from emberline.operators import analytics, clean, model
from emberline.operators import reports as rep
from emberline.operators.keys import number_rows, number_small
from emberline.operators.merge import extend_history, keep_latest, upsert
from emberline.session import materialize, new_workspace
from emberline.sources import report_files, schemas
from emberline.sources.tables import max_or_zero, overwrite, read_landed, read_stored

DETAIL_KEEP = ["incident_borough", "zipcode", "starfire_incident_id", "page_no"]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed NYC records under the declared all-text schema."""
    return read_landed(spark, data_dir, "nyc_incidents")


def numbered_facts(recs: DataFrame, keep: list[str] | None = None, limit: int | None = None) -> DataFrame:
    """NYC facts with fire_id 1..N in seq order (filter first, then limit)."""
    facts = clean.nyc_facts(recs, keep)
    if limit is not None:
        return number_small(facts.orderBy("seq").limit(limit), ["seq"], "fire_id")
    return number_rows(facts, ["seq"], "fire_id")


def fact_columns(df: DataFrame) -> DataFrame:
    return df.select("fire_id", "date", "time", "response_time")


# ---- scalar views --------------------------------------------------------------

def iso_date_part_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir).select("seq", iso_date_part(F.col("first_activation_datetime")).alias("date_part"))


def iso_time_part_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir).select("seq", iso_time_part(F.col("first_activation_datetime")).alias("time_part"))


def seconds_to_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    secs = decimal_value(F.col("incident_response_seconds_qy"))
    return records(spark, data_dir).select("seq", (secs / 60).alias("minutes"))


def period_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = iso_time_part(F.col("first_activation_datetime"))
    return records(spark, data_dir).select("seq", period_bucket(t).alias("period"))


def filter_valid_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir).where(clean.nyc_has_valid_flag()).select("seq")


# ---- facts and keys --------------------------------------------------------------

def nyc_fires(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Fact table; with a limit only the first n facts in seq order."""
    return fact_columns(numbered_facts(records(spark, data_dir), limit=limit))


def surrogate_fire_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbered_facts(records(spark, data_dir)).select("seq", "fire_id")


def first_n_accepted(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return numbered_facts(records(spark, data_dir), limit=n).select("seq", "fire_id")


# ---- dimension and bridge -----------------------------------------------------------

def dimension_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.dimension_first_seen(records(spark, data_dir))


def dimension_new_members(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Extend the stored borough dimension with names not yet in it, and store it."""
    stored = read_landed(spark, data_dir, "borough_dim")
    dim = model.dimension_new_members(stored, records(spark, data_dir), max_or_zero(stored, "neighborhood_id"))
    path = f"{out or new_workspace(spark, 'dimension')}/neighborhoods"
    overwrite(dim.drop("added_page"), path)
    return spark.read.parquet(path).select("neighborhood_id", "neighborhood", "is_new")


def dimension_growth_by_batch(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The stored dimension grown one landed page at a time.

    Pages land in seq order, so the page that adds a name is the page of its
    first appearance, and numbering new names by first appearance after the
    highest stored id is what page-by-page get-or-create produces. The
    dimension is stored partitioned by the page that added each member; the
    dimension after page p is every partition up to p.
    """
    stored = read_landed(spark, data_dir, "borough_dim")
    dim = model.dimension_new_members(stored, records(spark, data_dir), max_or_zero(stored, "neighborhood_id"))
    path = f"{out or new_workspace(spark, 'dimension-growth')}/neighborhoods"
    dim.select("neighborhood_id", "neighborhood", F.coalesce("added_page", F.lit(-1)).alias("page")).write.mode(
        "overwrite"
    ).partitionBy("page").parquet(path)
    back = spark.read.parquet(path)
    return back.select(
        "neighborhood_id", "neighborhood", F.when(F.col("page") >= 0, F.col("page")).cast("long").alias("added_page")
    )


def bridge_lookup(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write fire_neighborhood under `out`, each fact linked to its own borough, and read it back."""
    recs = records(spark, data_dir)
    path = f"{out or new_workspace(spark, 'bridge')}/fire_neighborhood"
    overwrite(model.bridge_lookup(numbered_facts(recs, ["incident_borough"]), model.dimension_first_seen(recs)), path)
    return spark.read.parquet(path)


def bridge_positional(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    recs = records(spark, data_dir)
    return model.bridge_positional(recs, model.dimension_first_seen(recs), limit)


def left_join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = records(spark, data_dir)
    facts = materialize(numbered_facts(recs, ["incident_borough"]))
    dim = model.dimension_first_seen(recs)
    return model.left_join_chain(dim, model.bridge_lookup(facts, dim), facts)


def fires_per_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts per borough member, 0 for members without one (a count, titled an average)."""
    return model.member_fire_counts(records(spark, data_dir))


def fires_per_neighborhood_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts through the positional bridge: a bridge id with no fact counts nothing."""
    recs = records(spark, data_dir)
    dim = materialize(model.dimension_first_seen(recs))
    facts = numbered_facts(recs).select("fire_id")
    chain = model.left_join_chain(dim, model.bridge_positional(recs, dim), facts)
    return model.count_per_member(dim, chain)


def bridge_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = records(spark, data_dir)
    bridge = materialize(model.bridge_positional(recs, model.dimension_first_seen(recs)).select("fire_id").distinct())
    facts = materialize(numbered_facts(recs).select("fire_id"))
    return bridge.join(facts, "fire_id", "left_anti").select(
        F.lit("bridge_without_fact").alias("kind"), "fire_id"
    ).unionByName(
        facts.join(bridge, "fire_id", "left_anti").select(F.lit("fact_without_bridge").alias("kind"), "fire_id")
    )


# ---- measures ----------------------------------------------------------------------

def avg_response_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.period_means(clean.nyc_facts(records(spark, data_dir)))


def avg_response_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Period means, which also go to the end of the report under `out` as the NYC section."""
    means = materialize(avg_response_by_period(spark, data_dir))
    report_files.append_section(spark, rep.period_section_rows(means), rep.NYC_TITLE, f"{out or new_workspace(spark, 'report')}/report")
    return means


def response_by_borough_and_period(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = analytics.with_period(clean.nyc_facts(records(spark, data_dir), ["incident_borough"]))
    return analytics.grouped_counts_means(
        facts.where(F.col("incident_borough").isNotNull()), [F.col("incident_borough").alias("neighborhood"), "period"]
    )


def fires_per_day_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = clean.nyc_facts(records(spark, data_dir), ["incident_borough"])
    return facts.groupBy("date", F.col("incident_borough").alias("neighborhood")).agg(F.count(F.lit(1)).alias("fires"))


def monthly_period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = analytics.with_period(clean.nyc_facts(records(spark, data_dir)))
    return analytics.grouped_counts_means(facts, [F.substring("date", 1, 7).alias("month"), "period"])


def fires_per_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = clean.nyc_facts(records(spark, data_dir), ["zipcode"])
    return analytics.grouped_counts_means(facts, ["zipcode"])


def response_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = analytics.with_period(clean.nyc_facts(records(spark, data_dir)))
    return analytics.nearest_rank_quantiles(facts, "period", "response_time", {"p50": (1, 2), "p90": (9, 10)})


def approx_response_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """p50 and p90 from a mergeable quantile sketch: rank error at most n/accuracy."""
    facts = analytics.with_period(clean.nyc_facts(records(spark, data_dir)))
    q = F.percentile_approx("response_time", [0.5, 0.9], accuracy)
    return facts.groupBy("period").agg(F.count(F.lit(1)).alias("fires"), q.alias("_q")).select(
        "period", "fires", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_distinct_incidents(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct incidents per borough from a HyperLogLog++ sketch."""
    facts = clean.nyc_facts(records(spark, data_dir), ["incident_borough", "starfire_incident_id"])
    return (
        facts.where(F.col("incident_borough").isNotNull())
        .groupBy(F.col("incident_borough").alias("neighborhood"))
        .agg(
            F.count(F.lit(1)).alias("fires"),
            F.approx_count_distinct("starfire_incident_id", rsd).alias("incidents"),
        )
    )


def repeated_incident_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents landed more than once, and whether their versions disagree.

    Null counts as one more value. Nearly every record has an id of its own, so
    records go to their incident's partition as they are: summing them up before
    would hold almost all of a task's input in memory and save nothing.
    """
    incident, flag = "starfire_incident_id", F.struct("valid_incident_rspns_time_indc")
    by_seconds = (
        records(spark, data_dir)
        .repartition(incident)
        .groupBy(incident, "incident_response_seconds_qy")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min(flag).alias("least_flag"),
            F.max(flag).alias("greatest_flag"),
        )
    )
    return (
        by_seconds.groupBy(incident)
        .agg(
            F.sum("versions").alias("versions"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
            F.count(F.lit(1)).alias("seconds_values"),
            (F.min("least_flag") != F.max("greatest_flag")).alias("flag_changed"),
        )
        .where(F.col("versions") >= 2)
    )


# ---- report lines and chart series ------------------------------------------------------

def format_report_line(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = fires_per_neighborhood(spark, data_dir)
    means = avg_response_by_period(spark, data_dir)
    return rep.count_section_rows(counts).select(F.lit("count").alias("kind"), "label", "line").unionByName(
        rep.period_section_rows(means).select(F.lit("period").alias("kind"), "label", "line")
    )


def period_series(spark: SparkSession, data_dir: str) -> DataFrame:
    means = avg_response_by_period(spark, data_dir)
    return number_small(means, ["period"], "position").select(
        F.col("position").cast("int"), "period", "avg_response_time"
    )


def neighborhood_series(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = fires_per_neighborhood(spark, data_dir)
    return number_small(counts, ["neighborhood"], "position").select(
        F.col("position").cast("int"), "neighborhood", "num_fires"
    )


# ---- end-to-end load ------------------------------------------------------------------

def report_sections_nyc(counts: DataFrame, means: DataFrame) -> DataFrame:
    return rep.section(rep.count_section_rows(counts), rep.COUNTS_TITLE, 1, False).unionByName(
        rep.section(rep.period_section_rows(means), rep.NYC_TITLE, 2, True)
    )


def write_rejects(df: DataFrame, path: str, city: str, mode: str = "overwrite") -> None:
    """Store one city's rejected rows (seq, reason) and leave other cities' alone.

    Overwriting replaces the city's earlier rows even when `df` has none.
    """
    df.select("seq", "reason").write.mode(mode).parquet(f"{path}/city={city}")


def load_nyc(spark: SparkSession, recs: DataFrame, out: str) -> dict[str, str]:
    """Load NYC records into the stored tables under `out` and start the report.

    The landed records are read once: every candidate is classified (fact or
    reject reason, with its fact columns) into a narrow staged table, and the
    facts, dimension, bridge, rejects, counts and means all derive from it.
    Writes nyc_fires, neighborhoods and fire_neighborhood (replacing earlier
    contents), the rejected rows with their reason, and a fresh report with
    the borough counts and NYC period means. A rerun leaves the same tables.
    """
    names = ("nyc_candidates", "nyc_fact_detail", "nyc_fires", "neighborhoods", "fire_neighborhood", "rejects", "report")
    paths = {t: f"{out}/{t}" for t in names}
    staged = clean.nyc_classified(recs).select("seq", "reason", *clean.nyc_fact_columns(), *DETAIL_KEEP)
    overwrite(staged, paths["nyc_candidates"])
    candidates = spark.read.parquet(paths["nyc_candidates"])
    facts = candidates.where(F.col("reason").isNull()).drop("reason")
    overwrite(number_rows(facts, ["seq"], "fire_id"), paths["nyc_fact_detail"])
    detail = spark.read.parquet(paths["nyc_fact_detail"])
    overwrite(fact_columns(detail), paths["nyc_fires"])
    overwrite(model.dimension_from_candidates(candidates), paths["neighborhoods"])
    dim = read_stored(spark, paths["neighborhoods"], schemas.NEIGHBORHOODS)
    overwrite(model.bridge_lookup(detail, dim), paths["fire_neighborhood"])
    write_rejects(candidates.where(F.col("reason").isNotNull()), paths["rejects"], clean.NYC)
    counts = model.fires_per_member(dim, detail)
    means = analytics.period_means(detail)
    report_files.start_report(rep.number_lines(report_sections_nyc(counts, means)), paths["report"])
    return paths


def load_period_means(spark: SparkSession, recs: DataFrame, out: str | None = None) -> DataFrame:
    """Load NYC-shaped records end to end and return the stored facts' period means."""
    paths = load_nyc(spark, recs, out or new_workspace(spark, "nyc-load"))
    return analytics.period_means(spark.read.parquet(paths["nyc_fact_detail"]))


def nyc_incident_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    paths = load_nyc(spark, records(spark, data_dir), out or new_workspace(spark, "nyc-load"))
    return read_stored(spark, paths["nyc_fires"], schemas.NYC_FIRES)


def table_overwrite(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the three NYC tables (twice, as two runs would) and count them back."""
    out = out or new_workspace(spark, "nyc-tables")
    recs = records(spark, data_dir)
    for _ in range(2):
        paths = load_nyc(spark, recs, out)
    counts = [
        spark.read.parquet(paths[t]).select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for t in ("nyc_fires", "neighborhoods", "fire_neighborhood")
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def nyc_fires_upsert(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each incident once, in its latest accepted version, upserted into a stored table."""
    facts = clean.nyc_facts(records(spark, data_dir), ["starfire_incident_id", "incident_borough"])
    latest = keep_latest(facts.withColumnRenamed("seq", "last_seq"), ["starfire_incident_id"], "last_seq", largest=True)
    path = f"{out or new_workspace(spark, 'nyc-upsert')}/nyc_fires_by_incident"
    upsert(spark, latest, path, ["starfire_incident_id"], "last_seq", largest=True)
    return spark.read.parquet(path).select(
        "starfire_incident_id", "last_seq", "date", "time", "response_time", "incident_borough"
    )


def nyc_fires_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every version of each NYC fire and the records between which it held, merged into a stored table.

    The fires as known after record s are the versions with from_seq up to s
    and until_seq null or above s.
    """
    facts = clean.nyc_facts(records(spark, data_dir), ["starfire_incident_id", "incident_borough", "fetched_at"])
    path = f"{out or new_workspace(spark, 'nyc-history')}/nyc_fires_history"
    state = ["date", "time", "response_time", "incident_borough"]
    extend_history(spark, facts, path, "starfire_incident_id", "seq", state)
    return spark.read.parquet(path).select(
        "starfire_incident_id", "version", F.col("seq").alias("from_seq"), F.col("until").alias("until_seq"), F.col("fetched_at").alias("landed_at"), *state
    )


def response_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of response_time = a[period] + b[borough].

    b is 0 for the first borough name in binary order and there is no other
    intercept. A borough's coefficient follows from those of the periods, so
    Spark sums the boroughs out of the normal equations. What is left has one
    unknown per period, 13 at most, and is solved on the driver; the boroughs'
    coefficients are then computed in Spark, however many names there are. A
    design without a unique solution fails the job.
    """
    import numpy as np

    facts = analytics.with_period(clean.nyc_facts(records(spark, data_dir), ["incident_borough"]))
    minutes = F.col("response_time")
    cells = (
        facts.where(F.col("incident_borough").isNotNull())
        .groupBy("incident_borough", "period")
        .agg(F.count(F.lit(1)).alias("n"), total_hundredths(F.sum(hundredths(minutes)), F.sum(beyond(minutes))).alias("h"))
    )
    # One row per borough, with a cell for each of its periods.
    boroughs = materialize(
        cells.groupBy("incident_borough").agg(
            F.collect_list(F.struct("period", "n", "h")).alias("cells"), F.sum("n").alias("n"), F.sum("h").alias("h")
        )
    )
    first = boroughs.agg(F.min("incident_borough")).first()[0]
    if first is None:
        raise ValueError("no facts with a borough to fit")
    free = F.when(F.col("incident_borough") == first, 0.0).otherwise(1.0)
    one = boroughs.select(free.alias("free"), "n", "h", "cells", F.explode("cells").alias("p"))
    sums = one.groupBy("p.period").agg(
        F.sum("p.n").alias("n"), F.sum(F.col("p.h") - F.col("free") * F.col("p.n") * F.col("h") / F.col("n")).alias("h")
    ).collect()
    shared = (
        one.select("free", "n", "p", F.explode("cells").alias("q"))
        .groupBy(F.col("p.period").alias("p"), F.col("q.period").alias("q"))
        .agg(F.sum(F.col("free") * F.col("p.n") * F.col("q.n") / F.col("n")).alias("v"))
        .collect()
    )
    index = {p: i for i, p in enumerate(sorted(r["period"] for r in sums))}
    left, right = np.zeros((len(index), len(index))), np.zeros(len(index))
    for r in sums:
        left[index[r["period"]], index[r["period"]]] += r["n"]
        right[index[r["period"]]] = r["h"] / 100.0
    for r in shared:
        left[index[r["p"]], index[r["q"]]] -= r["v"]
    if np.linalg.matrix_rank(left, tol=1e-9 * left.diagonal().max()) < len(index):
        raise ValueError("the additive model has no unique solution for these facts")
    by_period = dict(zip(index, np.linalg.solve(left, right).tolist(), strict=True))

    known = F.create_map(*[F.lit(x) for pair in by_period.items() for x in pair])
    explained = F.aggregate("cells", F.lit(0.0), lambda total, c: total + c["n"] * F.element_at(known, c["period"]))
    rest = F.when(F.col("incident_borough") == first, 0.0).otherwise((F.col("h") / 100.0 - explained) / F.col("n"))
    periods = spark.createDataFrame([("period", *x) for x in by_period.items()], "term string, level string, coefficient double")
    return periods.unionByName(
        boroughs.select(F.lit("borough").alias("term"), F.col("incident_borough").alias("level"), rest.alias("coefficient"))
    )


def landing_delay(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """How late NYC records land, per month of the incident.

    For each incident month (first seven characters of incident_datetime):
    records, those landed more than `late_days` days after the incident
    (late rows that a stream must still accept), and the largest delay in
    whole days. Records whose incident time does not parse form a null month.
    """
    recs = records(spark, data_dir)
    called = F.try_to_timestamp(F.col("incident_datetime"), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS"))
    delay = F.date_diff(F.to_date("fetched_at"), F.to_date(called))
    return (
        recs.select(F.when(called.isNotNull(), F.substring("incident_datetime", 1, 7)).alias("month"), delay.alias("_d"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("_d") > late_days, 1)).alias("late_records"),
            F.max("_d").cast("long").alias("max_delay_days"),
        )
    )


def travel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each NYC response is travel, per borough and period.

    Over facts with a borough: fires; with_travel, the facts whose travel
    seconds read as a finite number; avg_travel_minutes, their mean travel
    time rounded per row to two decimals; travel_share, total travel seconds
    over total response seconds of those facts. A low share points at
    dispatch delay rather than distance.
    """
    facts = clean.nyc_parsed(records(spark, data_dir)).where(
        clean.nyc_reject_reason().isNull() & F.col("incident_borough").isNotNull()
    )
    travel = decimal_value(F.col("incident_travel_tm_seconds_qy"))
    rows = facts.select(
        F.col("incident_borough").alias("neighborhood"),
        period_bucket(iso_time_part(F.col("first_activation_datetime"))).alias("period"),
        travel.alias("_travel"),
        F.col(clean.SECONDS).alias("_response"),
    )
    with_travel = F.col("_travel").isNotNull()
    return rows.groupBy("neighborhood", "period").agg(
        F.count(F.lit(1)).alias("fires"),
        F.count(F.when(with_travel, 1)).alias("with_travel"),
        mean_of_rounded(F.when(with_travel, round2(F.col("_travel") / 60))).alias("avg_travel_minutes"),
        (F.sum(F.when(with_travel, F.col("_travel"))) / F.sum(F.when(with_travel, F.col("_response")))).alias("travel_share"),
    )


def engines_vs_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC response time by the number of engines assigned.

    engines is engines_assigned_quantity read as a whole number (blanks
    allowed), null when unreadable; one row per value with fires and the
    mean rounded response_time, to see whether larger alarms get slower
    first arrivals.
    """
    facts = clean.nyc_facts(records(spark, data_dir), ["engines_assigned_quantity"])
    text = F.regexp_replace(F.col("engines_assigned_quantity"), r"^\s+|\s+$", "")
    engines = F.when(text.rlike(r"^[0-9]+$"), text.try_cast("long"))
    return analytics.grouped_counts_means(facts, [engines.alias("engines")])


def fires_by_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC structural-fire facts per detailed incident classification.

    One row per incident_classification as exact text (null its own group):
    fires and the mean rounded response_time, to see which kinds of
    structural fire drive the time-of-day pattern.
    """
    facts = clean.nyc_facts(records(spark, data_dir), ["incident_classification"])
    return analytics.grouped_counts_means(facts, ["incident_classification"])
